"""Replay a stored table through a streaming job, for backfills or testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lpad, percentile_approx

from curbledger import storage
from curbledger.streaming.job import StreamJob, read_inbox


def replay(
    df: DataFrame, order_key: Column, job: StreamJob, batches: int = 3
) -> DataFrame:
    """Replay ``df`` through ``job`` in roughly ``batches`` batches and return the job's result.

    Batches are ordered by the numeric ``order_key``, and rows with equal keys stay in one batch.
    The job stops after each batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = job.workspace.folder("pending")
    inbox_dir = job.workspace.folder("inbox")
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = df.agg(percentile_approx(order_key, quantiles, 1000)).first()[0] or []
    partition_id = sum(
        ((order_key > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    df.withColumn("part", lpad(partition_id, 6, "0")).write.partitionBy("part").parquet(
        staging_dir
    )

    for name in storage.find(spark, staging_dir, "part=*"):
        storage.move(
            spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name.replace('=', '-')}"
        )
        job.catch_up(read_inbox(spark, inbox_dir, job.input_schema))
    return job.result()
