"""Run any number of queries against an index by broadcasting them in blocks of bounded size."""

from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from curbledger.operators.running import with_exclusive_running_sum
from curbledger.storage import (
    materialize,
    materialize_with_metrics,
    write_scratch_table,
)


def search_in_blocks(
    queries: DataFrame,
    query_bytes: Column,
    block_bytes: int,
    search: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast each block of ``queries`` as an Arrow table, run ``search`` and union the results.

    As measured by ``query_bytes``, a block may exceed ``block_bytes`` by less than one query.
    """
    spark, result_paths = queries.sparkSession, []
    for block in _split_into_blocks(queries, query_bytes, block_bytes):
        broadcast_block = spark.sparkContext.broadcast(
            block.select(queries.columns).toArrow()
        )
        results = search(broadcast_block)
        result_paths.append(write_scratch_table(results))
        broadcast_block.destroy()
    return spark.read.schema(results.schema).parquet(*result_paths)


def _split_into_blocks(
    queries: DataFrame, query_bytes: Column, block_bytes: int
) -> list[DataFrame]:
    order_cols = {"task": spark_partition_id(), "row": monotonically_increasing_id()}
    materialized, total_bytes = materialize_with_metrics(
        queries.withColumns(order_cols), F.sum(query_bytes)
    )
    if (total_bytes or 0) <= block_bytes:
        return [materialized]
    with_offsets = with_exclusive_running_sum(
        materialized, "offset", query_bytes, [], list(order_cols)
    )
    with_offsets = materialize(
        with_offsets.withColumn("block", expr(f"offset div {block_bytes}"))
    )
    block_ids = with_offsets.select("block").distinct().collect()
    return [with_offsets.filter(col("block") == block_id) for (block_id,) in block_ids]
