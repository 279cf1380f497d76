"""Deterministic stratified sampling of requests for manual review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from curbledger.operators.joins import join_by_key
from curbledger.storage import keeps_only_result, materialize

STRATUM_KEYS = ("year", "method_received")

_CHUNK_KEYS = [*STRATUM_KEYS, "chunk"]
_TICKET_CHUNK_BITS = 12


@keeps_only_result
def stratified_sample(
    requests: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` distinct requests per year and channel, rounding up.

    Requests are ranked by a seeded hash of their stratum and ID, and the lowest hashes are
    selected. To avoid sorting a stratum in a single task, it is split into ordered chunks, and
    per-chunk counts convert a row's rank within its chunk to its rank within the stratum.
    """
    sample_hash = xxhash64(lit(seed), *STRATUM_KEYS, "request_id")
    chunk = shiftright(sample_hash, 64 - _TICKET_CHUNK_BITS)
    candidates = requests.select(*STRATUM_KEYS, "request_id", chunk.alias("chunk"))
    sample_size = ceil(col("stratum_size") / one_in)
    selected_chunks = (
        _compute_chunk_offsets(candidates.distinct())
        .withColumnRenamed("total", "stratum_size")
        .filter(col("offset") < sample_size)
    )
    sampled_df = (
        join_by_key(candidates, selected_chunks, _CHUNK_KEYS)
        .distinct()
        .withColumn("position", _rank_in_stratum(sample_hash, "request_id"))
        .filter(col("position") <= sample_size)
        .select(*STRATUM_KEYS, "request_id", "stratum_size")
    )
    partitioned_df = materialize(
        sampled_df.repartitionByRange(*STRATUM_KEYS, "request_id").withColumn(
            "chunk", spark_partition_id()
        )
    )
    return partitioned_df.join(
        _compute_chunk_offsets(partitioned_df), _CHUNK_KEYS
    ).select(
        *STRATUM_KEYS,
        _rank_in_stratum("request_id").alias("sample_no"),
        "request_id",
        "stratum_size",
        (col("stratum_size") / sample_size).alias("weight"),
    )


def _compute_chunk_offsets(df: DataFrame) -> DataFrame:
    """Return each chunk's starting row ``offset`` in its stratum and the stratum's ``total``."""
    stratum_window = Window.partitionBy(*STRATUM_KEYS)
    offset = F.sum("count").over(stratum_window.orderBy("chunk")) - col("count")
    total = F.sum("count").over(stratum_window)
    chunk_sizes = df.groupBy(_CHUNK_KEYS).count()
    return chunk_sizes.select(
        *_CHUNK_KEYS, offset.alias("offset"), total.alias("total")
    )


def _rank_in_stratum(*sort_keys: Column | str) -> Column:
    return col("offset") + row_number().over(
        Window.partitionBy(*_CHUNK_KEYS).orderBy(*sort_keys)
    )
