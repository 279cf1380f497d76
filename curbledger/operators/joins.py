"""Skew-tolerant joins from a large DataFrame to a lookup table of any size with few rows per key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from curbledger.session import get_parallelism
from curbledger.storage import materialize_with_metrics

MAX_BROADCAST_SETTING = "spark.curbledger.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Only the most frequent keys are salted. Any other key accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
_SALTS_PER_CORE = 4


def total_bytes() -> Column:
    """Build an aggregate for the size in bytes of all rows serialized as JSON.

    File size is not a reliable substitute, since small files can hold a large table.
    """
    return zeroifnull(F.sum(octet_length(to_json(struct("*")))))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes < int(
        spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class SizedTable:
    """A materialized table whose size has been measured, reusable across joins."""

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, lookup_df: DataFrame) -> "SizedTable":
        lookup_df, size_bytes = materialize_with_metrics(lookup_df, total_bytes())
        return cls(lookup_df, can_broadcast(lookup_df.sparkSession, size_bytes))

    def with_names(self, *names: str) -> "SizedTable":
        return SizedTable(self.table.toDF(*names), self.is_small)

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to this table with an inner, left, semi or anti join.

        A small table is broadcast to avoid shuffling ``df``. Otherwise both sides are shuffled and
        hot keys are salted. Streaming input is not salted, as it cannot be scanned for hot keys.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        if df.isStreaming:
            return df.join(self.table, list(keys), how)
        return _salted_join(df, self.table, keys, how)


def join_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` once, choosing the strategy from the lookup's measured size."""
    return SizedTable.measure(lookup_df).join_to(df, keys, how)


def find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks needed for its rows.

    A key is hot if it has more than one task's share of the rows. An approximate top-k sketch
    finds these keys in a single scan, without shuffling the rows.
    """
    top_k_expr = call_function("approx_top_k", key_hash, lit(_MAX_SALTED_KEYS))
    top_keys, num_rows = df.agg(top_k_expr, F.count("*")).first()
    num_tasks = get_parallelism(df.sparkSession) * _SALTS_PER_CORE
    return {
        key: math.ceil(num_tasks * count / num_rows)
        for key, count in top_keys
        if num_tasks * count > num_rows
    }


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted to mitigate skew.

    The salt comes from the input partition ID rather than a random number, so task retries are
    deterministic.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the keys {list(keys)} need the same types on both sides to hash alike"
        )
    num_salts = _salt_count(df, xxhash64(*keys))
    salted_df = df.withColumn("salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _salt_count(df: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count, proportional to its frequency to limit lookup replication."""
    hot_keys = find_hot_keys(df, key_hash)
    if not hot_keys:
        return lit(1)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(key_hash.isin(*hot_keys), salt_counts[key_hash]).otherwise(1)
