"""Deduplicate extracts to one row per request, and diff them.

The latest row is selected with a ``max`` aggregate. This allows partial aggregation before the
shuffle, so a request with many rows does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from curbledger.functions.flags import join_matching_names
from curbledger.schemas import VALUE_COLUMNS

_OTHER_VALUES = tuple(name for name in VALUE_COLUMNS if name != "updated_date")


def extract_version_struct() -> Column:
    """Build a struct of extract values that sorts by ``updated_date``, then the other columns."""
    return struct("updated_date", *_OTHER_VALUES)


def update_version_struct() -> Column:
    """Build a struct of update values that sorts by ``updated_date``, then ``update_id``."""
    return struct("updated_date", "update_id", *_OTHER_VALUES)


def latest_versions(raw_df: DataFrame) -> DataFrame:
    """Return the latest row for each request in an extract, with the request's ``row_count``."""
    return (
        raw_df.filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            F.max(extract_version_struct()).alias("latest"),
            count("*").alias("row_count"),
        )
        .select(
            "request_id", *(f"latest.{name}" for name in VALUE_COLUMNS), "row_count"
        )
    )


def latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return each request's latest update and ``deliveries`` count, in batch or streaming mode."""
    value_columns = (f"latest.{name}" for name in (*VALUE_COLUMNS, "update_id"))
    return (
        updates_df.filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            F.max(update_version_struct()).alias("latest"),
            count("*").alias("deliveries"),
        )
        .select("request_id", *value_columns, "deliveries")
    )


def extract_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the requests added, removed or changed between two extracts, using one shuffle.

    ``is_silent`` flags a change without a new ``updated_date``, which an incremental load misses.
    """
    is_new = col("is_new")
    version_pairs_df = (
        old_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            F.max(when(~is_new, extract_version_struct())).alias("before"),
            F.max(when(is_new, extract_version_struct())).alias("after"),
        )
    )
    before, after = col("before"), col("after")
    in_both = before.isNotNull() & after.isNotNull()
    change_flags = {
        name: ~before[name].eqNullSafe(after[name]) for name in VALUE_COLUMNS
    }
    change_kind = (
        when(in_both, "changed").when(before.isNull(), "added").otherwise("removed")
    )
    return version_pairs_df.filter(~before.eqNullSafe(after)).select(
        "request_id",
        change_kind.alias("change_kind"),
        when(in_both, join_matching_names(change_flags)).alias("changed_columns"),
        before["status_desc"].alias("old_status"),
        after["status_desc"].alias("new_status"),
        (in_both & ~change_flags["updated_date"]).alias("is_silent"),
    )
