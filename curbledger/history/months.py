"""Incrementally update the main table by rewriting only the changed month partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from curbledger.functions.numbers import sum_where
from curbledger.history.upsert import to_signed_rows
from curbledger.operators.curate import CurationRules, curate
from curbledger.operators.joins import join_by_key
from curbledger.schemas import CURATED_COLUMNS
from curbledger.sinks.main_table import (
    PARTITION_COLUMN,
    MainTable,
    with_partition_month,
)
from curbledger.storage import keeps_only_result, materialize

# Alias replacement also applies to request ids, so an id alone may not identify a curated row.
_ROW_KEY = ["request_id", "row_hash"]


def apply_changes(
    main: MainTable, changes: DataFrame, rules: CurationRules
) -> DataFrame:
    """Apply a merge's change set to a main table that has one row per request.

    A request can move to another month partition, or be deleted if its new version is incomplete.
    Changes with no effect after curation trigger no rewrite. The operation is idempotent, so it
    is safe to retry after a failure.

    Returns:
        The ``rows_added`` and ``rows_removed`` counts for each rewritten month.
    """
    net_changes = materialize(_compute_net_changes(changes, rules))
    net = col("net")
    monthly_counts = net_changes.groupBy(PARTITION_COLUMN).agg(
        sum_where(net > 0, net).alias("rows_added"),
        sum_where(net < 0, -net).alias("rows_removed"),
    )
    changed_months = [row[PARTITION_COLUMN] for row in monthly_counts.collect()]
    existing_rows = main.read().filter(col(PARTITION_COLUMN).isin(changed_months))
    changed_keys = _with_row_hash(net_changes).select(_ROW_KEY)
    unchanged_rows = join_by_key(
        _with_row_hash(existing_rows), changed_keys, _ROW_KEY, "anti"
    ).drop("row_hash")
    main.replace_months(
        unchanged_rows.unionByName(net_changes.filter(net > 0).drop("net")),
        changed_months,
    )
    return monthly_counts


@keeps_only_result
def apply_and_report(
    main: MainTable, changes: DataFrame, rules: CurationRules
) -> DataFrame:
    """Run :func:`apply_changes` and report each month's row count before and after."""
    counts_before = materialize(_count_rows_by_month(main, "rows_before"))
    change_counts = apply_changes(main, changes, rules)
    return (
        counts_before.join(
            _count_rows_by_month(main, "rows_after"), PARTITION_COLUMN, "full"
        )
        .join(change_counts, PARTITION_COLUMN, "left")
        .fillna(0)
        .withColumn("rewritten", col("rows_added") + col("rows_removed") > 0)
    )


def _compute_net_changes(changes: DataFrame, rules: CurationRules) -> DataFrame:
    return (
        curate(to_signed_rows(changes), rules, keep=["sign"])
        .groupBy(*CURATED_COLUMNS)
        .agg(F.sum("sign").alias("net"))
        .filter(col("net") != 0)
        .transform(with_partition_month)
    )


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("row_hash", xxhash64(*CURATED_COLUMNS))


def _count_rows_by_month(main: MainTable, count_column: str) -> DataFrame:
    return main.read().groupBy(PARTITION_COLUMN).agg(count("*").alias(count_column))
