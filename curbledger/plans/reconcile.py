"""Verify that no data was lost or altered between the layers of a load."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from curbledger.functions.numbers import sum_where
from curbledger.operators.curate import (
    STANDARD_CURATION,
    CurationOptions,
    CurationRules,
    curate,
)
from curbledger.plans.layout import Layout
from curbledger.schemas import CURATED_COLUMNS
from curbledger.sinks.main_table import PARTITION_COLUMN, with_partition_month
from curbledger.sources.zones import read_raw, read_stage


def reconcile(
    layout: Layout, rules: CurationRules, options: CurationOptions = STANDARD_CURATION
) -> DataFrame:
    """Return monthly row counts per layer and whether each layer is consistent with its upstream.

    Contents are compared by summing row hashes, which avoids shuffling the rows. This detects a
    step that was skipped or ran with different rules, even when the row counts match.
    """
    raw_df = read_raw(layout.raw.spark, layout.raw.current())
    stage_df = read_stage(layout.stage.spark, layout.stage.current())
    row_hash = xxhash64(*CURATED_COLUMNS)
    checksum_dfs = [
        _compute_layer_checksums("raw", with_partition_month(raw_df), lit(0)),
        _compute_layer_checksums(
            "expected", with_partition_month(curate(raw_df, rules, options)), row_hash
        ),
        _compute_layer_checksums("stage", with_partition_month(stage_df), row_hash),
        _compute_layer_checksums("main", layout.main.read(), row_hash),
    ]

    def sum_layer(layer: str, metric: str = "rows") -> Column:
        return sum_where(col("layer") == layer, col(metric))

    def layers_match(left: str, right: str) -> Column:
        return (sum_layer(left) == sum_layer(right)) & (
            sum_layer(left, "hashes") == sum_layer(right, "hashes")
        )

    return (
        reduce(DataFrame.unionByName, checksum_dfs)
        .groupBy(PARTITION_COLUMN)
        .agg(
            sum_layer("raw").alias("raw_rows"),
            (sum_layer("raw") - sum_layer("expected")).alias("incomplete_rows"),
            sum_layer("stage").alias("stage_rows"),
            sum_layer("main").alias("main_rows"),
            layers_match("expected", "stage").alias("stage_matches_raw"),
            layers_match("stage", "main").alias("main_matches_stage"),
        )
    )


def _compute_layer_checksums(layer: str, df: DataFrame, row_hash: Column) -> DataFrame:
    return df.groupBy(PARTITION_COLUMN).agg(
        lit(layer).alias("layer"),
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("hashes"),
    )
