"""Profiling, completeness and duplicate checks for a raw extract."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from curbledger import schemas
from curbledger.functions.dates import month_start
from curbledger.functions.flags import any_missing, is_missing, join_matching_names
from curbledger.functions.numbers import sum_where
from curbledger.operators.constants import create_literal_df
from curbledger.operators.joins import join_by_key

_COLUMNS_BY_KIND = {
    "text": schemas.TEXT_COLUMNS,
    "time": schemas.TIME_COLUMNS,
    "number": schemas.COORDINATE_COLUMNS,
}


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Compute missing, blank and distinct counts and max string length per column in one scan."""

    def build_value_struct(name: str) -> Column:
        typed_fields = (
            (col(name) if name in names else lit(None)).alias(kind)
            for kind, names in _COLUMNS_BY_KIND.items()
        )
        return struct(lit(name).alias("column_name"), *typed_fields)

    value_counts = (
        raw_df.select(inline(array(*map(build_value_struct, schemas.RAW_COLUMNS))))
        .groupBy("column_name", *_COLUMNS_BY_KIND)
        .agg(count("*").alias("copies"))
    )
    all_columns = create_literal_df(
        raw_df.sparkSession, "column_name", schemas.RAW_COLUMNS
    )
    frequency = col("copies")
    is_null = isnull("text") & isnull("time") & isnull("number")
    return (
        value_counts.unionByName(
            all_columns.withColumn("copies", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("total_rows"),
            sum_where(is_null, frequency).alias("null_rows"),
            sum_where(isnan("number"), frequency).alias("nan_rows"),
            sum_where(trim("text") == "", frequency).alias("blank_rows"),
            count_if(~is_null & ~isnan("number")).alias("distinct_values"),
            F.max(length("text")).alias("max_length"),
        )
    )


def find_incomplete_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that standard curation drops, each with its ``missing_columns``."""
    missing_cols = join_matching_names(
        {name: is_missing(name) for name in schemas.RAW_COLUMNS}
    )
    return raw_df.filter(any_missing(schemas.RAW_COLUMNS)).withColumn(
        "missing_columns", missing_cols
    )


def losses_by_month(raw_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Count the rows from :func:`find_incomplete_rows` by creation month and missing columns.

    ``only_unpublished`` flags the rows that lenient curation would have kept. Only the creation
    timestamp is read from ``raw_df``, to compute the monthly totals.
    """
    month = month_start(col("created_date")).alias("created_month")
    is_publishable = ~any_missing(schemas.PUBLISHED_RAW_COLUMNS)
    drop_reasons = dropped_df.select(
        month, "missing_columns", is_publishable.alias("only_unpublished")
    )
    counts = (
        drop_reasons.unionByName(raw_df.select(month), allowMissingColumns=True)
        .groupBy(drop_reasons.columns)
        .count()
    )
    is_total = isnull("missing_columns")
    month_total = F.max(when(is_total, col("count"))).over(
        Window.partitionBy("created_month")
    )
    return counts.select(
        "created_month",
        "missing_columns",
        col("count").alias("dropped_rows"),
        (col("count") / month_total).alias("month_share"),
        "only_unpublished",
    ).filter(~is_total)


def repeated_ids(raw_df: DataFrame) -> DataFrame:
    """Return duplicate request IDs and the columns in which their rows differ.

    ID hashes are counted first, so only the few candidate duplicates need a full row comparison.
    """
    hashed_df = raw_df.filter(isnotnull("request_id")).withColumn(
        "id_hash", xxhash64("request_id")
    )
    duplicate_hashes = (
        hashed_df.groupBy("id_hash").count().filter(col("count") > 1).select("id_hash")
    )
    candidates = join_by_key(hashed_df, duplicate_hashes, ["id_hash"], "semi")
    versions = candidates.groupBy(*schemas.RAW_COLUMNS).count()
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in schemas.VALUE_COLUMNS
    }
    return (
        versions.groupBy("request_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            join_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter(col("row_count") > 1)
    )
