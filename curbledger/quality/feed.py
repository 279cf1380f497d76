"""Record-level data quality checks for the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from curbledger import schemas
from curbledger.functions import casts, strict_json
from curbledger.operators.conform import parse_records, with_parsed_column
from curbledger.operators.constants import create_literal_df
from curbledger.storage import materialize

MIN_FIELDS = 20


def record_widths(feed_df: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Count each record's distinct fields and flag whether it has at least ``min_fields``."""
    key_count = array_size(strict_json.object_keys(col("payload")))
    is_complete = coalesce(col("key_count") >= min_fields, lit(False))
    counts_df = with_parsed_column(feed_df, "key_count", key_count)
    return counts_df.select("record_id", "key_count", is_complete.alias("is_complete"))


def cast_failures(feed_df: DataFrame) -> DataFrame:
    """Return one row for each timestamp or coordinate that would fail a strict ingest."""

    def build_cast_check(column: str) -> Column:
        field_name = schemas.SOURCE_FIELD_BY_COLUMN[column]
        is_timestamp = column in schemas.TIME_COLUMNS
        parsed_value = (casts.parse_time if is_timestamp else casts.parse_coordinate)(
            col(field_name)
        )
        return struct(
            lit(field_name).alias("field_name"),
            when(parsed_value.isNull(), col(field_name)).alias("bad_value"),
            lit("time" if is_timestamp else "number").alias("expected"),
        )

    cast_checks = array(
        *map(build_cast_check, schemas.TIME_COLUMNS + schemas.COORDINATE_COLUMNS)
    )
    return (
        parse_records(feed_df)
        .select("record_id", inline(cast_checks))
        .dropna(subset="bad_value")
    )


def detect_schema_drift(feed_df: DataFrame) -> DataFrame:
    """Profile the feed's observed field names and value types against the declared fields.

    A declared field that never occurs is reported with the type ``absent``.
    """
    parsed_df = with_parsed_column(
        feed_df, "members", strict_json.object_members(col("payload"))
    )
    members_df = parsed_df.dropna(subset="members").select(
        "record_id", posexplode_outer("members").alias("index", "member")
    )
    field_name = strict_json.member_name(col("member"))
    value_type = strict_json.member_type(col("member"))
    # Count each record at its first member to get the total record count without parsing again.
    counts_df = materialize(
        members_df.groupBy(
            field_name.alias("field_name"), value_type.alias("value_type")
        ).agg(
            count("*").alias("records"),
            count_if(coalesce("index", lit(0)) == 0).alias("first_members"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
        )
    )
    observed_df = counts_df.dropna(subset="field_name").select(
        "field_name",
        "value_type",
        "records",
        (col("records") / counts_df.agg(F.sum("first_members")).scalar()).alias(
            "record_share"
        ),
        "first_record_id",
        "last_record_id",
    )
    is_declared = col("field_name").isin(*schemas.SOURCE_FIELDS)
    absent_df = (
        create_literal_df(feed_df.sparkSession, "field_name", schemas.SOURCE_FIELDS)
        .join(counts_df.filter(is_declared), "field_name", "anti")
        .withColumns(
            {"value_type": lit("absent"), "records": lit(0), "record_share": lit(0)}
        )
    )
    return observed_df.unionByName(absent_df, allowMissingColumns=True).withColumn(
        "is_declared", is_declared
    )
