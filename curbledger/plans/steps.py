"""Run individual steps of the load jobs in isolation against a folder of input tables.

Use these to inspect a single step's output when debugging a load. Most return the step's input
columns alongside its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every

from curbledger import schemas
from curbledger.dataset import Dataset
from curbledger.functions import dates
from curbledger.operators import conform, curate
from curbledger.plans.ingest import write_raw_zone
from curbledger.plans.layout import Layout
from curbledger.plans.publish import register_stage_table, publish
from curbledger.plans.queries import published, create_scratch_layout
from curbledger.plans.stage import build_stage
from curbledger.sinks.main_table import PARTITION_COLUMN
from curbledger.sources.zones import read_raw, read_stage


def json_records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed record into its source fields, with null for missing keys."""
    records_df = conform.parse_records(Dataset(spark, data_dir).table("feed_records"))
    return records_df.filter("is_record").select("record_id", *schemas.SOURCE_FIELDS)


def drop_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records without the five address fields that the source always sends."""
    records_df = json_records_to_table(spark, data_dir)
    return conform.drop_required(records_df, schemas.REQUIRED_ADDRESS_FIELDS)


def drop_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the optional address fields, leaving only the fields stored in the raw zone."""
    return drop_required_columns(spark, data_dir).drop(*schemas.OPTIONAL_ADDRESS_FIELDS)


def strip_column_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the remaining fields to their raw column names, leaving values as strings."""
    return conform.strip_source_prefix(drop_optional_columns(spark, data_dir))


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three timestamp columns of each feed record."""
    records_df = conform.cast_times(strip_column_prefix(spark, data_dir))
    return records_df.select("record_id", *schemas.TIME_COLUMNS)


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four coordinate columns of each feed record."""
    records_df = conform.cast_coordinates(strip_column_prefix(spark, data_dir))
    return records_df.select("record_id", *schemas.COORDINATE_COLUMNS)


def raw_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed records to raw rows without paginating or writing them."""
    return conform.parse_raw_rows(Dataset(spark, data_dir).table("feed_records"))


def raw_chunked_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract to a raw zone with a per-file row limit and read it back."""
    return write_raw_zone(
        _read_raw_requests(spark, data_dir), create_scratch_layout(spark).raw
    )


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read this week's and last week's extracts as one table using a glob pattern."""
    return read_raw(spark, Dataset(spark, data_dir).path("{raw,prior}_requests"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that contain a null or NaN."""
    return curate.drop_incomplete(_read_raw_requests(spark, data_dir))


def city_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's original and title-cased city."""
    return curate.title_case_city(
        _select_with_original_value(spark, data_dir, "location_city")
    )


def city_alias_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's city before and after title casing and alias replacement."""
    alias_lookup = Dataset(spark, data_dir).lookup("city_aliases")
    return alias_lookup.replace(city_title_case(spark, data_dir), ["location_city"])


def status_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's original and normalized status."""
    status_lookup = Dataset(spark, data_dir).lookup("status_rules")
    return curate.fold_status(
        _select_with_original_value(spark, data_dir, "status_desc"), status_lookup
    )


def channel_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's intake method and the channel it maps to."""
    methods_df = _read_raw_requests(spark, data_dir).select(
        "request_id", "method_received_desc"
    )
    return curate.add_channel(
        methods_df, Dataset(spark, data_dir).lookup("channel_rules")
    )


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's creation timestamp and month name."""
    return _select_calendar_column(spark, data_dir, "month")


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's creation timestamp and year."""
    return _select_calendar_column(spark, data_dir, "year")


def year_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's creation timestamp and year-month key."""
    return _select_calendar_column(spark, data_dir, "month_created")


def calendar_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days from ``created_date`` to ``status_date``, regardless of status."""
    days = dates.calendar_days_between(col("created_date"), col("status_date")).alias(
        "days"
    )
    return _read_raw_requests(spark, data_dir).select(
        "request_id", "created_date", "status_date", days
    )


def closed_case_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's normalized status and, for closed cases, the duration."""
    status_lookup = Dataset(spark, data_dir).lookup("status_rules")
    df = curate.add_case_duration(
        curate.fold_status(_read_raw_requests(spark, data_dir), status_lookup)
    )
    return df.select("request_id", "status_desc", "case_duration_days")


def curated_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated extract without writing it."""
    return Dataset(spark, data_dir).curated()


def stage_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage zone after overwriting last week's extract with this week's."""
    data = Dataset(spark, data_dir)
    layout = _build_staged_layout(data, "prior_requests")
    build_stage(data.path("raw_requests"), layout.stage, data.rules, allow_empty=True)
    return read_stage(spark, layout.stage.current())


def external_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stage zone through its external table."""
    layout = _build_staged_layout(Dataset(spark, data_dir))
    return register_stage_table(spark, layout.stage.current(), layout.stage_table)


def replace_table_as_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the main table from the external table and return its rows."""
    layout = _build_staged_layout(Dataset(spark, data_dir))
    publish(layout.stage.current(), layout.stage_table, layout.main)
    return layout.main.read()


def month_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and creation time range of each main table partition."""
    main_df = published(Dataset(spark, data_dir)).read()
    return main_df.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("requests"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rows of each month and channel are contiguous in every main table file."""
    main_df = published(Dataset(spark, data_dir)).read()
    return (
        main_df.groupBy(PARTITION_COLUMN, "method_received", "_metadata.file_path")
        .agg(count("*").alias("rows"), _span(col("_metadata.row_index")).alias("span"))
        .groupBy(PARTITION_COLUMN, "method_received")
        .agg(
            F.sum("rows").alias("requests"),
            every(col("rows") == col("span")).alias("is_clustered"),
        )
    )


def _span(row_index: Column) -> Column:
    return F.max(row_index) - F.min(row_index) + 1


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("raw_requests")


def _select_with_original_value(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return _read_raw_requests(spark, data_dir).select(
        "request_id", col(name).alias("entered"), name
    )


def _select_calendar_column(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return curate.add_calendar(_read_raw_requests(spark, data_dir)).select(
        "request_id", "created_date", name
    )


def _build_staged_layout(data: Dataset, source_table: str = "raw_requests") -> Layout:
    layout = create_scratch_layout(data.spark)
    build_stage(data.path(source_table), layout.stage, data.rules)
    return layout
