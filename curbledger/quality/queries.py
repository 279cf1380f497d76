"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.dataset import Dataset
from curbledger.operators.lookup import Lookup
from curbledger.quality import feed, pages, ranges, raw, rules
from curbledger.sinks.folders import write_folder
from curbledger.storage import new_scratch_path


def record_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields in each feed record and check that there are at least 20."""
    return feed.record_widths(Dataset(spark, data_dir).table("feed_records"))


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed timestamps and coordinates that would fail to cast during strict ingestion."""
    return feed.cast_failures(Dataset(spark, data_dir).table("feed_records"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields and value types to detect added, renamed and removed fields."""
    return feed.detect_schema_drift(Dataset(spark, data_dir).table("feed_records"))


def page_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source fields that the first record of each logged page lacks."""
    return pages.page_columns(Dataset(spark, data_dir).table("feed_pages"))


def page_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged extract run fetched the complete feed."""
    return pages.run_audit(Dataset(spark, data_dir).table("feed_pages"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank and distinct values in each raw column."""
    return raw.column_profile(Dataset(spark, data_dir).table("raw_requests"))


def dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by curation and count them by month and reason."""
    raw_df = Dataset(spark, data_dir).table("raw_requests")
    dropped_df = write_folder(
        raw.find_incomplete_rows(raw_df), new_scratch_path(spark, "incomplete_rows")
    )
    return raw.losses_by_month(raw_df, dropped_df)


def repeated_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate request IDs in the extract, both exact duplicates and conflicting versions."""
    return raw.repeated_ids(Dataset(spark, data_dir).table("raw_requests"))


def value_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamp order, coordinate and zip code violations, and write out the failing rows."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.table("raw_requests")
    zip_lookup = Lookup.from_table(
        dataset.table("zip_areas").select("zip_code", "city")
    )
    write_folder(
        ranges.find_failing_rows(raw_df, zip_lookup),
        new_scratch_path(spark, "failing_rows"),
    )
    return ranges.summarize_checks(raw_df, zip_lookup)


def rule_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which values the city, status and channel rules map or leave unmatched."""
    dataset = Dataset(spark, data_dir)
    return rules.rule_coverage(dataset.table("raw_requests"), dataset.rules)


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for city spellings that the rules do not cover."""
    dataset = Dataset(spark, data_dir)
    return rules.alias_suggestions(
        dataset.table("raw_requests"),
        dataset.table("city_aliases"),
        dataset.table("zip_areas"),
    )
