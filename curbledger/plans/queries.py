"""Run the load jobs against a folder of input tables, writing to a scratch workspace."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from curbledger.dataset import Dataset
from curbledger.operators.curate import LENIENT_CURATION, curate
from curbledger.operators.joins import join_by_key
from curbledger.plans.compact import compact, get_monthly_file_stats
from curbledger.plans.ingest import ingest, open_landing
from curbledger.plans.landing import ExtractOptions
from curbledger.plans.layout import Layout
from curbledger.plans.reconcile import reconcile
from curbledger.plans.refresh import full_refresh
from curbledger.plans.responses import land_responses
from curbledger.plans.stage import build_stage
from curbledger.retry import RetryPolicy
from curbledger.sinks.main_table import MAIN_SCHEMA, PARTITION_COLUMN, MainTable
from curbledger.sources.endpoints import ArchiveEndpoint
from curbledger.sources.json_lines import read_json_lines, write_json_lines
from curbledger.sources.paged import PagingOptions, scan_pages
from curbledger.sources.zones import read_raw, read_stage
from curbledger.storage import (
    Workspace,
    materialize,
    new_scratch_path,
    temporary_folder,
    temporary_tables,
)


def create_scratch_layout(spark: SparkSession) -> Layout:
    """Create a layout with empty zones and new table names."""
    return Layout.within(Workspace.scratch(spark, "zones"))


def create_archive_endpoint(data: Dataset) -> ArchiveEndpoint:
    """Create an endpoint that serves the stored feed."""
    return ArchiveEndpoint.build(
        data.table("feed_records"), new_scratch_path(data.spark, "archive")
    )


def published(data: Dataset) -> MainTable:
    """Return a new main table populated with the curated extract."""
    main_table = create_scratch_layout(data.spark).main
    main_table.replace(data.curated())
    return main_table


def paged_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record with its offset and source page."""
    return scan_pages(spark, create_archive_endpoint(Dataset(spark, data_dir)))


def json_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as JSON Lines and read back its source fields, including corrupt lines."""
    json_dir = new_scratch_path(spark, "json_lines")
    write_json_lines(Dataset(spark, data_dir).table("feed_records"), json_dir)
    return read_json_lines(spark, json_dir)


def ingest_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full extract, converting malformed values to null, and return the raw zone."""
    endpoint = create_archive_endpoint(Dataset(spark, data_dir))
    layout = create_scratch_layout(spark)
    with temporary_folder(spark, "landing") as landing_dir:
        ingest(endpoint, landing_dir, layout.raw, layout.quarantine)
    return read_raw(spark, layout.raw.current())


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an extract after its first wave, resume it, and return the raw zone."""
    endpoint = create_archive_endpoint(Dataset(spark, data_dir))
    layout = create_scratch_layout(spark)
    first_wave_pages = 4
    page_size = min(
        PagingOptions().page_size,
        max(1, endpoint.record_count // (2 * first_wave_pages)),
    )
    options = ExtractOptions(PagingOptions(page_size))
    with temporary_folder(spark, "landing") as landing_dir:
        first_attempt = open_landing(spark, landing_dir, endpoint.revision())
        first_attempt.land_next_wave(
            endpoint, replace(options, pages_per_wave=first_wave_pages)
        )
        ingest(endpoint, landing_dir, layout.raw, layout.quarantine, options)
    return read_raw(spark, layout.raw.current(), with_record_id=True)


def land_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logged page responses as typed rows, deduplicated by run and offset."""
    layout = create_scratch_layout(spark)
    responses_df = Dataset(spark, data_dir).table("feed_pages")
    return land_responses(responses_df, layout.raw, layout.quarantine)


def curate_raw_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage zone from the latest extract and return its rows."""
    data = Dataset(spark, data_dir)
    stage_zone = create_scratch_layout(spark).stage
    build_stage(data.path("raw_requests"), stage_zone, data.rules)
    return read_stage(spark, stage_zone.current())


def curate_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the extract in lenient mode: drop fewer rows, alias only the city, and pad months."""
    data = Dataset(spark, data_dir)
    return curate(data.table("raw_requests"), data.rules, LENIENT_CURATION)


def weekly_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the main table."""
    return _run_full_refresh(Dataset(spark, data_dir)).main.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and reconcile monthly row counts and checksums across layers."""
    data = Dataset(spark, data_dir)
    return reconcile(_run_full_refresh(data), data.rules)


def main_table_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 1, 15),
    end: datetime = datetime(2023, 7, 1),
    channel: str = "app",
) -> DataFrame:
    """Read one channel's requests in a time range, pruning month partitions outside it."""
    return published(Dataset(spark, data_dir)).read_range(start, end, channel)


def compact_main_table(
    spark: SparkSession, data_dir: str, batches: int = 8
) -> DataFrame:
    """Load the main table in batches, compact it, and return its rows with monthly file counts."""
    main_table = create_scratch_layout(spark).main
    with temporary_tables(spark):
        curated_df = materialize(Dataset(spark, data_dir).curated())
        batch_expr = pmod(xxhash64(*curated_df.columns), batches)
        for batch_id in range(batches):
            main_table.append(batch_id, curated_df.filter(batch_expr == batch_id))
    compact(main_table)
    file_counts_df = get_monthly_file_stats(main_table).select(
        PARTITION_COLUMN, col("files").cast("int").alias("month_files")
    )
    return join_by_key(main_table.read(), file_counts_df, [PARTITION_COLUMN]).select(
        *MAIN_SCHEMA.names, "month_files"
    )


def _run_full_refresh(data: Dataset) -> Layout:
    layout = create_scratch_layout(data.spark)
    full_refresh(create_archive_endpoint(data), layout, data.rules, retry=RetryPolicy())
    return layout
