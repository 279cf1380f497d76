"""Queries that replay input tables through the streaming jobs in a scratch workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbledger.dataset import Dataset
from curbledger.functions.dates import epoch_micros
from curbledger.sinks.main_table import PARTITION_COLUMN
from curbledger.storage import Workspace
from curbledger.streaming.current import LiveMainTable, LiveMonthlySummary, LiveRequests
from curbledger.streaming.feed import FeedToMain
from curbledger.streaming.job import StreamJob
from curbledger.streaming.lateness import LateUpdateRouter
from curbledger.streaming.overdue import OverdueAlerts
from curbledger.streaming.redeliveries import (
    RedeliveryDeduplicator,
    SlidingWindowCounts,
)
from curbledger.streaming.replay import replay


def stream_feed_to_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, curate and append feed records as they arrive, and return the resulting table."""
    data = Dataset(spark, data_dir)
    job = FeedToMain(Workspace.scratch(spark, "feed_stream"), data.rules)
    return replay(data.table("feed_records"), col("record_id"), job).drop(
        PARTITION_COLUMN
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered request versions, deduplicated."""
    job = RedeliveryDeduplicator(Workspace.scratch(spark, "redeliveries"))
    return _replay_updates(Dataset(spark, data_dir), job)


def stream_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each request's latest version."""
    job = LiveRequests(Workspace.scratch(spark, "live_requests"))
    return _replay_updates(Dataset(spark, data_dir), job)


def stream_updates_to_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the main table from the extract, upsert the delivered updates and return it."""
    data = Dataset(spark, data_dir)
    job = LiveMainTable(Workspace.scratch(spark, "live_main"), data.rules)
    job.start_from(data.table("raw_requests"))
    return _replay_updates(data, job)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live month-by-channel summary of the latest request versions."""
    data = Dataset(spark, data_dir)
    job = LiveMonthlySummary(Workspace.scratch(spark, "live_summary"), data.rules)
    return _replay_updates(data, job)


def stream_surge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new requests per type in 24-hour windows that slide every six hours."""
    job = SlidingWindowCounts(Workspace.scratch(spark, "surges"))
    return _replay_updates(Dataset(spark, data_dir), job)


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per delivery that are over 72 hours behind the latest update previously seen."""
    job = LateUpdateRouter(Workspace.scratch(spark, "lateness"))
    return _replay_deliveries(Dataset(spark, data_dir), job)


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for requests that stayed open for 14 days after they were first seen."""
    data = Dataset(spark, data_dir)
    job = OverdueAlerts(
        Workspace.scratch(spark, "overdue"), data.lookup("status_rules")
    )
    return _replay_deliveries(data, job)


def _replay_updates(data: Dataset, job: StreamJob) -> DataFrame:
    return replay(data.table("request_updates"), col("update_id"), job)


def _replay_deliveries(data: Dataset, job: StreamJob) -> DataFrame:
    return replay(data.table("request_updates"), epoch_micros(col("delivered_at")), job)
