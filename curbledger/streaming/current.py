"""Streaming jobs that maintain tables from the latest version of each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from curbledger.functions.flags import CLOSED, has_status
from curbledger.history.months import apply_changes
from curbledger.history.upsert import CurrentRequests, to_signed_rows
from curbledger.history.versions import latest_updates
from curbledger.operators.curate import CurationRules, curate
from curbledger.reports.dashboard import MONTH_AND_CHANNEL
from curbledger.schemas import INT, LONG, RAW_SCHEMA, TEXT, build_schema
from curbledger.sinks.folders import BatchFolders
from curbledger.sinks.keyed_table import KeyedTable
from curbledger.sinks.main_table import MainTable
from curbledger.storage import Workspace
from curbledger.streaming.job import ForeachBatchJob

_TOTAL_COLUMNS = ("requests", "closed_requests", "duration_days")
_SUMMARY_SCHEMA = build_schema(
    year=INT, month=TEXT, method_received=TEXT, **dict.fromkeys(_TOTAL_COLUMNS, LONG)
)


class LiveRequests(ForeachBatchJob):
    """Maintains a table of each request's latest version and delivery count.

    The state store tracks the latest version, so the cost of a batch depends only on its own rows.
    """

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = build_schema(RAW_SCHEMA, update_id=LONG, deliveries=LONG)
        self._table = KeyedTable(workspace, "live", schema)

    def result(self) -> DataFrame:
        return self._table.read()

    def unused_folders(self) -> list[str]:
        return self._table.unused_writes()

    def _transform(self, stream: DataFrame) -> DataFrame:
        return latest_updates(stream)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.put(batch_id, batch_df)


class LiveMainTable(ForeachBatchJob):
    """Maintains a main table with one row per request, rewriting only changed month partitions."""

    def __init__(self, workspace: Workspace, rules: CurationRules) -> None:
        super().__init__(workspace)
        self._rules = rules
        self._current = CurrentRequests(workspace)
        self._main = MainTable.within(workspace)

    def start_from(self, raw_df: DataFrame) -> None:
        """Bootstrap the tables from a full extract. Call this before the first batch."""
        self._current.start_from(raw_df)
        self._publish_all()

    def result(self) -> DataFrame:
        return self._main.read()

    def unused_folders(self) -> list[str]:
        return self._current.table.unused_writes() + self._main.unused_loads()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the job, first building the table from the current requests if it is missing."""
        if not self._main.is_published():
            self._publish_all()
        return super().start(stream, interval)

    def _publish_all(self) -> None:
        self._main.replace(curate(self._current.read(), self._rules))

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch 0 of the current requests table is reserved for the initial extract.
        apply_changes(
            self._main, self._current.merge_tracked(batch_df, batch_id + 1), self._rules
        )


class LiveMonthlySummary(ForeachBatchJob):
    """Maintains the month-by-channel summary as requests close, reopen or are corrected.

    Each batch adds its latest versions to the stored totals and retracts the superseded ones.
    The totals are integers, so retractions are exact and no rounding error accumulates.
    """

    def __init__(self, workspace: Workspace, rules: CurationRules) -> None:
        super().__init__(workspace)
        self._rules = rules
        self._current = CurrentRequests(workspace)
        self._summaries = BatchFolders(
            self.spark, workspace.folder("summary"), _SUMMARY_SCHEMA
        )

    def result(self) -> DataFrame:
        mean_days = try_divide("duration_days", "closed_requests").alias(
            "mean_duration_days"
        )
        return self._summaries.read_last().select("*", mean_days).drop("duration_days")

    def unused_folders(self) -> list[str]:
        return self._current.table.unused_writes()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._current.merge_tracked(batch_df, batch_id)
        sign = col("sign")
        deltas_df = curate(to_signed_rows(changes), self._rules, keep=["sign"]).select(
            *MONTH_AND_CHANNEL,
            sign.alias("requests"),
            (sign * has_status(CLOSED).cast("int")).alias("closed_requests"),
            (sign * coalesce("case_duration_days", lit(0))).alias("duration_days"),
        )
        summary_df = (
            deltas_df.unionByName(self._summaries.read_last(before=batch_id))
            .groupBy(*MONTH_AND_CHANNEL)
            .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        )
        self._summaries.write(batch_id, summary_df.filter(col("requests") > 0))
