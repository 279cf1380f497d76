"""Emit an alert for each request that stays open past its deadline."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, struct, when

from curbledger.functions.dates import timestamp_ntz_literal
from curbledger.functions.flags import OPEN, has_status
from curbledger.operators.curate import fold_status
from curbledger.operators.lookup import Lookup
from curbledger.schemas import TEXT, TIME, build_schema
from curbledger.sinks.folders import BatchFolders
from curbledger.storage import Workspace, materialize
from curbledger.streaming.job import ForeachBatchJob

_ALERT_SCHEMA = build_schema(
    request_id=TEXT, type_desc=TEXT, first_seen_at=TIME, due_at=TIME
)
_CLOCK_SCHEMA = build_schema(clock=TIME, previous_clock=TIME)


class OverdueAlerts(ForeachBatchJob):
    """Alerts once per request that stays continuously open for ``deadline`` after it is first seen.

    Updates must arrive in delivery order, and the latest delivery time serves as the clock. Each
    batch saves a watch list of pending open requests for the next batch, and alerts on those whose
    due time the clock has just passed. A batch reads only the state saved by the previous batch.
    """

    def __init__(
        self,
        workspace: Workspace,
        statuses: Lookup,
        deadline: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(workspace)
        self._statuses = statuses
        self._deadline = deadline
        self._watched = BatchFolders(
            self.spark, workspace.folder("watch_list"), _ALERT_SCHEMA
        )
        self._clocks = BatchFolders(
            self.spark, workspace.folder("clock"), _CLOCK_SCHEMA
        )
        self._alerts = BatchFolders(
            self.spark, workspace.folder("alerts"), _ALERT_SCHEMA
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def unused_folders(self) -> list[str]:
        return self._watched.superseded()

    def _transform(self, stream: DataFrame) -> DataFrame:
        delivered_at = col("delivered_at")
        # Rows missing a request ID or status are grouped under null and only advance the clock.
        request_id = when(isnotnull("status_desc"), col("request_id"))
        return (
            fold_status(stream, self._statuses)
            .groupBy(request_id.alias("request_id"))
            .agg(
                min_by("type_desc", struct(delivered_at, "update_id")).alias(
                    "type_desc"
                ),
                F.min(delivered_at).alias("first_seen_at"),
                F.min(when(~has_status(OPEN), delivered_at)).alias("settled_at"),
                F.max(delivered_at).alias("last_seen_at"),
            )
            .withColumn("due_at", col("first_seen_at") + lit(self._deadline))
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        previous_clock, clock = self._advance_clock(updates_df, batch_id)
        due_at = col("due_at")
        settled_at = col("settled_at")
        is_open = isnotnull("request_id") & (
            settled_at.isNull() | (settled_at > due_at)
        )
        unchanged_df = self._watched.read_last(before=batch_id).join(
            updates_df, "request_id", "anti"
        )
        watch_list_df = (
            updates_df.filter(is_open).select(_ALERT_SCHEMA.names).union(unchanged_df)
        )
        watch_list_df = self._watched.write(
            batch_id, watch_list_df.filter(due_at >= previous_clock)
        )
        self._alerts.write(batch_id, watch_list_df.filter(due_at < clock))

    def _advance_clock(
        self, updates_df: DataFrame, batch_id: int
    ) -> tuple[Column, Column]:
        """Save the latest delivery time and return its values before and after this batch."""
        previous_clock_df = self._clocks.read_last(before=batch_id)
        clock_df = updates_df.unionByName(
            previous_clock_df, allowMissingColumns=True
        ).agg(
            F.max(coalesce("last_seen_at", "clock")).alias("clock"),
            F.max("clock").alias("previous_clock"),
        )
        clock, previous_clock = self._clocks.write(batch_id, clock_df).first()
        return timestamp_ntz_literal(
            previous_clock or datetime.min
        ), timestamp_ntz_literal(clock or datetime.min)
