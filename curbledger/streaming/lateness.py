"""Route late-arriving updates to a separate output."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
)

from curbledger.operators.joins import SizedTable
from curbledger.schemas import LONG, TIME, UPDATE_SCHEMA, build_schema
from curbledger.sinks.folders import BatchFolders
from curbledger.storage import Workspace
from curbledger.streaming.job import ForeachBatchJob

ALLOWED_DELAY = timedelta(hours=72)

_COUNT_COLUMNS = ("delivered_rows", "late_rows", "undated_rows")
_REPORT_SCHEMA = build_schema(
    delivered_at=TIME, cutoff=TIME, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)
_DELIVERY_SCHEMA = build_schema(delivered_at=TIME, newest=TIME, newest_before=TIME)


class LateUpdateRouter(ForeachBatchJob):
    """Routes each update to ``late`` or ``on_time``, and reports row counts per delivery.

    An update is late if an earlier delivery had one that is newer by more than ``allowed_delay``.
    Spark's watermark advances once per batch and drops rows. This cutoff advances once per
    delivery, so results do not depend on batch boundaries. Deliveries must arrive in order. The
    only state a batch needs is a single row written by the previous batch.
    """

    def __init__(
        self, workspace: Workspace, allowed_delay: timedelta = ALLOWED_DELAY
    ) -> None:
        super().__init__(workspace)
        self._allowed_delay = allowed_delay
        self._report = BatchFolders(
            self.spark, workspace.folder("report"), _REPORT_SCHEMA
        )
        self._last = BatchFolders(
            self.spark, workspace.folder("last_delivery"), _DELIVERY_SCHEMA
        )
        self.late = BatchFolders(self.spark, workspace.folder("late"), UPDATE_SCHEMA)
        self.on_time = BatchFolders(
            self.spark, workspace.folder("on_time"), UPDATE_SCHEMA
        )

    def result(self) -> DataFrame:
        by_delivery = self._report.read().groupBy("delivered_at", "cutoff")
        return by_delivery.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermarks = SizedTable.measure(
            _compute_delivery_watermarks(
                batch_df, self._last.read_last(before=batch_id)
            )
        )
        self._last.write(
            batch_id, watermarks.table.orderBy(desc("delivered_at")).limit(1)
        )
        cutoff = col("newest_before") - lit(self._allowed_delay)
        updates_df = watermarks.join_to(batch_df, ["delivered_at"]).withColumn(
            "cutoff", cutoff
        )
        is_late = coalesce(col("updated_date") < col("cutoff"), lit(False))
        self.late.write(
            batch_id, updates_df.filter(is_late).select(UPDATE_SCHEMA.names)
        )
        self.on_time.write(
            batch_id, updates_df.filter(~is_late).select(UPDATE_SCHEMA.names)
        )
        report_df = updates_df.groupBy("delivered_at", "cutoff").agg(
            count("*").alias("delivered_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(isnull("updated_date")).alias("undated_rows"),
        )
        self._report.write(batch_id, report_df)


def _compute_delivery_watermarks(
    updates_df: DataFrame, last_delivery_df: DataFrame
) -> DataFrame:
    """Return the max update time in and before each delivery, resuming from ``last_delivery_df``.

    The running maximum is computed in two parts: within each day and across the batch's days.
    """
    deliveries_df = (
        updates_df.select("delivered_at", col("updated_date").alias("newest"))
        .unionByName(last_delivery_df, allowMissingColumns=True)
        .groupBy("delivered_at")
        .agg(F.max("newest").alias("newest"), F.max("newest_before").alias("carried"))
        .withColumn("day", col("delivered_at").cast("date"))
    )
    max_time = greatest("newest", "carried")
    preceding_frame = (Window.unboundedPreceding, -1)
    # All days in the batch share one window partition, which holds at most 366 rows per year.
    daily_window = (
        Window.partitionBy(isnull("day")).orderBy("day").rowsBetween(*preceding_frame)
    )
    intraday_window = (
        Window.partitionBy("day").orderBy("delivered_at").rowsBetween(*preceding_frame)
    )
    daily_df = deliveries_df.groupBy("day").agg(
        F.max(F.max(max_time)).over(daily_window).alias("past")
    )
    prior_max_time = greatest("carried", "past", F.max(max_time).over(intraday_window))
    return deliveries_df.join(daily_df, "day").select(
        "delivered_at", "newest", prior_max_time.alias("newest_before")
    )
