"""Streaming jobs that deduplicate rows regardless of how often or how late they are redelivered."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, window

from curbledger.schemas import LONG, RAW_COLUMNS, RAW_SCHEMA, TEXT, TIME, build_schema
from curbledger.sinks.folders import BatchFolders
from curbledger.storage import Workspace
from curbledger.streaming.job import ForeachBatchJob

_WINDOW_SCHEMA = build_schema(window_start=TIME, window_end=TIME, type_desc=TEXT)


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation merges them
    before the shuffle. A row is new if and only if all its copies have the same batch timestamp.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class RedeliveryDeduplicator(ForeachBatchJob):
    """Stores each delivered version of a request once."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self._versions = BatchFolders(
            self.spark, workspace.folder("versions"), RAW_SCHEMA
        )

    def result(self) -> DataFrame:
        return self._versions.read()

    def _transform(self, stream: DataFrame) -> DataFrame:
        return first_arrivals(stream.select(*RAW_COLUMNS))

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._versions.write(batch_id, batch_df)


class SlidingWindowCounts(ForeachBatchJob):
    """Counts distinct requests per type in sliding windows over their creation time."""

    def __init__(
        self,
        workspace: Workspace,
        window_duration: timedelta = timedelta(hours=24),
        slide_duration: timedelta = timedelta(hours=6),
    ) -> None:
        super().__init__(workspace)
        self._spans = [
            f"{span.total_seconds():.0f} seconds"
            for span in (window_duration, slide_duration)
        ]
        schema = build_schema(_WINDOW_SCHEMA, requests=LONG)
        self._increments = BatchFolders(
            self.spark, workspace.folder("increments"), schema
        )

    def result(self) -> DataFrame:
        by_window = self._increments.read().groupBy(_WINDOW_SCHEMA.names)
        return by_window.agg(F.sum("requests").alias("requests"))

    def _transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.dropna(subset=["request_id", "type_desc", "created_date"])
            .select(window("created_date", *self._spans), "type_desc", "request_id")
            .select("window.start", "window.end", "type_desc", "request_id")
            .toDF(*_WINDOW_SCHEMA.names, "request_id")
            .transform(first_arrivals)
        )

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(_WINDOW_SCHEMA.names).agg(
            count("*").alias("requests")
        )
        self._increments.write(batch_id, increments_df)
