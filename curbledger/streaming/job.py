"""Base classes for streaming jobs: checkpointing, state store configuration and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbledger.schemas import UPDATE_SCHEMA
from curbledger.session import default_settings, get_parallelism
from curbledger.storage import Workspace, temporary_tables

# No watermark evicts state, so it grows with the number of requests and must be kept off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in ``path`` and its subdirectories as a stream."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in one workspace.

    A job restarted in the same workspace resumes from its checkpoint. An interrupted batch is
    retried, and all writes are idempotent, so the retry creates no duplicates.
    """

    input_schema = UPDATE_SCHEMA

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process ``stream`` every ``interval`` or, if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream).trigger(**trigger)
        # Queries copy these at startup. The first run permanently sets the state partition count.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with default_settings(self.spark, _STATE_DEFAULTS | shuffle_conf):
            return writer.start(checkpointLocation=self.workspace.folder("progress"))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    def unused_folders(self) -> list[str]:
        """Return large superseded outputs that can be expired while the job is stopped."""
        return []

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as currently stored."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class ForeachBatchJob(StreamJob):
    """A job that writes with ``foreachBatch``, for outputs the built-in sinks do not support."""

    def _transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. Aggregations emit only the groups updated in each batch."""
        return stream

    @abstractmethod
    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                self._write_batch(batch_df, batch_id)

        return (
            self._transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
