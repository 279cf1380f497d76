"""Append feed records to a month-partitioned table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from curbledger import storage
from curbledger.operators.conform import parse_raw_rows
from curbledger.operators.curate import CurationRules, curate
from curbledger.schemas import FEED_SCHEMA, LONG, build_schema
from curbledger.sinks.folders import read_folders
from curbledger.sinks.main_table import (
    MAIN_SCHEMA,
    PARTITION_COLUMN,
    with_partition_month,
)
from curbledger.streaming.job import StreamJob


class FeedToMain(StreamJob):
    """Stateless job that parses and curates feed records, skipping invalid payloads.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    This gives exactly-once output regardless of where the stream was interrupted.
    """

    input_schema = FEED_SCHEMA

    def __init__(self, workspace: storage.Workspace, rules: CurationRules) -> None:
        super().__init__(workspace)
        self._rules = rules
        self._folder = workspace.folder("main")

    def result(self) -> DataFrame:
        """Return the ``record_id``, curated columns and ``partition_month`` of each record."""
        folders = [self._folder] if storage.exists(self.spark, self._folder) else []
        return read_folders(
            self.spark, folders, build_schema(build_schema(record_id=LONG), MAIN_SCHEMA)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        curated_df = curate(
            parse_raw_rows(stream, keep=["record_id"]), self._rules, keep=["record_id"]
        )
        # Rebalancing writes a small month as one file and splits a large month across tasks.
        rebalanced_df = with_partition_month(curated_df).hint(
            "rebalance", PARTITION_COLUMN
        )
        writer = rebalanced_df.writeStream.format("parquet").partitionBy(
            PARTITION_COLUMN
        )
        return writer.option("path", self._folder)
