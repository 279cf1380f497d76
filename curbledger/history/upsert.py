"""Incrementally upsert daily updates into the current requests table, avoiding a full reload."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from curbledger.history.versions import latest_updates, latest_versions
from curbledger.schemas import LONG, RAW_COLUMNS, RAW_SCHEMA, TEXT, build_schema
from curbledger.sinks.keyed_table import BUCKET_BYTES, KeyedTable
from curbledger.storage import Workspace, keeps_only_result, temporary_tables

CURRENT_SCHEMA = build_schema(RAW_SCHEMA, last_update_id=LONG, outcome=TEXT)

_VERSION_COMPARISON_COLUMNS = (
    "request_id",
    "updated_date",
    "last_update_id",
    "outcome",
)


def initialize_current_rows(raw_df: DataFrame) -> DataFrame:
    """Build the initial current rows from a full extract, before any update is applied."""
    defaults = {"last_update_id": lit(None).cast(LONG), "outcome": lit("kept")}
    return latest_versions(raw_df).withColumns(defaults).select(CURRENT_SCHEMA.names)


def select_newer_updates(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return each request's latest update if it is an insert or is newer than the current row.

    The ``replaces`` column holds the superseded row, or null for an insert. Versions are ordered by
    ``updated_date`` and then ``update_id``, with nulls lowest. Merging is therefore idempotent and
    does not depend on batch order or batch boundaries.
    """
    existing_df = current_df.select("request_id", struct("*").alias("replaces"))
    replaces = col("replaces")
    incoming_version = struct("updated_date", "last_update_id")
    existing_version = struct(replaces["updated_date"], replaces["last_update_id"])
    is_inserted = replaces.isNull() | (replaces["outcome"] == "inserted")
    return (
        latest_updates(updates_df)
        .withColumnRenamed("update_id", "last_update_id")
        .join(existing_df, "request_id", "left")
        .filter(replaces.isNull() | (incoming_version > existing_version))
        .withColumn("outcome", when(is_inserted, "inserted").otherwise("updated"))
        .select(*CURRENT_SCHEMA.names, "replaces")
    )


def to_signed_rows(changes_df: DataFrame) -> DataFrame:
    """Return raw rows with ``sign`` +1 for each new version and -1 for the version it replaces."""
    replaces = col("replaces")
    addition = struct(lit(1).alias("sign"), *RAW_COLUMNS)
    retraction = struct(
        lit(-1).alias("sign"), *(replaces[n].alias(n) for n in RAW_COLUMNS)
    )
    signed_rows = array(addition, when(replaces.isNotNull(), retraction))
    return changes_df.select(inline(signed_rows)).dropna(subset="sign")


class CurrentRequests:
    """A persisted table of the latest version of every request. Requests are never deleted."""

    def __init__(self, workspace: Workspace, bucket_bytes: int = BUCKET_BYTES) -> None:
        self.table = KeyedTable(
            workspace, "current", CURRENT_SCHEMA, bucket_bytes=bucket_bytes
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Run the initial load from a full extract. The table must be empty."""
        if self.table.next_batch_no() > 0:
            raise ValueError(f"{self.table.folder} has been started already")
        self.table.put(0, initialize_current_rows(raw_df))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch, reading only the version comparison columns of the matching requests."""
        with temporary_tables(updates_df.sparkSession):
            existing_df = self.table.look_up(updates_df).select(
                *_VERSION_COMPARISON_COLUMNS
            )
            self.table.put(
                self.table.next_batch_no(),
                select_newer_updates(existing_df, updates_df),
            )

    def merge_tracked(
        self, updates_df: DataFrame, batch_no: int | None = None
    ) -> DataFrame:
        """Upsert a batch and return its changes for downstream tables.

        See :func:`select_newer_updates` for the output. A streaming job passes its own
        ``batch_no`` so that a replayed batch returns the same changes.
        """
        if batch_no is None:
            batch_no = self.table.next_batch_no()
        changes_df = self._changes(updates_df, batch_no)
        self.table.put(batch_no, changes_df)
        return changes_df

    def read(self) -> DataFrame:
        return self.table.read()

    @keeps_only_result
    def _changes(self, updates_df: DataFrame, batch_no: int) -> DataFrame:
        return select_newer_updates(
            self.table.look_up(updates_df, before=batch_no), updates_df
        )
