"""A merge-on-read table with one current row per key, updated by batch upserts."""

import json
import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import DatetimeType, NumericType, StructType

from curbledger import storage
from curbledger.operators.joins import can_broadcast, total_bytes
from curbledger.schemas import LONG, build_schema
from curbledger.sinks import catalog
from curbledger.sinks.folders import read_folders

BUCKET_BYTES = 128 << 20

# Lookups with up to this many keys use an IN filter, which enables bucket pruning.
_MAX_LISTED_KEYS = 1000


class _Snapshot(NamedTuple):
    """The base and delta folders that make up the table as of a batch, and their sizes."""

    batch_no: int = -1
    base: str | None = None
    buckets: int = 0
    base_bytes: int = 0
    changes: tuple[str, ...] = ()
    change_bytes: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet base table bucketed by key, plus one delta folder per subsequent batch.

    Each batch writes only its changed rows, and merging them on read never shuffles the base.
    Once there are ``compact_after`` deltas, or they outgrow the base, the table is compacted into
    a new base with one bucket per ``bucket_bytes`` of uncompressed data, since a task shuffles
    and sorts a whole bucket. A manifest records the current and previous snapshots, so each batch
    commits atomically and can be retried.
    """

    workspace: storage.Workspace
    label: str
    schema: StructType
    key: str = "request_id"
    bucket_bytes: int = BUCKET_BYTES
    compact_after: int = 30

    @property
    def spark(self) -> SparkSession:
        return self.workspace.spark

    @property
    def folder(self) -> str:
        return self.workspace.folder(self.label)

    def next_batch_no(self) -> int:
        return self._content().batch_no + 1

    def put(self, batch_no: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Retrying a batch replaces its earlier write."""
        previous = self._content(batch_no)
        name = storage.generate_unique_name("write")
        batch_df = df.select(
            *self.schema.names, lit(batch_no).cast(LONG).alias("batch_no")
        )
        batch_df.sortWithinPartitions(self.key).write.parquet(f"{self.folder}/{name}")
        size = previous.change_bytes + storage.get_folder_size(
            self.spark, f"{self.folder}/{name}"
        )
        deltas = (*previous.changes, name)
        updated = previous._replace(
            batch_no=batch_no, changes=deltas, change_bytes=size
        )
        if (
            len(deltas) >= self.compact_after
            or size > self.bucket_bytes + previous.base_bytes
        ):
            updated = self._compacted(updated)
        storage.update_text(
            self.spark, f"{self.folder}/_content", json.dumps([previous, updated])
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the previous one if ``before`` is the latest batch number."""
        return self._rows(self._content(before)).drop("batch_no")

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose key is in ``lookup_df``.

        Only matching rows are ranked or shuffled. Files are sorted by key, so min/max statistics
        let the scan skip data outside the key range.
        """
        key = col(self.key)
        keys_df, key_count, size_bytes, min_key, max_key = (
            storage.materialize_with_metrics(
                lookup_df.select(key).distinct(),
                count("*"),
                total_bytes(),
                F.min(key),
                F.max(key),
            )
        )
        parts = self._parts(self._content(before))
        if key_count <= _MAX_LISTED_KEYS:
            key_values = [value for (value,) in keys_df.collect()]
            parts = [part.filter(key.isin(key_values)) for part in parts]
        else:
            keys_df = (
                broadcast(keys_df) if can_broadcast(self.spark, size_bytes) else keys_df
            )
            pruned_parts = (
                part.filter(key.between(min_key, max_key)) for part in parts
            )
            parts = [part.join(keys_df, self.key, "semi") for part in pruned_parts]
        return self._newest(reduce(DataFrame.unionByName, parts)).select(
            self.schema.names
        )

    def unused_writes(self) -> list[str]:
        """Return folders that are safe to expire: not needed to read or retry the latest batch."""
        in_use = {
            name
            for snapshot in self._contents()
            for name in (snapshot.base, *snapshot.changes)
        }
        names = storage.find(self.spark, self.folder, "write_*")
        return [f"{self.folder}/{name}" for name in names if name not in in_use]

    def _contents(self) -> list[_Snapshot]:
        if not storage.exists(self.spark, f"{self.folder}/_content"):
            return [_Snapshot()]
        manifest = json.loads(storage.read_text(self.spark, f"{self.folder}/_content"))
        return [_Snapshot(*fields) for fields in manifest]

    def _content(self, before: int | None = None) -> _Snapshot:
        snapshots = [
            s for s in self._contents() if before is None or s.batch_no < before
        ]
        if not snapshots:
            raise ValueError(f"{self.folder} has gone on beyond batch {before}")
        return snapshots[-1]

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        delta_df, *base = self._parts(snapshot)
        latest_df = self._newest(delta_df) if len(snapshot.changes) > 1 else delta_df
        return (
            latest_df.unionByName(base[0].join(delta_df, self.key, "anti"))
            if base
            else latest_df
        )

    def _parts(self, snapshot: _Snapshot) -> list[DataFrame]:
        """Return a DataFrame of all deltas, followed by the base table if there is one."""
        folders = [f"{self.folder}/{name}" for name in snapshot.changes]
        delta_df = read_folders(
            self.spark, folders, build_schema(self.schema, batch_no=LONG)
        )
        return (
            [delta_df, self.spark.table(self._registered(snapshot))]
            if snapshot.base
            else [delta_df]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(desc("batch_no"))
        )
        return df.withColumn("age", row_number).filter("age = 1").drop("age")

    def _compacted(self, snapshot: _Snapshot) -> _Snapshot:
        memory_bytes = _estimate_in_memory_bytes(
            reduce(DataFrame.unionByName, self._parts(snapshot))
        )
        disk_bytes = snapshot.base_bytes + snapshot.change_bytes
        target_buckets = math.ceil(max(memory_bytes, disk_bytes) / self.bucket_bytes)
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        compacted = _Snapshot(
            snapshot.batch_no,
            storage.generate_unique_name("write"),
            min(target_buckets, max_buckets),
        )
        df = self._rows(snapshot).repartition(compacted.buckets, self.key)
        df.write.insertInto(self._registered(compacted))
        if snapshot.base:
            catalog.unregister_table(self.spark, self._registered(snapshot))
        size = storage.get_folder_size(self.spark, f"{self.folder}/{compacted.base}")
        return compacted._replace(base_bytes=size)

    def _registered(self, snapshot: _Snapshot) -> str:
        """Register the base table if needed and return its name.

        Spark can only get bucketing metadata from the catalog.
        """
        table = self.workspace.table_name(f"{self.label}_{snapshot.base}")
        if not self.spark.catalog.tableExists(table):
            folder = f"{self.folder}/{snapshot.base}"
            schema = build_schema(self.schema, batch_no=LONG)
            keys = f"(`{self.key}`)"
            bucket_clause = (
                f"CLUSTERED BY {keys} SORTED BY {keys} INTO {snapshot.buckets} BUCKETS"
            )
            catalog.register_table(self.spark, table, folder, schema, [bucket_clause])
        return table


def _estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per field plus the text size of variable-length values."""
    varlen_cols = (
        f.name
        for f in df.schema
        if not isinstance(f.dataType, NumericType | DatetimeType)
    )
    lengths = (
        zeroifnull(octet_length(df[name].cast("string"))) for name in varlen_cols
    )
    return df.agg(F.sum(sum(lengths, lit(8 * len(df.columns))))).first()[0] or 0
