"""The published table: partitioned by month and clustered by channel."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import DateType

from curbledger import storage
from curbledger.functions.dates import month_start, timestamp_ntz_literal
from curbledger.schemas import CURATED_COLUMNS, CURATED_SCHEMA, build_schema
from curbledger.sinks import catalog

PARTITION_COLUMN = "partition_month"
MAIN_SCHEMA = build_schema(CURATED_SCHEMA, partition_month=DateType())

_SORT_COLUMNS = (PARTITION_COLUMN, "method_received", "created_date")
_LOAD_PREFIX = "load"
_VERSION_PROPERTY = "curbledger.version"

# Maps each partition month (as its first day) to the name of the load containing its files.
Version = dict[date, str]


def with_partition_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PARTITION_COLUMN, month_start(col("created_date")))


def cluster_by_channel(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by month, channel and creation time into balanced partitions.

    A large month spans as many partitions as needed. The input partition ID is a tiebreaker, so
    even large groups of identical rows are split.
    """
    partitioned_df = rows.repartitionByRange(*_SORT_COLUMNS, spark_partition_id())
    return partitioned_df.sortWithinPartitions(*_SORT_COLUMNS)


@dataclass(frozen=True)
class MainTable:
    """A versioned catalog table with immutable data files.

    Each write goes to a new load folder under ``location``. The catalog is then updated, and
    finally a version file mapping each month to its load commits the write. That file is the source
    of truth, and the catalog is reconciled with it. A failed write therefore leaves the table
    unchanged, running queries keep their files, and no persistent metastore is required.
    """

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def within(cls, workspace: storage.Workspace) -> "MainTable":
        """Return the table with its default name and location in ``workspace``."""
        return cls(
            workspace.spark, workspace.table_name("requests"), workspace.folder("main")
        )

    def replace(self, rows: DataFrame) -> None:
        """Create or fully replace the table with the curated ``rows``."""
        self.switch_to(self.write_load(rows))

    def replace_months(self, rows: DataFrame, months: Iterable[date]) -> None:
        """Replace the partitions for ``months`` with ``rows``, dropping any that end up empty."""
        months = set(months)
        if not months:
            return
        written = self.write_load(rows)
        if unexpected_months := written.keys() - months:
            raise ValueError(
                f"rows lie outside the months to replace: {sorted(unexpected_months)}"
            )
        unchanged = {
            month: load for month, load in self.version().items() if month not in months
        }
        self.switch_to(unchanged | written)

    def append(self, batch_no: int, rows: DataFrame) -> None:
        """Append curated ``rows`` as new files in their month partitions.

        Files are staged and then moved into place. The append is idempotent: retrying a batch
        number only completes an interrupted call and never duplicates rows.
        """
        batch_path = f"{self.location}/appends/batch-{batch_no}"
        if not storage.exists(self.spark, batch_path):
            staging_path = (
                f"{self.location}/{storage.generate_unique_name(_LOAD_PREFIX)}"
            )
            _prepare_for_write(rows).write.partitionBy(PARTITION_COLUMN).parquet(
                staging_path
            )
            storage.move(self.spark, staging_path, batch_path)
        files = storage.find(self.spark, batch_path, f"{PARTITION_COLUMN}=*/part*")
        version = self.version() if self.is_published() else None
        load_by_month = dict.fromkeys(
            map(_parse_partition_month, files),
            storage.generate_unique_name(_LOAD_PREFIX),
        )
        if (load_by_month := load_by_month | (version or {})) != version:
            self.switch_to(load_by_month)
        for file in files:
            target_path = (
                f"{self.location}/{load_by_month[_parse_partition_month(file)]}/{file}"
            )
            storage.move(self.spark, f"{batch_path}/{file}", target_path)
        self._align_catalog()
        self.spark.catalog.refreshTable(self.name)

    def write_load(self, rows: DataFrame) -> Version:
        """Write curated ``rows`` to a new, unpublished load and return its month-to-load mapping."""
        return self.write_as_laid_out(_prepare_for_write(rows))

    def write_as_laid_out(self, rows: DataFrame, max_rows_per_file: int = 0) -> Version:
        """Write an unpublished load like ``write_load``, but without repartitioning.

        ``rows`` must already have the partition column and be sorted by it within each partition.
        """
        load = storage.generate_unique_name(_LOAD_PREFIX)
        writer = rows.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
            PARTITION_COLUMN
        )
        writer.parquet(f"{self.location}/{load}")
        folders = storage.find(
            self.spark, f"{self.location}/{load}", f"{PARTITION_COLUMN}=*"
        )
        return dict.fromkeys(map(_parse_partition_month, folders), load)

    def switch_to(self, version: Version) -> None:
        """Commit ``version`` as the current version. ``switch_to(version(back=1))`` rolls back."""
        version_no = max(self._version_numbers(), default=0) + 1
        version_json = json.dumps(
            {str(month): load for month, load in sorted(version.items())}, indent=0
        )
        try:
            self._register(version, version_no)
            storage.write_text(self.spark, self._version_file(version_no), version_json)
        except Exception:
            self._align_catalog()
            raise

    def is_published(self) -> bool:
        return bool(self._version_numbers())

    def version(self, back: int = 0) -> Version:
        """Return the current month-to-load mapping, or the one from ``back`` versions ago."""
        numbers = self._version_numbers()
        if len(numbers) <= back:
            raise FileNotFoundError(
                f"{self.location} has only {len(numbers)} published versions"
            )
        loads = json.loads(
            storage.read_text(self.spark, self._version_file(numbers[-1 - back]))
        )
        return {date.fromisoformat(month): load for month, load in loads.items()}

    def read(self) -> DataFrame:
        """Read all rows, with ``partition_month`` as the last column."""
        self._align_catalog()
        return self.spark.table(self.name)

    def read_range(
        self, start: datetime, end: datetime, channel: str | None = None
    ) -> DataFrame:
        """Read rows created in ``[start, end)``, optionally filtered by ``channel``.

        Spark cannot derive the partition filter from the timestamp filter, so both are applied to
        enable partition pruning.
        """
        created = col("created_date")
        last_day = (end - timedelta(microseconds=1)).date()
        predicate = col(PARTITION_COLUMN).between(start.date().replace(day=1), last_day)
        predicate &= (created >= timestamp_ntz_literal(start)) & (
            created < timestamp_ntz_literal(end)
        )
        if channel is not None:
            predicate &= col("method_received") == channel
        return self.read().filter(predicate).drop(PARTITION_COLUMN)

    def unused_loads(self) -> list[str]:
        """Return load folders not needed for reads or a rollback. Do not call during a write."""
        self._align_catalog()
        retained_offsets = range(min(2, len(self._version_numbers())))
        in_use = {
            load for back in retained_offsets for load in self.version(back).values()
        }
        names = storage.find(self.spark, self.location, f"{_LOAD_PREFIX}_*")
        return [f"{self.location}/{name}" for name in names if name not in in_use]

    def _version_file(self, version_no: int) -> str:
        return f"{self.location}/versions/{version_no}.json"

    def _version_numbers(self) -> list[int]:
        names = storage.find(self.spark, f"{self.location}/versions", "*.json")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def _align_catalog(self) -> None:
        """Sync the catalog with the latest version file, recovering from any interrupted job."""
        catalog_version = catalog.get_table_property(
            self.spark, self.name, _VERSION_PROPERTY
        )
        version_no = max(self._version_numbers(), default=None)
        if version_no and catalog_version != str(version_no):
            self._register(self.version(), version_no)
        elif catalog_version and not version_no:
            catalog.unregister_table(self.spark, self.name)

    def _register(self, version: Version, version_no: int) -> None:
        """Build a staging table and swap it in, so the table is unavailable only during the rename."""
        root = storage.qualify_path(self.spark, self.location)
        staging_table = f"{self.name}_incoming"
        properties = f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version_no}')"
        partitioning = f"PARTITIONED BY ({PARTITION_COLUMN})"
        catalog.register_table(
            self.spark, staging_table, root, MAIN_SCHEMA, [partitioning, properties]
        )
        partitions = [
            f"PARTITION ({PARTITION_COLUMN} = '{month}') "
            f"LOCATION {catalog.quote_literal(f'{root}/{load}/{PARTITION_COLUMN}={month}')}"
            for month, load in version.items()
        ]
        alter_table = f"ALTER TABLE {catalog.quote_identifier(staging_table)}"
        if partitions:
            self.spark.sql(f"{alter_table} ADD {' '.join(partitions)}")
        catalog.unregister_table(self.spark, self.name)
        self.spark.sql(f"{alter_table} RENAME TO {catalog.quote_identifier(self.name)}")


def _prepare_for_write(rows: DataFrame) -> DataFrame:
    return cluster_by_channel(with_partition_month(rows.select(*CURATED_COLUMNS)))


def _parse_partition_month(path: str) -> date:
    """Parse the month from the relative path of a partition folder or one of its files."""
    return date.fromisoformat(path.partition("/")[0].partition("=")[2])
