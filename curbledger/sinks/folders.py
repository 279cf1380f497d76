"""Immutable Parquet outputs: each write creates a new folder instead of overwriting.

A folder becomes visible only after Spark writes its success marker. Failed writes therefore have
no effect, active readers keep their files, and jobs do not need delete permissions.
"""

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbledger import storage

_LOAD_PREFIX = "load-"
_LOAD_GLOB = _LOAD_PREFIX + "[0-9]" * 8
_SUCCESS_MARKER = "_SUCCESS"
_POINTER_FILE = "_current"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_folder(df: DataFrame, folder: str, max_rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new ``folder`` and return a DataFrame backed by the written files."""
    writer = df.write.option(_SUCCESS_MARKER_SETTING, True).option(
        "maxRecordsPerFile", max_rows_per_file
    )
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def require_disjoint_folders(spark: SparkSession, *folders: str) -> None:
    """Raise ValueError if one folder equals or contains another, which would mix their data."""
    paths = [
        storage.qualify_path(spark, folder).rstrip("/") + "/" for folder in folders
    ]
    for parent, child in permutations(paths, 2):
        if child.startswith(parent):
            raise ValueError(f"the folders {parent} and {child} overlap")


def write_load(df: DataFrame, folder: str, max_rows_per_file: int = 0) -> str:
    """Write ``df`` to the next numbered load in ``folder`` and return the load name."""
    load_names = storage.find(df.sparkSession, folder, _LOAD_GLOB)
    load_no = int(load_names[-1].removeprefix(_LOAD_PREFIX)) + 1 if load_names else 1
    load_name = f"{_LOAD_PREFIX}{load_no:08d}"
    write_folder(df, f"{folder}/{load_name}", max_rows_per_file)
    return load_name


def find_latest_loads(
    spark: SparkSession, folder: str, prefix: str, label: str = "*"
) -> dict[str, str]:
    """Map the label of each ``<prefix><label>`` subfolder to its latest complete load path."""
    markers = storage.find(
        spark, folder, f"{prefix}{label}/{_LOAD_GLOB}/{_SUCCESS_MARKER}"
    )
    parts = (marker.split("/") for marker in markers)
    return {
        name.removeprefix(prefix): f"{folder}/{name}/{load}" for name, load, _ in parts
    }


@dataclass(frozen=True)
class Zone:
    """A full-refresh data zone with a pointer file that identifies the current load."""

    spark: SparkSession
    folder: str

    @property
    def address(self) -> str:
        """Path to the pointer file, a text file that tells readers which sibling folder is current."""
        return f"{self.folder}/{_POINTER_FILE}"

    def replace(self, df: DataFrame, max_rows_per_file: int = 0) -> DataFrame:
        """Replace the zone's data with ``df`` and return a DataFrame backed by the written files."""
        load_name = write_load(df, self.folder, max_rows_per_file)
        storage.update_text(self.spark, self.address, load_name)
        return read_folders(self.spark, [f"{self.folder}/{load_name}"], df.schema)

    def is_loaded(self) -> bool:
        return bool(self._current_name())

    def current(self) -> str:
        """Return the path of the current load."""
        load_name = self._current_name()
        if not load_name:
            raise FileNotFoundError(f"{self.folder} has no complete load")
        return f"{self.folder}/{load_name}"

    def unused_loads(self) -> list[str]:
        """Return the paths of older loads, including failed ones, which are safe to expire."""
        current = self._current_name()
        names = storage.find(self.spark, self.folder, _LOAD_GLOB)
        return [f"{self.folder}/{name}" for name in names if name < current]

    def _current_name(self) -> str:
        """Return the load named in the pointer file, falling back to the latest complete load."""
        if storage.exists(self.spark, self.address):
            return storage.read_text(self.spark, self.address)
        markers = storage.find(
            self.spark, self.folder, f"{_LOAD_GLOB}/{_SUCCESS_MARKER}"
        )
        return max(markers, default="").partition("/")[0]


@dataclass(frozen=True)
class BatchFolders:
    """An append-only sink with idempotent retries: only a batch's latest complete load is read."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def write(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        folder = f"{self.folder}/batch-{batch_no:010d}"
        load_name = write_load(df, folder)
        return read_folders(df.sparkSession, [f"{folder}/{load_name}"], df.schema)

    def read(self) -> DataFrame:
        """Read all complete batches."""
        return read_folders(self.spark, self._loads(), self.schema)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest complete batch, limited to batch numbers below ``before`` if given.

        Streaming batch numbers are consecutive, so a stream finds its previous batch without
        listing all batches.
        """
        loads = self._loads(label=f"{before - 1:010d}") if before else []
        return read_folders(self.spark, loads or self._loads(before)[-1:], self.schema)

    def superseded(self) -> list[str]:
        """Return the loads that are safe to expire, assuming only the latest batch is read."""
        return self._loads()[:-2]

    def _loads(self, before: int | None = None, label: str = "*") -> list[str]:
        loads = find_latest_loads(self.spark, self.folder, "batch-", label)
        return [
            path
            for batch_no, path in loads.items()
            if before is None or int(batch_no) < before
        ]
