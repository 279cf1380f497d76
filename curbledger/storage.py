"""Manage directories and intermediate tables on the cluster's shared file system.

Paths go through the Hadoop FileSystem API, so any scheme that Spark can write to is supported.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from curbledger.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_table_root: ContextVar[str | None] = ContextVar("table_root", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbledger-"))
    return root or sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table that survives executor loss, and read it back.

    ``checkpoint`` would keep the plan's size estimate, and iterative joins multiply those estimates
    until planning stalls. A Parquet table reports its actual size and supports column pruning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch_table(rows))


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized ``rows``, followed by each metric's value observed during the write."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    ]
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    return materialized_df, *observation.get.values()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metrics(rows, count("*"))


def write_scratch_table(rows: DataFrame) -> str:
    """Write ``rows`` to a new scratch directory and return its path."""
    table_path = new_scratch_table_path(rows.sparkSession)
    rows.write.parquet(table_path)
    return table_path


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a unique table path, cleaned up when any enclosing ``temporary_tables`` block exits."""
    return (
        f"{_table_root.get() or get_shared_root(spark)}/{generate_unique_name('table')}"
    )


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for directories and catalog objects."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return qualify_path(
        spark, f"{get_shared_root(spark)}/{generate_unique_name(label)}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    temp_dir = new_scratch_path(spark, label)
    try:
        yield temp_dir
    finally:
        file_system, path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside this context when it exits."""
    with temporary_folder(spark, "tables") as temp_dir:
        token = _table_root.set(temp_dir)
        try:
            yield
        finally:
            _table_root.reset(token)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to materialize its result and delete its intermediate scratch tables.

    At least one of the job's arguments must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        session_candidates = (
            getattr(arg, "sparkSession", arg) for arg in (*args, *kwargs.values())
        )
        spark = next(
            candidate
            for candidate in session_candidates
            if isinstance(candidate, SparkSession)
        )
        result_path = new_scratch_table_path(spark)
        with temporary_tables(spark):
            result_df = job(*args, **kwargs)
            result_df.write.parquet(result_path)
        return result_df.sparkSession.read.schema(result_df.schema).parquet(result_path)

    return wrapper


@dataclass(frozen=True)
class Workspace:
    """A root directory and catalog namespace for a job's output."""

    spark: SparkSession
    root: str
    namespace: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Workspace":
        """Return a new, empty workspace under the shared root."""
        root = new_scratch_path(spark, label)
        return cls(spark, root, namespace=root.rpartition("/")[2])

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``, sorted and relative to ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    move(spark, _write_temp_file(spark, location, text), location)


def update_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically overwrite a small pointer file, creating it if it does not exist."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    temp_file = qualify_path(spark, _write_temp_file(spark, location, text))
    source = hadoop_fs.Path(temp_file)
    target = hadoop_fs.Path(qualify_path(spark, location))
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(source, target, rename_options)


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, creating parent directories. ``target`` must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def _write_temp_file(spark: SparkSession, beside: str, text: str) -> str:
    temp_file = f"{beside.rpartition('/')[0]}/{generate_unique_name('_draft')}"
    file_system, path = _resolve_hadoop_path(spark, temp_file)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())
    return temp_file


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
