"""Table I/O and column helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from curbledger.session import default_settings, get_parallelism
from curbledger.storage import get_folder_size

_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For rows of 1 MB or more, Parquet must check its buffer size after each row and keep row groups
# small enough to fit in a reader's memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it is a single file that Spark would not split."""
    path = f"{folder}/{table_name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = get_folder_size(spark, path) if len(df.inputFiles()) == 1 else 0
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, get_parallelism(spark))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _ROW_GROUP_BYTES
        else df
    )


@contextmanager
def small_batches() -> Iterator[None]:
    """Limit Arrow batches to a few megabytes, as the JVM and Python each hold several copies."""
    with default_settings(SparkSession.active(), _SMALL_BATCH_CONF):
        yield


@contextmanager
def released_shuffles() -> Iterator[None]:
    """Clean up shuffle files when a write finishes instead of at the next garbage collection."""
    with default_settings(SparkSession.active(), _SHUFFLE_CLEANUP_CONF):
        yield


@small_batches()
def write_large_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows of packed blocks to a new Parquet ``folder`` and read them back."""
    rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def null_to_empty(column_name: str) -> Column:
    return coalesce(col(column_name).cast("string"), lit("")).alias(column_name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text"))


def nest_doc_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``text`` and ``extra_columns``; nest the rest in ``doc`` to avoid name collisions."""
    doc = struct("*").withField("text", lit("")).alias("doc")
    return docs.select(doc, null_to_empty("text"), *extra_columns)


def unnest_doc_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct into top-level columns, adding or overwriting ``columns``."""
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return rows.select(doc.alias("doc")).select("doc.*")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
