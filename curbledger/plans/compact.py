"""Compact the small files left by appends to the main table and recluster rows by channel."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    xxhash64,
)

from curbledger.operators.running import with_exclusive_running_sum
from curbledger.schemas import CURATED_COLUMNS
from curbledger.session import get_parallelism
from curbledger.sinks.main_table import MAIN_SCHEMA, PARTITION_COLUMN, MainTable

MAX_ROWS_PER_FILE = 100_000

# Spark sizes tasks by compressed bytes, but sorting clustered rows takes many times that in memory.
_ROWS_PER_TASK = 200_000


def compact(
    main_table: MainTable, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> list[date]:
    """Rewrite non-compact month partitions into as few files as possible and return those months.

    Row contents and the files of all other partitions are unchanged. The table switches to the
    new files atomically, so an interrupted run leaves it unchanged.
    """
    fragmented_df = (
        get_monthly_file_stats(main_table, max_rows_per_file)
        .filter("NOT is_compact")
        .select(PARTITION_COLUMN)
    )
    months = sorted(month for (month,) in fragmented_df.collect())
    if months:
        compacted_df = _repartition_for_compaction(
            main_table.read().filter(col(PARTITION_COLUMN).isin(months)),
            max_rows_per_file,
        )
        main_table.switch_to(
            main_table.version()
            | main_table.write_as_laid_out(compacted_df, max_rows_per_file)
        )
    return months


def get_monthly_file_stats(
    main_table: MainTable, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Return the file count (``files``) and an ``is_compact`` flag for each month partition.

    A partition is compact if no file exceeds the row limit, its files are at least half full on
    average, and their channel ranges overlap only at the boundaries.
    """
    min_channel, max_channel = (agg_fn("method_received") for agg_fn in (F.min, F.max))
    channel_window = Window.partitionBy(PARTITION_COLUMN).orderBy(
        min_channel, max_channel
    )
    file_stats = main_table.read().groupBy(PARTITION_COLUMN, "_metadata.file_path")
    overlaps_previous = lag(max_channel).over(channel_window) > min_channel
    file_stats = file_stats.agg(
        count("*").alias("rows"), overlaps_previous.alias("overlaps")
    )
    is_compact = (
        (F.max("rows") <= max_rows_per_file)
        & (count("*") <= ceil(2 * F.sum("rows") / max_rows_per_file))
        & (count_if("overlaps") == 0)
    )
    return file_stats.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("files"), is_compact.alias("is_compact")
    )


def _repartition_for_compaction(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Rank each month's rows by channel and day, then repartition in chunks of ``rows_per_file``.

    Ranking is split by source file, so even a large month is spread across many tasks. Files are
    identified by a hash of their path, because the path itself would be larger than the row.
    """
    num_partitions = max(
        get_parallelism(df.sparkSession), math.ceil(df.count() / _ROWS_PER_TASK)
    )
    day = col("created_date").cast("date")
    path_hash = xxhash64("_metadata.file_path")
    df = df.withColumn("stretch", struct("method_received", day, path_hash))
    order_cols = ["stretch", "created_date", *CURATED_COLUMNS]
    ranked_df = with_exclusive_running_sum(
        df, "rank", lit(1), [PARTITION_COLUMN], order_cols, num_partitions
    )
    chunked_df = ranked_df.repartition(
        num_partitions, PARTITION_COLUMN, expr(f"rank div {rows_per_file}")
    )
    return chunked_df.sortWithinPartitions(PARTITION_COLUMN, "rank").select(
        MAIN_SCHEMA.names
    )
