"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from curbledger.storage import materialize


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows of each group.

    Each group is split into buckets by the first of ``order_cols``. Buckets are summed
    independently, and only their totals are combined. That column and ``group_cols`` must be
    non-null. Buckets are distributed across ``num_partitions`` partitions; by default Spark
    chooses the number based on their compressed size.
    """
    bucket_cols = [*group_cols, order_cols[0]]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    totals_df = df.groupBy(*bucket_cols).agg(F.sum(amount).alias(output_col))
    offsets_df = totals_df.withColumn(
        output_col, sum_preceding(col(output_col), group_cols, order_cols[:1])
    )
    if num_partitions:
        df = df.repartition(num_partitions, *bucket_cols)
    return df.join(offsets_df, bucket_cols).withColumn(
        output_col, col(output_col) + sum_preceding(amount, bucket_cols, order_cols)
    )


def with_rank(df: DataFrame, output_col: str, key_col: str) -> DataFrame:
    """Add ``output_col``, each row's zero-based rank ordered by the unique column ``key_col``."""
    partitioned_df = materialize(
        df.repartitionByRange(key_col).withColumn("range", spark_partition_id())
    )
    return with_exclusive_running_sum(
        partitioned_df, output_col, lit(1), [], ["range", key_col]
    ).drop("range")
