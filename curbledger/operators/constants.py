"""Small literal DataFrames, used to give reports a row for categories with no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def create_literal_df(
    spark: SparkSession, col_name: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one row per value, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(col_name)
    )
