"""Publish the stage zone as the main table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from curbledger.functions.flags import CLOSED, has_status
from curbledger.schemas import CURATED_SCHEMA
from curbledger.sinks import catalog
from curbledger.sinks.main_table import PARTITION_COLUMN, MainTable
from curbledger.sources.zones import STAGE_FILE_PATTERN


def register_stage_table(
    spark: SparkSession, stage_path: str, stage_table: str
) -> DataFrame:
    """Create or replace the external table over the stage files."""
    return catalog.create_external_table(
        spark, stage_table, stage_path, CURATED_SCHEMA, STAGE_FILE_PATTERN
    )


def publish(stage_path: str, stage_table: str, main_table: MainTable) -> None:
    """Rebuild ``main_table`` from all rows under ``stage_path``. Safe to retry after a failure."""
    if stage_table.lower() == main_table.name.lower():
        raise ValueError(f"{stage_table} cannot be both the source and the target")
    main_table.replace(register_stage_table(main_table.spark, stage_path, stage_table))


def compute_control_totals(main_table: MainTable) -> DataFrame:
    """Compute the main table's control totals per month and channel, for comparing loads."""
    grouped = main_table.read().groupBy(PARTITION_COLUMN, "method_received")
    return grouped.agg(
        count("*").alias("requests"),
        count_if(has_status(CLOSED)).alias("closed_requests"),
        coalesce(F.sum("case_duration_days"), lit(0)).alias("total_duration_days"),
    )
