"""Read the raw and stage zones with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from curbledger.schemas import CURATED_SCHEMA, LONG, RAW_SCHEMA, build_schema

STAGE_FILE_PATTERN = "part*"


def read_raw(
    spark: SparkSession, location: str, with_record_id: bool = False
) -> DataFrame:
    """Read all raw files in a directory or matching a glob pattern, without deduplicating."""
    schema = (
        build_schema(build_schema(record_id=LONG), RAW_SCHEMA)
        if with_record_id
        else RAW_SCHEMA
    )
    return spark.read.schema(schema).parquet(location)


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the curated rows, ignoring anything other than the curation job's part files."""
    return spark.read.schema(CURATED_SCHEMA).parquet(
        stage_dir, pathGlobFilter=STAGE_FILE_PATTERN
    )
