"""Rebuild raw rows from logged page responses without calling the endpoint again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from curbledger.operators.conform import conform_to_raw_schema, parse_records
from curbledger.operators.responses import with_payloads
from curbledger.plans.ingest import write_raw_zone
from curbledger.sinks.folders import Zone
from curbledger.storage import materialize, temporary_tables

_POSITION_KEYS = ("run_id", "record_offset")


def parse_response_elements(responses_df: DataFrame) -> DataFrame:
    """Explode valid responses into typed rows, keeping each failed response as one ``failed`` row.

    A response has failed if it has an error status, no status, or a body that is not a JSON array.
    """
    failed_response = when(isnull("payloads"), struct(*responses_df.columns)).alias(
        "failed"
    )
    exploded_payloads = posexplode_outer("payloads").alias("index", "payload")
    elements_df = (
        with_payloads(responses_df)
        .select("run_id", "response_id", "page_offset", "payloads", failed_response)
        .select("*", exploded_payloads)
        .withColumn("record_offset", col("page_offset") + col("index"))
        .select(*_POSITION_KEYS, "response_id", "failed", "payload")
    )
    return conform_to_raw_schema(
        parse_records(elements_df),
        keep=(*_POSITION_KEYS, "response_id", "failed", "is_record"),
    )


def deduplicate_records(elements_df: DataFrame) -> DataFrame:
    """Deduplicate by run and offset, keeping the record from the latest valid response.

    Records are parsed before the shuffle because typed rows are much smaller than the JSON. If the
    latest element is not a JSON object, it still supersedes earlier ones and produces no row.
    """
    dedup_window = Window.partitionBy(*_POSITION_KEYS).orderBy(desc("response_id"))
    candidates_df = elements_df.filter(isnotnull("record_offset")).drop("failed")
    latest_df = candidates_df.withColumn(
        "rank", row_number().over(dedup_window)
    ).filter("rank = 1")
    return latest_df.filter("is_record").drop("rank", "is_record")


def land_responses(
    responses_df: DataFrame, raw_zone: Zone, quarantine_zone: Zone
) -> DataFrame:
    """Quarantine failed responses, then write and return the deduplicated records."""
    with temporary_tables(responses_df.sparkSession):
        elements_df = materialize(parse_response_elements(responses_df))
        quarantine_zone.replace(
            elements_df.filter(isnotnull("failed")).select("failed.*")
        )
        return write_raw_zone(deduplicate_records(elements_df), raw_zone)
