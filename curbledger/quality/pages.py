"""Quality checks on the logged responses of extract runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    size,
    stack,
)

from curbledger import schemas
from curbledger.functions import strict_json
from curbledger.functions.numbers import floor_div, sum_where
from curbledger.operators.responses import with_payloads, with_record_count
from curbledger.quality.feed import MIN_FIELDS
from curbledger.storage import materialize

_POSITIONS_PER_BLOCK = 1 << 20


def page_columns(responses: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Report the source fields missing from the first record of each valid, non-empty page."""

    def missing_fields(names: Sequence[str]) -> Column:
        return array_join(array_except(lit(sorted(names)), col("names")), ",")

    field_names = coalesce(strict_json.object_keys(get("payloads", 0)), array())
    pages = (
        with_payloads(responses)
        .filter(size("payloads") > 0)
        .withColumn("names", field_names)
    )
    return pages.select(
        "response_id",
        size("payloads").alias("records"),
        size("names").alias("column_count"),
        missing_fields(schemas.REQUIRED_FIELDS).alias("missing_required"),
        missing_fields(schemas.OPTIONAL_ADDRESS_FIELDS).alias("missing_optional"),
    ).withColumn(
        "accepted",
        (col("column_count") >= min_fields) & (col("missing_required") == ""),
    )


def run_audit(responses: DataFrame) -> DataFrame:
    """Report failed calls, lost pages, overlaps, gaps and completeness for each run."""
    pages = materialize(
        with_record_count(responses)
        .groupBy("run_id", "page_offset", "records")
        .agg(
            count("*").alias("responses"),
            count_if(col("records") < col("page_limit")).alias("short_pages"),
        )
    )
    coverage_cols = ["covered_records", "refetched_records", "missing_records"]
    no_data_loss = (col("lost_pages") == 0) & (col("missing_records") == 0)
    return (
        _summarize_calls(pages)
        .join(_compute_coverage(pages), "run_id", "left")
        .fillna(0, coverage_cols)
        .select(
            "run_id",
            "responses",
            "bad_responses",
            "lost_pages",
            *coverage_cols,
            "reached_end",
        )
        .withColumn("is_complete", col("reached_end") & no_data_loss)
    )


def _summarize_calls(pages: DataFrame) -> DataFrame:
    calls_by_offset = pages.groupBy("run_id", "page_offset").agg(
        F.sum("responses").alias("calls"),
        sum_where(isnull("records"), col("responses")).alias("bad_calls"),
        F.sum("short_pages").alias("short_pages"),
    )
    return calls_by_offset.groupBy("run_id").agg(
        F.sum("calls").alias("responses"),
        F.sum("bad_calls").alias("bad_responses"),
        count_if(col("bad_calls") == col("calls")).alias("lost_pages"),
        (F.sum("short_pages") > 0).alias("reached_end"),
    )


def _compute_coverage(pages: DataFrame) -> DataFrame:
    """Count covered, refetched and missing records per run with a sweep line over page endpoints.

    This avoids enumerating record positions. Pages are split at block boundaries, so the blocks
    of a long run are processed independently.
    """
    start = col("page_offset")
    stop = col("page_offset") + col("records")
    blocks = sequence(
        *(floor_div(bound, _POSITIONS_PER_BLOCK) for bound in (start, stop - 1))
    )
    block_start = col("block") * _POSITIONS_PER_BLOCK
    endpoints = stack(
        lit(2),
        *(greatest(start, block_start), col("responses")),
        *(least(stop, block_start + _POSITIONS_PER_BLOCK), -col("responses")),
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("position")
    intervals = (
        pages.filter(col("records") > 0)
        .withColumn("block", explode(blocks))
        .select("run_id", "block", endpoints.alias("position", "change"))
        .groupBy("run_id", "block", "position")
        .agg(F.sum("change").alias("change"))
        .withColumn("fetches", F.sum("change").over(block_window))
        .withColumn("stop", lead("position").over(block_window))
        .filter(col("fetches") > 0)
    )
    length = col("stop") - col("position")
    end_offset = greatest(F.max("stop"), lit(0))
    return intervals.groupBy("run_id").agg(
        F.sum(length).alias("covered_records"),
        sum_where(col("fetches") > 1, length).alias("refetched_records"),
        (end_offset - sum_where(col("position") >= 0, length)).alias("missing_records"),
    )
