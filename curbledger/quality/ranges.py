"""Range and consistency checks for values that are well-formed but invalid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from curbledger.functions.flags import any_missing, join_matching_names
from curbledger.operators.lookup import Lookup


def find_failing_rows(raw_df: DataFrame, zip_lookup: Lookup) -> DataFrame:
    """Return rows that fail at least one check, listing the failures in ``failed_checks``."""
    checked_df = _with_zip_area(raw_df, zip_lookup).withColumn(
        "failed_checks", join_matching_names(_build_failure_conditions())
    )
    return checked_df.filter(col("failed_checks") != "").select(
        *raw_df.columns, "failed_checks"
    )


def summarize_checks(raw_df: DataFrame, zip_lookup: Lookup) -> DataFrame:
    """Return the tested row count, failed row count and failure rate for each check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            count(is_failure).alias("tested_rows"),
            count_if(is_failure).alias("failed_rows"),
        )
        for name, is_failure in _build_failure_conditions().items()
    ]
    return (
        _with_zip_area(raw_df, zip_lookup)
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("failed_share", try_divide("failed_rows", "tested_rows"))
    )


def _with_zip_area(raw_df: DataFrame, zip_lookup: Lookup) -> DataFrame:
    return zip_lookup.find(raw_df, {"zip_area": "location_zip_code"})


def _build_failure_conditions() -> dict[str, Column]:
    """Map each check name to a condition that is true on failure and null for untestable rows."""
    lat = col("location_lat")
    lon = col("location_long")
    zip_code = col("location_zip_code")
    has_point = ~any_missing(["location_lat", "location_long"])
    return {
        "status_before_created": col("status_date") < col("created_date"),
        "updated_before_status": col("updated_date") < col("status_date"),
        "point_out_of_range": when(
            has_point, ~(lat.between(-90, 90) & lon.between(-180, 180))
        ),
        "point_zero": when(has_point, (lat == 0) & (lon == 0)),
        "zip_format": ~zip_code.rlike(r"\A[0-9]{5}\z"),
        "zip_unknown": when(zip_code.isNotNull(), isnull("zip_area")),
    }
