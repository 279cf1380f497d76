"""Reports on time to close and the age of open requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    product,
    struct,
    when,
)

from curbledger.functions import dates
from curbledger.functions.flags import CLOSED, OPEN, has_status
from curbledger.functions.numbers import sum_where
from curbledger.operators.joins import join_by_key
from curbledger.storage import materialize

# Inclusive upper bound, in days, of each age band. The last band is unbounded.
AGE_BAND_LIMITS = (7, 30, 90, 365)

_DURATION_COLUMN = "case_duration_days"


def duration_percentiles(
    requests: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact, linearly interpolated duration percentiles per request type.

    ``percentiles`` maps output column names to percentiles. Values are computed from a histogram
    of whole days, which avoids sorting the individual requests of a type.
    """
    histogram = (
        requests.filter(isnotnull(_DURATION_COLUMN))
        .groupBy("type_desc", _DURATION_COLUMN)
        .count()
    )
    type_window = Window.partitionBy("type_desc")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(type_window.orderBy(_DURATION_COLUMN)),
            "closed_requests": F.sum("count").over(type_window),
        }
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("up_to") > position, col(_DURATION_COLUMN)))

    def percentile(percent: int) -> Column:
        position = (col("closed_requests") - 1) * percent / 100
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative_counts.groupBy("type_desc", "closed_requests").agg(
        F.min(_DURATION_COLUMN).alias("min_days"),
        (F.sum(col(_DURATION_COLUMN) * col("count")) / col("closed_requests")).alias(
            "mean_days"
        ),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
        F.max(_DURATION_COLUMN).alias("max_days"),
    )


def slow_cases(requests: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return closed requests with a duration above ``Q3 + iqr_multiplier * IQR`` for their type."""
    q1, q3 = col("q1"), col("q3")
    thresholds = duration_percentiles(requests, {"q1": 25, "q3": 75}).select(
        "type_desc", (q3 + iqr_multiplier * (q3 - q1)).alias("limit_days")
    )
    return (
        join_by_key(requests, thresholds, ["type_desc"])
        .filter(col(_DURATION_COLUMN) > col("limit_days"))
        .select(
            "request_id", "type_desc", "created_date", _DURATION_COLUMN, "limit_days"
        )
    )


def open_aging(requests: DataFrame) -> DataFrame:
    """Summarize open requests by type and age band, including the oldest request in each group.

    Ages are measured as of the latest creation date across requests of any status.
    """
    created_at = col("created_date")
    request_count = col("requests")
    daily_counts = materialize(
        requests.groupBy(
            created_at.cast("date").alias("day"),
            when(has_status(OPEN), col("type_desc")).alias("type_desc"),
        ).agg(
            count("*").alias("requests"),
            F.min(when(has_status(OPEN), struct(created_at, "request_id"))).alias(
                "oldest"
            ),
        )
    )
    return (
        daily_counts.withColumn(
            "age", datediff(daily_counts.agg(F.max("day")).scalar(), "day")
        )
        .dropna(subset="oldest")
        .groupBy("type_desc", _age_band(col("age")).alias("age_band"))
        .agg(
            F.sum(request_count).alias("open_requests"),
            (F.sum(col("age") * request_count) / F.sum(request_count)).alias(
                "mean_age_days"
            ),
            F.min("oldest")["request_id"].alias("oldest_request_id"),
        )
    )


def survival_curve(requests: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open, by channel and age.

    Open requests are right-censored at their current age, so recent requests do not bias the
    estimate toward faster closure.
    """
    created_day = col("created_date").cast("date")
    counts = materialize(
        requests.groupBy(
            "method_received",
            when(col(_DURATION_COLUMN) >= 0, col(_DURATION_COLUMN)).alias(
                "closed_after"
            ),
            when(has_status(OPEN), created_day).alias("open_since"),
        ).agg(count("*").alias("requests"), F.max(created_day).alias("newest"))
    )
    as_of_date = counts.agg(F.max("newest")).scalar()
    event_table = (
        counts.withColumn(
            "duration_days",
            coalesce("closed_after", datediff(as_of_date, "open_since")),
        )
        .dropna(subset="duration_days")
        .groupBy("method_received", "duration_days")
        .agg(
            F.sum("requests").alias("exits"),
            sum_where(isnotnull("closed_after"), col("requests")).alias("closures"),
        )
    )
    channel_window = Window.partitionBy("method_received")
    survival_rate = (col("at_risk") - col("closures")) / col("at_risk")
    at_risk = F.sum("exits").over(channel_window.orderBy(desc("duration_days")))
    return (
        event_table.withColumn("at_risk", at_risk)
        .filter(col("closures") > 0)
        .select(
            "method_received",
            "duration_days",
            "at_risk",
            "closures",
            product(survival_rate)
            .over(channel_window.orderBy("duration_days"))
            .alias("still_open_share"),
        )
    )


def closing_hour_quantiles(requests: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close per year and channel using mergeable sketches."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    hours = dates.hours_between(col("created_date"), col("status_date"))
    estimates = percentile_approx(hours, list(quantiles.values()), int(1 / rank_error))
    return (
        requests.filter(has_status(CLOSED))
        .groupBy("year", "method_received")
        .agg(
            count("*").alias("closed_requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _age_band(age: Column) -> Column:
    starts = (0, *(limit + 1 for limit in AGE_BAND_LIMITS))
    bands = (
        when(age <= end, f"{start}-{end}")
        for start, end in zip(starts, AGE_BAND_LIMITS)
    )
    return coalesce(*bands, lit(f"{starts[-1]}+"))
