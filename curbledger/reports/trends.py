"""Request volume trends. Every window here covers at most one row per calendar day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    make_date,
    sequence,
    sqrt,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from curbledger.functions.dates import month_start
from curbledger.functions.flags import OPEN, has_status
from curbledger.storage import materialize

_MONTHS_PER_YEAR = 12


def year_over_year(requests: DataFrame) -> DataFrame:
    """Return monthly counts per type with year-over-year growth and a trailing 12-month total."""
    month = month_start(col("created_date")).alias("created_month")
    counts = requests.groupBy("type_desc", month).agg(F.count("*").alias("requests"))
    type_window = Window.partitionBy("type_desc").orderBy("created_month")
    trailing_window = type_window.rowsBetween(1 - _MONTHS_PER_YEAR, Window.currentRow)
    prior_year_count = lag("requests", _MONTHS_PER_YEAR).over(type_window)
    return _fill_calendar(counts, "type_desc", "created_month", "MONTH").withColumns(
        {
            "year_ago_requests": prior_year_count,
            "growth": try_divide(col("requests") - prior_year_count, prior_year_count),
            "trailing_requests": F.sum("requests").over(trailing_window),
        }
    )


def volume_spikes(
    requests: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_requests: int = 5,
) -> DataFrame:
    """Return daily request counts per type, flagging spikes against a rolling baseline.

    The comparison uses exact integer arithmetic, so a day exactly at the threshold is never a spike.
    """
    day = col("created_date").cast("date").alias("created_day")
    counts = materialize(
        requests.groupBy("type_desc", day).agg(F.count("*").alias("requests"))
    )
    first_day = counts.agg(F.min("created_day")).scalar()
    has_baseline = datediff("created_day", first_day) >= baseline_days

    baseline_window = (
        Window.partitionBy("type_desc")
        .orderBy(unix_date("created_day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("requests").cast("decimal(15,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    scaled_excess = baseline_days * count - total
    scaled_variance = baseline_days * sum_of_squares - total * total
    exceeds_threshold = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > z_threshold**2 * scaled_variance
    )
    return counts.withColumns(
        {
            "baseline_mean": when(has_baseline, total.cast("double") / baseline_days),
            "baseline_stddev": when(
                has_baseline, sqrt(scaled_variance) / baseline_days
            ),
            "is_spike": has_baseline & (count >= min_requests) & exceeds_threshold,
        }
    )


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Return daily counts of started, ended and outstanding requests per channel.

    A request that is not open ends on its status date or its creation date, whichever is later.
    """
    start = col("created_date").cast("date")
    end = when(~has_status(OPEN), greatest(start, col("status_date").cast("date")))
    events = stack(lit(2), start, lit(True), end, lit(False))
    counts = (
        requests.select("method_received", events.alias("calendar_day", "is_start"))
        .dropna(subset="calendar_day")
        .groupBy("method_received", "calendar_day")
        .agg(
            count_if("is_start").alias("started"),
            count_if(~col("is_start")).alias("ended"),
        )
    )
    cumulative_window = Window.partitionBy("method_received").orderBy("calendar_day")
    return _fill_calendar(counts, "method_received", "calendar_day", "DAY").withColumn(
        "backlog", F.sum(col("started") - col("ended")).over(cumulative_window)
    )


def _fill_calendar(
    counts: DataFrame, key_col: str, period_col: str, unit: str
) -> DataFrame:
    """Zero-fill missing periods for each key across the full date range of ``counts``."""
    counts = materialize(counts)
    step = expr(f"INTERVAL 1 {unit}")
    min_date = col("span.first")
    max_date = col("span.last")
    bounds = counts.agg(
        struct(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
    )
    start = greatest(min_date, make_date("year", lit(1), lit(1)))
    end = least(max_date, make_date("year", lit(12), lit(31)))
    return (
        counts.select(key_col)
        .distinct()
        .withColumn("span", bounds.scalar())
        .withColumn("year", explode(sequence(year(min_date), year(max_date))))
        .select(key_col, explode(sequence(start, end, step)).alias(period_col))
        .join(counts, [key_col, period_col], "left")
        .fillna(0)
    )
