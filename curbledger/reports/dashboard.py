"""Dashboard aggregates of request volume by time, channel and type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    hour,
    inline,
    isnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
)

from curbledger.functions import dates, geo
from curbledger.functions.flags import CLOSED, OPEN, has_status

MONTH_AND_CHANNEL = ("year", "month", "method_received")
FILTER_COLUMNS = ("year", "method_received", "status_desc", "location_county")

# Maps each output share column to its channel.
CHANNEL_SHARES = {
    "app_share": "app",
    "phone_share": "phone",
    "email_share": "e-mail",
    "web_share": "web",
}

# Maps each chart to its axis column and, for multi-series charts, its series column.
CHARTS = {
    "headline": (),
    "requests_by_year": ("calendar_year",),
    "requests_by_month": ("calendar_month",),
    "season": ("month",),
    "channels": ("method_received",),
    "channels_by_month": ("calendar_month", "method_received"),
    "statuses": ("status_desc",),
    "types": ("type_desc",),
    "counties": ("location_county",),
    "cities": ("location_city",),
    "zip_codes": ("location_zip_code",),
    "map": ("map_cell",),
}
CHART_MAP_ZOOM = 7

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def monthly_summary(requests: DataFrame) -> DataFrame:
    """Compute request counts and the mean time to close per month and channel."""
    return requests.groupBy(*MONTH_AND_CHANNEL).agg(
        count("*").alias("requests"),
        count_if(has_status(CLOSED)).alias("closed_requests"),
        avg("case_duration_days").alias("mean_duration_days"),
    )


def filter_cube(requests: DataFrame) -> DataFrame:
    """Compute summary metrics for every combination of the four filters, where null means "all".

    Nearly every request ID falls in a single cube cell, so it can be counted there and summed.
    Only IDs that span several cells are expanded into all 16 grouping sets for a distinct count.
    """
    by_request = requests.groupBy("request_id", *FILTER_COLUMNS).agg(
        count("*").alias("requests"),
        F.sum("case_duration_days").alias("days"),
        count("case_duration_days").alias("durations"),
    )
    cells_per_request = count("*").over(Window.partitionBy("request_id"))
    cells = (
        by_request.withColumn(
            "spanning_id", when(cells_per_request > 1, col("request_id"))
        )
        .groupBy("spanning_id", *FILTER_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in ("requests", "days", "durations")),
            count_if(isnull("spanning_id")).alias("confined_ids"),
        )
    )
    return cells.cube(*FILTER_COLUMNS).agg(
        F.sum("requests").alias("requests"),
        (F.sum("confined_ids") + count_distinct("spanning_id")).alias(
            "distinct_requests"
        ),
        try_divide(F.sum("days"), F.sum("durations")).alias("mean_duration_days"),
    )


def channel_mix(requests: DataFrame) -> DataFrame:
    """Compute each channel's share of requests per year and type."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    channel = col("method_received")
    return requests.groupBy("year", "type_desc").agg(
        count("*").alias("requests"),
        *(
            share(channel == value).alias(name)
            for name, value in CHANNEL_SHARES.items()
        ),
        share(~channel.isin(*CHANNEL_SHARES.values())).alias("other_share"),
    )


def weekly_profile(requests: DataFrame) -> DataFrame:
    """Count requests per channel for each of the 168 hours of the week; Monday is weekday 1."""
    created_at = col("created_date")
    hour_of_week = weekday(created_at.cast("date")) * _HOURS_PER_DAY + hour(created_at)
    channel_counts = (
        requests.groupBy("method_received", hour_of_week.alias("slot"))
        .count()
        .groupBy("method_received")
        .agg(
            map_from_entries(collect_list(struct("slot", "count"))).alias("by_slot"),
            F.sum("count").alias("total"),
        )
    )
    all_hours = sequence(lit(0), lit(_HOURS_PER_WEEK - 1))
    hourly_count = coalesce(try_element_at("by_slot", "slot"), lit(0))
    return channel_counts.withColumn("slot", explode(all_hours)).select(
        "method_received",
        (floor(col("slot") / _HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (col("slot") % _HOURS_PER_DAY).alias("hour_of_day"),
        hourly_count.alias("requests"),
        (hourly_count / col("total")).alias("channel_share"),
    )


def chart_data(requests: DataFrame) -> DataFrame:
    """Compute the metrics for all ``CHARTS`` in one scan, with a row per chart, label and series.

    Map labels are the grid cell's ``row:column``, or null for requests without valid coordinates.
    """
    labelled_df = requests.withColumns(
        {
            "calendar_year": col("year").cast("string"),
            "calendar_month": dates.month_key(col("created_date"), padded=True),
            "map_cell": geo.grid_cell_label(CHART_MAP_ZOOM),
        }
    )
    chart_keys = array(
        *(_chart_key(chart, *dimensions) for chart, dimensions in CHARTS.items())
    )
    return (
        labelled_df.select(inline(chart_keys), "status_desc", "case_duration_days")
        .groupBy("chart", "label", "series")
        .agg(
            count("*").alias("requests"),
            count_if(has_status(OPEN)).alias("open_requests"),
            count_if(has_status(CLOSED)).alias("closed_requests"),
            avg("case_duration_days").alias("mean_duration_days"),
        )
    )


def _chart_key(
    chart: str, label: str | None = None, series: str | None = None
) -> Column:
    def col_or_null(name: str | None) -> Column:
        return col(name) if name else lit(None).cast("string")

    return struct(
        lit(chart).alias("chart"),
        col_or_null(label).alias("label"),
        col_or_null(series).alias("series"),
    )
