"""Track request status changes over time, which a full reload does not capture."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    make_dt_interval,
    max_by,
    row_number,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from curbledger.functions import dates
from curbledger.functions.flags import any_missing
from curbledger.functions.numbers import floor_div
from curbledger.operators.curate import fold_status
from curbledger.operators.joins import find_hot_keys
from curbledger.operators.lookup import Lookup

# An arbitrary Sunday at the time of the weekly report.
_REPORT_ANCHOR = datetime(1970, 1, 4, 4)
_WEEK = timedelta(weeks=1)

_HOUR_BUCKET_KEY = ["request_id", "hour"]


def status_periods(updates: DataFrame, status_lookup: Lookup) -> DataFrame:
    """Return one row per consecutive run of a request's normalized status, with ``next_status``.

    Versions of non-skewed requests are shuffled once. Hot keys, which have too many versions for
    one task, are sorted in hourly buckets that are then merged using one summary row per bucket.
    """
    valid_updates = updates.filter(
        ~any_missing(["request_id", "status_desc", "updated_date"])
    )
    versions = fold_status(valid_updates, status_lookup)
    key_hash = xxhash64("request_id")
    hot_keys = list(find_hot_keys(valid_updates, key_hash))
    non_skewed_versions = versions.filter(~key_hash.isin(hot_keys)).repartition(
        "request_id"
    )
    runs = _find_status_runs(
        _deduplicate_observations(non_skewed_versions), ["request_id"]
    )
    if hot_keys:
        runs = runs.union(
            _merge_hourly_runs(
                _deduplicate_observations(versions.filter(key_hash.isin(hot_keys)))
            )
        )
    return runs.select(
        "request_id",
        col("run_no").cast("int").alias("period_no"),
        "start.status",
        "start.valid_from",
        col("next.valid_from").alias("valid_to"),
        isnull("next").alias("is_current"),
        col("next.status").alias("next_status"),
    )


def summarize_transitions(periods: DataFrame) -> DataFrame:
    """Aggregate the frequency of each status transition and the wait time before it."""
    wait_hours = dates.hours_between(col("valid_from"), col("valid_to"))
    transitions = (
        periods.filter(~col("is_current"))
        .groupBy(
            col("status").alias("from_status"), col("next_status").alias("to_status")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("request_id").alias("requests"),
            avg(wait_hours).alias("mean_wait_hours"),
            F.max(wait_hours).alias("max_wait_hours"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.select(
        "from_status",
        "to_status",
        "moves",
        "requests",
        share.alias("from_share"),
        "mean_wait_hours",
        "max_wait_hours",
    )


def count_weekly_statuses_as_of(updates: DataFrame, status_lookup: Lookup) -> DataFrame:
    """Count requests per status as of each Sunday's report, using updates delivered by then.

    Counts are running sums of deltas: +1 in the week a request enters a status and -1 in the week
    it leaves, so the work does not grow with the number of reports.
    """
    micros_since_anchor = dates.micros_between(
        dates.timestamp_ntz_literal(_REPORT_ANCHOR), col("delivered_at")
    )
    week_micros = dates.timedelta_to_micros(_WEEK)
    last_week = updates.agg(F.max(floor_div(micros_since_anchor, week_micros))).scalar()
    request_window = Window.partitionBy("request_id").orderBy("week")
    status_intervals = (
        fold_status(updates.filter(isnotnull("request_id")), status_lookup)
        .groupBy(
            "request_id", (-floor_div(-micros_since_anchor, week_micros)).alias("week")
        )
        .agg(F.max(struct("updated_date", "update_id", "status_desc")).alias("newest"))
        .withColumn("status", F.max("newest").over(request_window)["status_desc"])
        .withColumn("next_week", lead("week").over(request_window))
    )
    count_deltas = stack(lit(2), col("week"), lit(1), col("next_week"), lit(-1))
    status_window = Window.partitionBy("status").orderBy("week")
    running_counts = (
        status_intervals.select("status", count_deltas.alias("week", "change"))
        .filter(col("week") <= last_week)
        .groupBy("status", "week")
        .agg(F.sum("change").alias("change"))
        .withColumn("requests", F.sum("change").over(status_window))
        .withColumn("until", coalesce(lead("week").over(status_window) - 1, last_week))
        .filter(col("requests") > 0)
    )
    weekly_counts = running_counts.withColumn(
        "week", explode(sequence("week", "until"))
    )
    return weekly_counts.select(
        _report_time(col("week")).alias("report_at"), "status", "requests"
    )


def _report_time(week: Column) -> Column:
    return dates.timestamp_ntz_literal(_REPORT_ANCHOR) + make_dt_interval(
        (week * _WEEK.days).cast("int")
    )


def _deduplicate_observations(versions: DataFrame) -> DataFrame:
    """Keep the status with the highest ``update_id`` for each request and timestamp."""
    grouped_versions = versions.groupBy(
        "request_id", col("updated_date").alias("valid_from")
    )
    return grouped_versions.agg(max_by("status_desc", "update_id").alias("status"))


def _find_status_runs(observations: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Return each run's ``start``, its ``run_no`` in the group and the ``next`` run's start."""
    window = Window.partitionBy(*partition_keys).orderBy("valid_from")
    run_start = struct("valid_from", "status")
    return (
        observations.withColumn("previous", lag("status").over(window))
        .filter(~col("status").eqNullSafe(col("previous")))
        .select(
            *partition_keys,
            run_start.alias("start"),
            row_number().over(window).alias("run_no"),
            lead(run_start).over(window).alias("next"),
        )
    )


def _merge_hourly_runs(observations: DataFrame) -> DataFrame:
    """Find status runs within hourly buckets, then merge them for each request."""
    hour_bucket = floor_div(
        dates.epoch_micros(col("valid_from")), dates.MICROS_PER_HOUR
    )
    runs = _find_status_runs(
        observations.withColumn("hour", hour_bucket), _HOUR_BUCKET_KEY
    )
    is_continuation = (col("run_no") == 1) & col("continues")
    # Every run has a matching bucket. A left join lets Spark compute the runs once for both sides.
    return (
        runs.join(_link_hour_buckets(runs), _HOUR_BUCKET_KEY, "left")
        .filter(~is_continuation)
        .select(
            "request_id",
            "start",
            (col("run_no") + col("shift")).alias("run_no"),
            coalesce("next", "next_after_hour").alias("next"),
        )
    )


def _link_hour_buckets(runs: DataFrame) -> DataFrame:
    """Compute the boundary metadata needed to merge a request's hourly buckets.

    ``continues`` is true if the bucket's first run continues from an earlier bucket, ``shift`` is
    the offset from its run numbers to period numbers, and ``next_after_hour`` is the first period
    that starts in a later bucket.
    """
    bucket_summaries = runs.groupBy(*_HOUR_BUCKET_KEY).agg(
        count("*").alias("runs"),
        F.min("start").alias("first"),
        F.min("next").alias("second"),
        F.max("start").alias("last"),
    )
    request_window = Window.partitionBy("request_id").orderBy("hour")
    later_hours_window = (
        Window.partitionBy("request_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    new_period_count = col("runs") - is_continuation.cast("int")
    first_new_period = when(is_continuation, col("second")).otherwise(col("first"))
    return bucket_summaries.withColumn(
        "continues",
        col("first.status").eqNullSafe(lag("last.status").over(request_window)),
    ).select(
        *_HOUR_BUCKET_KEY,
        "continues",
        (F.sum(new_period_count).over(request_window) - col("runs")).alias("shift"),
        last(first_new_period, ignorenulls=True)
        .over(later_hours_window)
        .alias("next_after_hour"),
    )
