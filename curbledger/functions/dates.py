"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, datediff, get, lit, lpad, trunc, year

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would read ``dt`` in the system time zone."""
    if dt.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {dt}")
    return lit(dt.isoformat()).cast("timestamp_ntz")


def month_name(timestamp: Column) -> Column:
    """Return the full English month name."""
    return get(lit(MONTH_NAMES), F.month(timestamp) - 1)


def month_key(timestamp: Column, padded: bool = False) -> Column:
    """Return a year-month string: March 2024 is ``20243``, or ``202403`` when padded.

    Only the padded form sorts chronologically.
    """
    month = F.month(timestamp).cast("string")
    return concat(
        year(timestamp).cast("string"), lpad(month, 2, "0") if padded else month
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month."""
    return trunc(timestamp.cast("date"), "month")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``; negative if ``end`` is on an earlier day."""
    return datediff(end.cast("date"), start.cast("date"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
