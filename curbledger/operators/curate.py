"""Clean raw rows and add the derived columns used by reports. None of these steps shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, initcap, lit, when, year

from curbledger import schemas
from curbledger.functions import dates
from curbledger.functions.flags import CLOSED, any_missing, has_status
from curbledger.operators.lookup import Lookup

OTHER_CHANNEL = "other"


@dataclass(frozen=True)
class CurationRules:
    """Lookups that standardize a request's city, status and channel."""

    cities: Lookup
    statuses: Lookup
    channels: Lookup


@dataclass(frozen=True)
class CurationOptions:
    """Options that control how strictly rows are curated.

    Attributes:
        required: A row is dropped if any of these columns is null or NaN.
        alias_columns: Columns in which city aliases are replaced. Defaults to all text columns, so
            a county or request type that matches an alias is replaced too.
        padded_month: Whether ``month_created`` has a zero-padded month.
    """

    required: Sequence[str] = schemas.RAW_COLUMNS
    alias_columns: Sequence[str] = schemas.TEXT_COLUMNS
    padded_month: bool = False


STANDARD_CURATION = CurationOptions()
LENIENT_CURATION = CurationOptions(
    required=schemas.PUBLISHED_RAW_COLUMNS,
    alias_columns=("location_city",),
    padded_month=True,
)


def drop_incomplete(
    rows: DataFrame, required: Sequence[str] = schemas.RAW_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in a required column. Empty strings do not count as missing."""
    return rows.filter(~any_missing(required))


def title_case_city(rows: DataFrame) -> DataFrame:
    """Convert the city to title case. Only a plain space is treated as a word delimiter."""
    return rows.withColumn("location_city", initcap("location_city"))


def fold_status(rows: DataFrame, statuses: Lookup) -> DataFrame:
    """Map each raw status to its canonical value, leaving unmapped statuses unchanged."""
    return statuses.replace(rows, ["status_desc"])


def add_channel(rows: DataFrame, channels: Lookup) -> DataFrame:
    """Add ``method_received``, the channel of the intake method, defaulting to ``other``."""
    mapped_df = channels.find(rows, {"method_received": "method_received_desc"})
    return mapped_df.withColumn(
        "method_received", coalesce("method_received", lit(OTHER_CHANNEL))
    )


def add_calendar(rows: DataFrame, padded_month: bool = False) -> DataFrame:
    """Add ``year``, ``month`` and ``month_created``, derived from ``created_date``."""
    created_date = col("created_date")
    return rows.withColumns(
        {
            "year": year(created_date),
            "month": dates.month_name(created_date),
            "month_created": dates.month_key(created_date, padded_month),
        }
    )


def add_case_duration(rows: DataFrame) -> DataFrame:
    """Add ``case_duration_days`` for closed requests. Negative durations are preserved."""
    duration_days = dates.calendar_days_between(col("created_date"), col("status_date"))
    return rows.withColumn(
        "case_duration_days", when(has_status(CLOSED), duration_days)
    )


def curate(
    raw_df: DataFrame,
    rules: CurationRules,
    options: CurationOptions = STANDARD_CURATION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform batch or streaming raw rows to the curated schema, with the ``keep`` columns first.

    Order matters: aliases are listed in title case, and the duration needs the canonical status.
    """
    return (
        raw_df.transform(drop_incomplete, options.required)
        .transform(title_case_city)
        .transform(rules.cities.replace, options.alias_columns)
        .transform(fold_status, rules.statuses)
        .transform(add_channel, rules.channels)
        .transform(add_calendar, options.padded_month)
        .transform(add_case_duration)
        .select(*keep, *schemas.CURATED_COLUMNS)
    )
