"""Predicates on request rows, and a helper that reports which ones match."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnan, isnull, lit, when

from curbledger.schemas import COORDINATE_COLUMNS

# Normalized statuses that job logic depends on.
OPEN = "Open"
CLOSED = "Closed"
DUPLICATE = "Duplicate"


def has_status(status: str) -> Column:
    return col("status_desc") == status


def is_missing(name: str) -> Column:
    """Check whether a raw column is null or NaN. Empty strings do not count as missing."""
    return isnull(name) | isnan(name) if name in COORDINATE_COLUMNS else isnull(name)


def any_missing(column_names: Iterable[str]) -> Column:
    return reduce(or_, map(is_missing, column_names), lit(False))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
