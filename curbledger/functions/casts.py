"""Strict casts for the feed's string values.

Spark's built-in casts trim whitespace and accept a bare year, a time zone or a ``d`` suffix.
Each of these masks malformed source data, so the format is validated first. Results do not
depend on ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d{1,3})?)?)?)?\z"
)
_NUMBER_PATTERN = r"\A(?:NaN|[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?)\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime with no time zone; return null for anything else."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_coordinate(text: Column) -> Column:
    """Parse a decimal number or ``NaN`` as a double; return null for anything else."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def require_parsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, failing the job if ``text`` is non-null but could not be parsed."""
    message = concat(lit(f"malformed value in {field_name}: '"), text, lit("'"))
    return when(text.isNotNull(), coalesce(parsed, raise_error(message)))
