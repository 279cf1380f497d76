"""Parse logged endpoint responses. A valid response has HTTP status 200 and a JSON array body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from curbledger.functions import strict_json
from curbledger.operators.conform import with_parsed_column

_HTTP_OK = 200


def with_payloads(responses_df: DataFrame) -> DataFrame:
    """Add ``payloads``: the body's elements (null for non-objects), or null for a failed response."""
    payloads = strict_json.array_objects(col("body"))
    return with_parsed_column(responses_df, "payloads", _when_http_ok(payloads))


def with_record_count(responses_df: DataFrame) -> DataFrame:
    """Add ``records``: the number of elements in the body, or null for a failed response."""
    record_count = strict_json.array_length(col("body"))
    return with_parsed_column(responses_df, "records", _when_http_ok(record_count))


def _when_http_ok(value: Column) -> Column:
    return when(col("http_status") == _HTTP_OK, value)
