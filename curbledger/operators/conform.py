"""Parse the feed's JSON records into typed raw rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from curbledger import schemas
from curbledger.functions import casts, strict_json


def with_parsed_column(rows: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown inlines a plain projection into every filter, which would reparse the record
    for each field tested. Filters on a generator's output are not pushed below it.
    """
    return rows.withColumn(name, explode(array(parse_expr)))


def parse_records(feed_df: DataFrame) -> DataFrame:
    """Parse ``payload`` and add the source schema's fields and an ``is_record`` flag.

    Missing fields are null. ``is_record`` is false if the payload is not a JSON object.
    """
    record = strict_json.parse_object(col("payload"), schemas.SOURCE_SCHEMA)
    return with_parsed_column(feed_df, "record", record).select(
        *feed_df.columns, col("record").isNotNull().alias("is_record"), "record.*"
    )


def drop_required(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising if any is missing since that indicates source schema drift."""
    missing_cols = [name for name in names if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")
    return rows.drop(*names)


def strip_source_prefix(rows: DataFrame) -> DataFrame:
    """Rename source fields to their raw column names, leaving other columns unchanged."""
    rename_map = {
        name: name.removeprefix(schemas.SOURCE_PREFIX) for name in rows.columns
    }
    rename_map[schemas.SOURCE_ID_FIELD] = "request_id"
    return rows.toDF(*(rename_map[name] for name in rows.columns))


def cast_times(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the three timestamps. Malformed values become null, or fail the job if ``strict``."""
    return _cast_columns(rows, schemas.TIME_COLUMNS, casts.parse_time, strict)


def cast_coordinates(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the four coordinates. Malformed values become null, or fail the job if ``strict``."""
    return _cast_columns(
        rows, schemas.COORDINATE_COLUMNS, casts.parse_coordinate, strict
    )


def conform_to_raw_schema(
    source_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Rename and cast source fields to the raw schema, with the ``keep`` columns first."""
    return (
        source_df.transform(drop_required, schemas.REQUIRED_ADDRESS_FIELDS)
        .drop(*schemas.OPTIONAL_ADDRESS_FIELDS)
        .transform(strip_source_prefix)
        .transform(cast_times, strict)
        .transform(cast_coordinates, strict)
        .select(*keep, *schemas.RAW_COLUMNS)
    )


def parse_raw_rows(
    feed_df: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return one typed raw row for each ``payload`` that is a JSON object."""
    return conform_to_raw_schema(
        parse_records(feed_df).filter("is_record"), keep, strict
    )


def find_malformed_payloads(feed_df: DataFrame) -> DataFrame:
    """Return the rows of ``feed_df`` that :func:`parse_raw_rows` drops as malformed."""
    return parse_records(feed_df).filter(~col("is_record")).select(*feed_df.columns)


def _cast_columns(
    rows: DataFrame,
    names: Sequence[str],
    parse_fn: Callable[[Column], Column],
    strict: bool,
) -> DataFrame:
    parsed = {name: parse_fn(col(name)) for name in names}
    if strict:
        parsed = {
            name: casts.require_parsed(value, col(name), name)
            for name, value in parsed.items()
        }
    return rows.withColumns(parsed)
