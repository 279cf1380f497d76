"""Test data builders and helpers for comparing Spark results with SQL definitions."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbledger.dataset import TABLE_SCHEMAS
from curbledger.operators.curate import CurationRules, curate
from curbledger.operators.lookup import InlineLookup
from curbledger.schemas import (
    FEED_SCHEMA,
    RAW_SCHEMA,
    SOURCE_FIELD_BY_COLUMN,
    UPDATE_SCHEMA,
)

# All locations, requests and rules in the tests are synthetic.
CITY_ALIASES = {"V": "Velmarra", "Velm": "Velmarra", "Osperan County": "Velmarra"}
STATUS_RULES = {
    "New": "Open",
    "Resolved": "Closed",
    "Duplicate (closed)": "Duplicate",
    "Closed -Incomplete Information": "Closed -Incomplete",
}
CHANNEL_RULES = {
    "Phone": "phone",
    "Mobile Device": "app",
    "E-Mail": "e-mail",
    "Web": "web",
}
RULES = CurationRules(*map(InlineLookup, (CITY_ALIASES, STATUS_RULES, CHANNEL_RULES)))


def at(text):
    return datetime.fromisoformat(text)


def make_request(**changes):
    """Build a complete raw row with ``changes`` applied. Timestamps may be ISO strings."""
    row = {
        "request_id": "SR-1",
        "status_desc": "Closed",
        "type_desc": "Pothole",
        "method_received_desc": "Phone",
        "created_date": "2024-03-01 10:00",
        "status_date": "2024-03-04 09:00",
        "updated_date": "2024-03-04 09:00",
        "location_county": "OSPERAN",
        "location_city": "VELMARRA",
        "location_zip_code": "00141",
        "location_x": 2_000_000.0,
        "location_y": 7_000_000.0,
        "location_lat": 36.25,
        "location_long": -41.0,
    } | changes
    timestamp_columns = {name for name in row if name.endswith(("_date", "_at"))}
    return {
        k: at(v) if k in timestamp_columns and isinstance(v, str) else v
        for k, v in row.items()
    }


def update(update_id, delivered_at="2024-03-05 04:00", **changes):
    return make_request(update_id=update_id, delivered_at=delivered_at, **changes)


def make_feed_record(row=None, **changes):
    """Serialize a raw row as a JSON feed payload, overriding source fields with ``changes``."""
    fields = {
        SOURCE_FIELD_BY_COLUMN[name]: (
            value.isoformat(timespec="milliseconds")
            if isinstance(value, datetime)
            else str(value)
        )
        for name, value in (row or make_request()).items()
        if value is not None
    }
    return json.dumps(fields | changes)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark, *rows):
    return make_df(spark, rows, RAW_SCHEMA)


def make_curated_df(spark, *rows):
    return curate(make_raw_df(spark, *rows), RULES)


def make_updates_df(spark, *rows):
    return make_df(spark, rows, UPDATE_SCHEMA)


def make_feed_df(spark, *payloads):
    rows = (
        {"record_id": record_id, "payload": text}
        for record_id, text in enumerate(payloads)
    )
    return make_df(spark, rows, FEED_SCHEMA)


def values(df, *columns):
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def find_connected_components(edges):
    """Return the connected components of a small graph as a set of frozensets."""
    component_by_node = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables use the test rules or are left empty."""
    rules = {
        "city_aliases": CITY_ALIASES,
        "status_rules": STATUS_RULES,
        "channel_rules": CHANNEL_RULES,
    }
    for name, schema in TABLE_SCHEMAS.items():
        default_rows = [
            dict(zip(schema.names, entry)) for entry in rules.get(name, {}).items()
        ]
        table = pa.Table.from_pylist(
            tables.get(name, default_rows), to_arrow_schema(schema)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


@contextmanager
def settings(spark, changes):
    previous = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that there are no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that schema and rows match the SQL result, in any row order, within float tolerance."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _to_sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row):
    def key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.10g}") if isinstance(value, float) else value)

    return tuple(map(key, row))


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12) or (a != a and b != b)
    return a == b
