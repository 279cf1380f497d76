import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from curbledger.functions import strict_json
from curbledger.operators import conform
from curbledger.quality.feed import record_widths, detect_schema_drift
from curbledger.schemas import RAW_COLUMNS, SOURCE_FIELDS
from tests.support import (
    at,
    make_feed_df,
    get_executed_plan,
    make_feed_record,
    make_request,
    settings,
    values,
)

# Synthetic, deliberately corrupted payloads.
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    "[]",
    '[{"sr_number":"1"}]',
    '{"sr_number":"1"',
    '{"sr_number":"1"} x',
    '{"sr_number":"1"}]',
    '{"sr_number":"1"},{"sr_number":"2"}',
    '{"sr_number":"1"},{"sr_number":"2"}]',
    '{"sr_number":"1",}',
    "{'sr_number':'1'}",
    '{"sr_number":NaN}',
    '{"sr_number":"1","sr_number":"2 ,"":3}',
    '{"sr_number":"line\nbreak"}',
    '{"other":"\\x","sr_number":"1"}',
]


def conform_field_values(spark, field, inputs, column):
    feed = make_feed_df(
        spark, *(make_feed_record(**{field: raw_value}) for raw_value in inputs)
    )
    rows = values(conform.parse_raw_rows(feed, keep=["record_id"]), "record_id", column)
    return [value for _, value in rows]


def test_parses_feed_record_into_raw_row(spark):
    feed = make_feed_df(
        spark,
        make_feed_record(
            make_request(location_zip_code="07030"), extra="x", sr_location="y"
        ),
    )
    raw_df = conform.parse_raw_rows(feed)
    assert tuple(raw_df.columns) == RAW_COLUMNS
    assert raw_df.first().asDict() == make_request(location_zip_code="07030")


def test_payload_must_be_single_valid_json_object(spark):
    feed = make_feed_df(spark, "{}", ' {"sr_number":"1"}\n', *INVALID_PAYLOADS)
    assert values(conform.parse_raw_rows(feed), "request_id") == [None, "1"]
    assert conform.find_malformed_payloads(feed).count() == len(INVALID_PAYLOADS)


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    feed = make_feed_df(
        spark,
        '{"sr_number":"a","sr_number":"b"}',
        '{"sr_number":"a","sr_number":null}',
        '{"SR_NUMBER":"a"}',
        '{"sr_\\u006eumber":"\\u00e9"}',
        '{"sr_number":[1, true]}',
    )
    rows = values(
        conform.parse_raw_rows(feed, keep=["record_id"]), "record_id", "request_id"
    )
    assert [request_id for _, request_id in rows] == ["b", None, None, "é", "[1,true]"]


def test_parses_valid_timestamps(spark):
    inputs = [
        "2024-02-29",
        "2024-03-01T07",
        "2024-03-01 07:05",
        "2024-03-10T02:30:09.5",
    ]
    assert conform_field_values(
        spark, "sr_created_date", inputs, "created_date"
    ) == list(map(at, inputs))


def test_invalid_timestamps_become_null(spark):
    inputs = [
        *("", "2024", "2024-03", "2024-3-1", "2023-02-29", "0000-01-01", "03/01/2024"),
        *(
            " 2024-03-01",
            "2024-03-01\n",
            "2024-03-01T",
            "2024-03-01T24:00",
            "2024-03-01T10:00:60",
        ),
        *("2024-03-01T10:00:00Z", "2024-03-01T10:00-05:00", "2024-03-01T10:00:00.1234"),
    ]
    assert set(
        conform_field_values(spark, "sr_status_date", inputs, "status_date")
    ) == {None}


def test_coordinate_parsing(spark):
    inputs = ["-41.5", "+.5", "5.", "1E3", "1e999", 7, "NaN"]
    *numbers, nan = conform_field_values(spark, "sr_location_x", inputs, "location_x")
    assert numbers == [-41.5, 0.5, 5.0, 1000.0, math.inf, 7.0] and math.isnan(nan)
    inputs = [
        "",
        " 1",
        "1\n",
        "1,5",
        "1d",
        "0x1p3",
        "Infinity",
        "nan",
        "n/a",
        "١",
        True,
    ]
    assert set(conform_field_values(spark, "sr_location_x", inputs, "location_x")) == {
        None
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("column", ["updated_date", "location_lat"])
def test_strict_mode_fails_on_malformed_values_only(spark, ansi, column):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            len(
                conform.parse_raw_rows(
                    make_feed_df(spark, make_feed_record(), "{}"), strict=True
                ).collect()
            )
            == 2
        )
        with pytest.raises(
            PySparkException, match=f"malformed value in {column}: 'n/a'"
        ):
            feed = make_feed_df(spark, make_feed_record(**{f"sr_{column}": "n/a"}))
            conform.parse_raw_rows(feed, strict=True).collect()


def test_missing_column_raises_only_if_required(spark):
    records = conform.parse_records(make_feed_df(spark, make_feed_record()))
    assert (
        conform.conform_to_raw_schema(records.drop("sr_location_street_number")).count()
        == 1
    )
    with pytest.raises(ValueError, match="sr_location_map_tile"):
        conform.conform_to_raw_schema(records.drop("sr_location_map_tile"))


def test_strips_source_prefix_only_when_present(spark):
    df = spark.range(1).select(
        *(lit(1).alias(n) for n in ("sr_number", "sr_kind", "extra"))
    )
    assert conform.strip_source_prefix(df).columns == ["request_id", "kind", "extra"]


def test_filters_do_not_duplicate_json_parsing(sample):
    complete_df = conform.parse_raw_rows(sample.table("feed_records")).dropna()
    assert get_executed_plan(complete_df).count("from_json") == 1


def test_field_count_uses_distinct_top_level_keys(spark):
    def make_payload(key_count, suffix=""):
        return "{" + ",".join(f'"k{n}":null' for n in range(key_count)) + suffix + "}"

    feed = make_feed_df(
        spark,
        make_payload(20),
        make_payload(19, ',"k0":{"inner":1}'),
        make_payload(21)[:-1],
    )
    assert values(record_widths(feed), "record_id", "key_count", "is_complete") == [
        (0, 20, True),
        (1, 19, False),
        (2, None, False),
    ]


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    feed = make_feed_df(
        spark, '{"a":"1","b":"{}","c":"x","c":false}', '{"a":1,"b":{}}', "{}", "[]"
    )
    drift = detect_schema_drift(feed)
    assert values(
        drift.filter("NOT is_declared"), "field_name", "value_type", "record_share"
    ) == [
        ("a", "number", 1 / 3),
        ("a", "string", 1 / 3),
        ("b", "object", 1 / 3),
        ("b", "string", 1 / 3),
        ("c", "boolean", 1 / 3),
    ]
    assert values(drift.filter("value_type = 'absent'"), "field_name") == sorted(
        SOURCE_FIELDS
    )


def test_stringified_json_is_not_parsed_as_object(spark):
    feed = make_feed_df(spark, '["{}", "\\u007b}", {"a": "\\"{"}, 1, null]')
    elements = feed.select(strict_json.array_objects(col("payload"))).first()[0]
    assert elements == [None, None, '{"a":"\\"{"}', None, None]


def test_long_escaped_string_is_parsed_without_truncation(spark):
    text = 'é"{\\' * 200_000
    feed = make_feed_df(
        spark,
        make_feed_record(sr_type_desc=text),
        make_feed_record(sr_type_desc=text)[:900_000],
    )
    assert values(conform.parse_raw_rows(feed), "type_desc") == [text]
    drift = detect_schema_drift(feed).filter("field_name = 'sr_type_desc'")
    assert values(drift, "value_type", "records") == [("string", 1)]
