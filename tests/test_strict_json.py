"""Fuzz the strict JSON functions against Python's parser using mutated documents."""

import json
import random
from typing import NamedTuple

import pytest
from pyspark.sql.functions import array, col, transform

from curbledger.functions import strict_json
from curbledger.plans import queries as loads
from curbledger.quality.queries import strict_cast_failures
from curbledger.schemas import TEXT, build_schema
from tests.support import make_feed_df, values, write_tables

# Synthetic seed documents and the tokens used to deliberately corrupt them.
SEED_DOCUMENTS = [
    '{"a":"x","b":[1,{"a":"\\"{"}],"c":null}',
    '{"a":"\\u00e9\\\\","a":"true","":-1.5e3,"é":false}',
    '[{"a":"1"},"{}",2,[],null]',
    '{"b":"1.50, -0","a":[1.50, -0,{"a":1e999}]}',
    '[{"a":1.0E+2},{"a":"1.0"},0.10]',
    '{"a" : 1.50 }',
    " {} ",
]
MUTATION_TOKENS = [
    *"{}[]\",:\\ \n\t'-.0e/",
    "",
    "",
    "null",
    '"a"',
    "NaN",
    "\ufeff",
    "\x00",
    "},{",
    "]}",
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


class NumberLiteral(NamedTuple):
    spelling: str


def generate_mutated_json(rng):
    text = rng.choice(SEED_DOCUMENTS)
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(MUTATION_TOKENS)
            + text[pos + rng.choice([0, 0, 1, 99]) :]
        )
    return text


def try_parse_json(text):
    try:
        # ``int`` rejects NaN and Infinity, which Python would otherwise accept.
        return json.loads(
            text, parse_constant=int, parse_int=NumberLiteral, parse_float=NumberLiteral
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def results(spark):
    rng = random.Random(0)
    feed_df = make_feed_df(spark, *{generate_mutated_json(rng) for _ in range(30_000)})

    def evaluate(json_fn):
        rows = feed_df.select("payload", json_fn(col("payload"))).collect()
        return [(text, try_parse_json(text), result) for text, result in rows]

    return evaluate


def test_parse_object_matches_python_parser(results):
    for text, value, row in results(
        lambda text: strict_json.parse_object(text, build_schema(a=TEXT))
    ):
        assert (row is not None) == isinstance(value, dict), text
        if row is not None and isinstance(value.get("a"), str | None):
            assert row.a == value.get("a"), text
        elif row is not None:
            assert try_parse_json(row.a) == value["a"], text


def test_object_keys_match_python_parser(results):
    for text, value, keys in results(strict_json.object_keys):
        assert keys == (list(value) if isinstance(value, dict) else None), text


def test_member_types_match_python_parser(results):
    def get_name_and_type(member):
        return array(strict_json.member_name(member), strict_json.member_type(member))

    members = results(
        lambda text: transform(strict_json.object_members(text), get_name_and_type)
    )
    for text, value, actual in members:
        if isinstance(value, dict):
            expected = [
                [name, TYPE_NAMES.get(type(v), "number")] for name, v in value.items()
            ]
            assert sorted(actual) == sorted(expected), text
        else:
            assert actual is None, text


def test_array_objects_match_python_parser(results):
    for text, value, elements in results(strict_json.array_objects):
        if isinstance(value, list):
            expected = [item if isinstance(item, dict) else None for item in value]
            assert [
                item and try_parse_json(item) for item in elements
            ] == expected, text
        else:
            assert elements is None, text


def test_parse_object_rejects_injected_end_marker(spark):
    payload = '{"a":"x"},{"a":"\\u0003end of text\\u0003"}]} junk'
    record = strict_json.parse_object(col("payload"), build_schema(a=TEXT))
    assert make_feed_df(spark, payload).select(record).first()[0] is None


def test_loads_preserve_numeric_literal_text(spark, tmp_path):
    numbers = sorted(
        ["1e999", "1.50", "1e3", "12345678901234567890.5", "12345678901234567891.5"]
    )
    payloads = [
        f'{{"sr_number":{n},"sr_location_x":{n},"sr_status_date":{n}}}' for n in numbers
    ]
    page = {"response_id": 1, "run_id": 1, "page_offset": 0, "http_status": 200}
    data_dir = write_tables(
        tmp_path,
        feed_records=[
            {"record_id": n, "payload": text} for n, text in enumerate(payloads)
        ],
        feed_pages=[page | {"body": f"[{','.join(payloads)}]"}],
    )
    for load in (loads.ingest_feed_to_raw, loads.land_page_responses):
        loaded_rows = values(load(spark, data_dir), "request_id", "location_x")
        assert loaded_rows == [(number, float(number)) for number in numbers]
    assert values(loads.json_files_scan(spark, data_dir), "sr_number") == numbers
    failures = values(strict_cast_failures(spark, data_dir), "field_name", "bad_value")
    assert failures == [("sr_status_date", number) for number in numbers]
