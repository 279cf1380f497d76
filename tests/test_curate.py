import pytest

from curbledger.operators.curate import LENIENT_CURATION, CurationRules, curate
from curbledger.operators.joins import MAX_BROADCAST_SETTING
from curbledger.operators.lookup import InlineLookup, JoinedLookup, Lookup
from curbledger.schemas import CURATED_SCHEMA, RAW_COLUMNS
from tests.support import (
    RULES,
    make_curated_df,
    get_executed_plan,
    make_raw_df,
    make_request,
    settings,
    values,
)

CASES = [
    (
        {},
        {
            "location_city": "Velmarra",
            "method_received": "phone",
            "month": "March",
            "year": 2024,
            "month_created": "20243",
            "case_duration_days": 3,
        },
    ),
    (
        {"created_date": "2023-12-31 23:59", "status_date": "2024-01-01 00:01"},
        {
            "month": "December",
            "year": 2023,
            "month_created": "202312",
            "case_duration_days": 1,
        },
    ),
    ({"created_date": "2024-02-28 10:00"}, {"case_duration_days": 5}),
    ({"status_date": "2024-03-01 23:00"}, {"case_duration_days": 0}),
    ({"status_date": "2024-02-28 10:00"}, {"case_duration_days": -2}),
    ({"status_desc": "Resolved"}, {"status_desc": "Closed", "case_duration_days": 3}),
    ({"status_desc": "New"}, {"status_desc": "Open", "case_duration_days": None}),
    ({"status_desc": "Duplicate (closed)"}, {"case_duration_days": None}),
    ({"status_desc": "Closed -Incomplete Information"}, {"case_duration_days": None}),
    ({"status_desc": "closed"}, {"status_desc": "closed", "case_duration_days": None}),
    ({"method_received_desc": "E-Mail"}, {"method_received": "e-mail"}),
    ({"method_received_desc": "phone"}, {"method_received": "other"}),
    ({"location_city": "vELM"}, {"location_city": "Velmarra"}),
    ({"location_city": "velm "}, {"location_city": "Velm "}),
    ({"location_city": "VELMARRA,ZQ"}, {"location_city": "Velmarra,zq"}),
    (
        {"location_city": "éSTREL\tCOVE  o'FENN"},
        {"location_city": "Éstrel\tcove  O'fenn"},
    ),
    ({"location_city": "ßA ǆB"}, {"location_city": "Ssa ǅb"}),
    ({"location_city": ""}, {"location_city": ""}),
    (
        {"type_desc": "V", "location_county": "Osperan County"},
        {"type_desc": "Velmarra", "location_county": "Velmarra"},
    ),
    ({"location_county": "OSPERAN COUNTY"}, {"location_county": "OSPERAN COUNTY"}),
]


@pytest.mark.parametrize(("changes", "expected"), CASES)
def test_curated_values(spark, changes, expected):
    row = make_curated_df(spark, make_request(**changes)).first()
    assert {name: row[name] for name in expected} == expected


def test_drops_incomplete_rows_and_keeps_duplicates(spark):
    incomplete_rows = [make_request(**{name: None}) for name in RAW_COLUMNS]
    curated_df = make_curated_df(
        spark,
        make_request(),
        make_request(),
        make_request(location_x=float("nan")),
        *incomplete_rows
    )
    assert curated_df.count() == 2
    assert curated_df.schema.simpleString() == CURATED_SCHEMA.simpleString()


def test_lenient_curation(spark):
    raw_df = make_raw_df(
        spark, make_request(updated_date=None, type_desc="V", location_city="v")
    )
    assert values(
        curate(raw_df, RULES, LENIENT_CURATION),
        "type_desc",
        "location_city",
        "month_created",
    ) == [("V", "Velmarra", "202403")]


def test_lookup_replacements_are_not_chained(spark):
    lookup = InlineLookup({"New": "Open", "Open": "Closed"})
    replaced_df = lookup.replace(
        make_raw_df(spark, make_request(status_desc="New")), ["status_desc"]
    )
    assert values(replaced_df, "status_desc") == ["Open"]


def test_curation_runs_in_one_stage_without_python_udfs(sample):
    plan = get_executed_plan(sample.curated())
    assert "Exchange" not in plan and "Python" not in plan and "*(2)" not in plan


@pytest.mark.parametrize("max_broadcast_bytes", ["1000000", "0"])
def test_joined_lookup_matches_inline_lookup(spark, sample, max_broadcast_bytes):
    tables = map(sample.table, ("city_aliases", "status_rules", "channel_rules"))
    rules = CurationRules(*(Lookup.from_table(table, max_inline=3) for table in tables))
    assert isinstance(rules.cities, JoinedLookup)
    with settings(spark, {MAX_BROADCAST_SETTING: max_broadcast_bytes}):
        joined_df = curate(sample.table("raw_requests"), rules)
    assert values(joined_df, *joined_df.columns) == values(
        sample.curated(), *joined_df.columns
    )
