"""Test each job's boundary conditions against hand-computed results."""

import json
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import size

from curbledger.definitions import load_sql_definition
from curbledger.history import queries as history
from curbledger.quality import queries as quality
from curbledger.reports import queries as reports
from curbledger.schemas import REQUIRED_FIELDS, ZIP_AREA_SCHEMA
from curbledger.spatial import queries as spatial
from curbledger.spatial.areas import with_candidate_areas
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_raw_df,
    make_request,
    update,
    values,
    write_tables,
)

TODAY = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def collect_rows(df):
    return values(df, *df.columns)


def days_ago(days, **changes):
    return make_request(
        created_date=str(TODAY - timedelta(days)), status_date=str(TODAY), **changes
    )


def make_zip_area(zip_code, *vertices, city="Velmarra", residents=None):
    boundary = [{"lat": float(lat), "lon": float(lon)} for lat, lon in vertices]
    return {
        "zip_code": zip_code,
        "city": city,
        "residents": residents,
        "boundary": boundary,
    }


def make_square_area(zip_code, lat, lon, side):
    vertices = (
        (lat, lon),
        (lat, lon + side),
        (lat + side, lon + side),
        (lat + side, lon),
    )
    return make_zip_area(zip_code, *vertices)


def make_request_at(lat, lon, **changes):
    return make_request(location_lat=float(lat), location_long=float(lon), **changes)


def make_responses(*calls):
    """Build API responses with a page limit of 4 from (run ID, offset, status, body) tuples."""
    columns = (
        "response_id",
        "run_id",
        "page_offset",
        "http_status",
        "body",
        "page_limit",
    )
    rows = (
        (response_id, *call[:3], json.dumps(call[3]), 4)
        for response_id, call in enumerate(calls)
    )
    return [dict(zip(columns, row)) for row in rows]


def test_daily_volume_at_threshold_is_not_a_spike(run):
    rows = [
        days_ago(28 - day, type_desc=type_desc)
        for type_desc in "ab"
        for day in range(28)
    ]
    rows += [
        days_ago(2 + 2 * day, type_desc=type_desc)
        for type_desc in "aabb"
        for day in range(14)
    ]
    rows += [
        days_ago(0, type_desc=type_desc) for type_desc in "a" * 5 + "b" * 6 + "c" * 4
    ]
    today_df = (
        run(reports.daily_volume_spikes, raw_requests=rows).dropna().drop("created_day")
    )
    assert collect_rows(today_df) == [
        ("a", 5, 2, 1, False),
        ("b", 6, 2, 1, True),
        ("c", 4, 0, 0, False),
    ]


def test_age_bucket_bounds_are_inclusive(run):
    ages = (0, 7, 8, 30, 31, 90, 91, 365, 366)
    rows = [days_ago(age, request_id=f"SR-{age}", status_desc="New") for age in ages]
    assert collect_rows(
        run(reports.open_case_aging, raw_requests=rows).drop("type_desc")
    ) == [
        ("0-7", 2, 3.5, "SR-7"),
        ("31-90", 2, 60.5, "SR-90"),
        ("366+", 1, 366, "SR-366"),
        ("8-30", 2, 19, "SR-30"),
        ("91-365", 2, 228, "SR-365"),
    ]


def test_backlog_spans_years_and_clamps_close_date_to_created_date(run):
    rows = [
        make_request(created_date="2023-12-30", status_desc="New"),
        make_request(created_date="2023-12-30 23:59", status_date="2024-01-02"),
        make_request(created_date="2024-01-01", status_date="1970-01-01"),
    ]
    assert collect_rows(
        run(reports.open_backlog_daily, raw_requests=rows).drop("method_received")
    ) == [
        (date(2023, 12, 30), 2, 0, 2),
        (date(2023, 12, 31), 0, 0, 2),
        (date(2024, 1, 1), 1, 1, 2),
        (date(2024, 1, 2), 0, 1, 1),
    ]


def test_percentiles_are_interpolated(run):
    rows = [days_ago(days) for days in (-2, 0, 2, 12)]
    [actual] = collect_rows(
        run(reports.duration_percentiles_by_type, raw_requests=rows)
    )
    assert actual[1:] == pytest.approx((4, -2, 3, 1, 9, 11.7, 12))


def test_case_duration_at_threshold_is_not_an_outlier(run):
    durations = {"a": (0, 2, 3, 4, 10), "b": (0, 2, 3, 4, 11)}
    rows = [
        days_ago(days, type_desc=type_desc)
        for type_desc in durations
        for days in durations[type_desc]
    ]
    outliers_df = run(reports.slow_case_outliers, raw_requests=rows)
    assert values(outliers_df, "type_desc", "case_duration_days", "limit_days") == [
        ("b", 11, 10)
    ]


def test_survival_curve_right_censors_open_cases(run):
    rows = [
        *map(days_ago, (0, 2, 5)),
        *(days_ago(age, status_desc="Open") for age in (1, 2)),
    ]
    curve = collect_rows(run(reports.closure_survival_curve, raw_requests=rows))
    assert [row[1:4] for row in curve] == [(0, 5, 1), (2, 3, 1), (5, 1, 1)]
    assert [row[4] for row in curve] == pytest.approx([4 / 5, 8 / 15, 0])


def test_top_ten_types_break_ties_by_name(run):
    rows = [make_request(type_desc=type_desc) for type_desc in "kkjihgfedcba"]
    top_types = values(
        run(reports.top_types_by_city, raw_requests=rows), "type_rank", "type_desc"
    )
    assert top_types == list(enumerate("kabcdefghi", start=1))


def test_rates_require_residents_and_unknown_zips_are_counted_separately(run):
    areas = [make_zip_area("00141", residents=500), make_zip_area("00142", residents=0)]
    rows = [make_request(location_zip_code=code) for code in ("00141", "141", "00141 ")]
    assert collect_rows(
        run(reports.zip_request_rates, raw_requests=rows, zip_areas=areas)
    ) == [
        (2024, None, None, 2, None),
        (2024, "00141", 500, 1, 2),
        (2024, "00142", 0, 0, None),
    ]


def test_gap_of_exactly_720_hours_continues_episode(run):
    times = [
        "2024-01-01",
        "2024-01-31",
        "2024-03-01 00:00:00.001",
        "2024-03-31 00:00:00.001",
    ]
    rows = [
        make_request(request_id=str(n), created_date=time)
        for n, time in enumerate(times)
    ]
    rows += [make_request(created_date="2024-06-01")] * 2
    episodes = collect_rows(run(spatial.repeat_location_episodes, raw_requests=rows))
    assert [row[3:] for row in episodes] == [
        (*map(at, times[:2]), 2),
        (*map(at, times[2:]), 2),
    ]


def test_cells_at_twice_the_mean_are_hot_spots_and_connect_diagonally(run):
    cell_counts = {(-1, 5): 4, (0, 6): 4, (0, 8): 4, (0, 7): 3} | {
        (9, col): 1 for col in range(7)
    }
    cells = [cell for cell, count in cell_counts.items() for _ in range(count)]
    rows = [make_request_at((row + 0.5) / 256, col / 256) for row, col in cells]
    assert collect_rows(run(spatial.hot_spot_regions, raw_requests=rows)) == [
        (-1, 5, 4, -1, 5, 2, 8),
        (0, 6, 4, -1, 5, 2, 8),
        (0, 8, 4, 0, 8, 1, 4),
    ]


def test_locates_points_in_concave_overlapping_and_oversized_polygons(run):
    concave_area = make_zip_area("2", (0, 0), (0, 4), (4, 4), (1, 2), (4, 0))
    areas = [
        concave_area,
        make_square_area("1", 0.1, 3, 0.01),
        make_square_area("3", -50, -50, 100),
    ]
    points = [
        (3, 0.5, "2"),
        (3, 2, "2"),
        (0.105, 3.005, None),
        (0.5, 3, "02"),
        (60, 0, "3"),
    ]
    rows = [
        make_request_at(lat, lon, location_zip_code=code) for lat, lon, code in points
    ]
    located_df = run(
        spatial.locate_zip_by_coordinates, raw_requests=rows, zip_areas=areas
    )
    assert values(
        located_df, "location_lat", "location_long", "located_zip", "verdict"
    ) == [
        (0.105, 3.005, "1", "filled"),
        (0.5, 3, "2", "differs"),
        (3, 0.5, "2", "agrees"),
        (3, 2, "3", "differs"),
        (60, 0, None, "unlocated"),
    ]


def test_oversized_polygon_adds_one_candidate_per_point(spark):
    corners = [
        (36 + row / 50, -41 + col / 50) for row, col in product(range(9), repeat=2)
    ]
    areas = [make_square_area(str(corner), *corner, 0.02) for corner in corners]
    areas.append(make_zip_area("misplaced", (0, 0), (37, -40), (36, -42)))
    raw_df = make_raw_df(
        spark, *(make_request_at(lat + 0.01, lon + 0.01) for lat, lon in corners)
    )
    candidates_df = with_candidate_areas(raw_df, make_df(spark, areas, ZIP_AREA_SCHEMA))
    assert values(candidates_df, size("candidates")) == [2] * 81


def test_weekly_snapshot_includes_delivery_at_sunday_4am_cutoff(run):
    updates = [
        update(1, "2024-03-03 04:00", status_desc="New", updated_date="2024-03-01"),
        update(
            2,
            "2024-03-03 04:00:00.001",
            status_desc="Resolved",
            updated_date="2024-03-02",
        ),
        update(3, "2024-03-09", status_desc="Stale", updated_date=None),
        update(4, "2024-03-10 04:00", request_id="SR-2", status_desc=None),
    ]
    assert collect_rows(
        run(history.status_as_known_weekly, request_updates=updates)
    ) == [
        (at("2024-03-03 04:00"), "Open", 1),
        (at("2024-03-10 04:00"), None, 1),
        (at("2024-03-10 04:00"), "Closed", 1),
    ]


def test_audit_distinguishes_overlapping_retried_and_missing_pages(run):
    full_page = [{}] * 4
    calls = [
        (1, 0, 200, full_page),
        (1, 3, 503, []),
        (1, 3, 200, full_page),
        (1, 3, 200, [{}, {}]),
    ]
    calls += [
        (2, 0, 200, full_page),
        (2, 4, 200, {"error": 1}),
        (2, 8, 200, full_page),
        (3, 0, None, []),
    ]
    assert collect_rows(
        run(quality.page_run_audit, feed_pages=make_responses(*calls))
    ) == [
        (1, 4, 1, 0, 7, 2, 0, True, True),
        (2, 3, 1, 1, 8, 0, 4, False, False),
        (3, 1, 1, 1, 0, 0, 0, False, False),
    ]


def test_page_schema_requires_twenty_fields_in_first_record(run):
    required_only = dict.fromkeys(REQUIRED_FIELDS)
    valid_record = required_only | {"sr_location_street_number": "1"}
    wrong_case_record = {
        name.replace("sr_number", "SR_NUMBER"): None for name in valid_record
    }
    pages = [[valid_record, {}], [required_only, valid_record], [wrong_case_record], []]
    result_df = run(
        quality.page_schema_check,
        feed_pages=make_responses(*((1, 0, 200, p) for p in pages)),
    )
    district = "sr_location_council_district"
    assert collect_rows(result_df) == [
        (0, 2, 20, "", district, True),
        (1, 2, 19, "", f"{district},sr_location_street_number", False),
        (2, 1, 20, "sr_number", district, False),
    ]


def test_rule_coverage_counts_city_aliases_in_other_columns(run):
    rows = [
        make_request(location_city="vELM", status_desc="New"),
        make_request(method_received_desc="V"),
    ]
    rows.append(make_request(location_x=None, location_city="Dropped"))
    assert collect_rows(run(quality.rule_coverage_report, raw_requests=rows)) == [
        ("channel", "method_received_desc", "Phone", True, "phone", 1),
        ("channel", "method_received_desc", "Velmarra", False, "other", 1),
        ("city", "location_city", "Velm", True, "Velmarra", 1),
        ("city", "location_city", "Velmarra", False, "Velmarra", 1),
        ("city", "method_received_desc", "V", True, "Velmarra", 1),
        ("status", "status_desc", "Closed", False, "Closed", 1),
        ("status", "status_desc", "New", True, "Open", 1),
    ]


def test_suggests_aliases_within_edit_distance_two(run):
    areas = [
        make_zip_area(str(n), city=city)
        for n, city in enumerate(["Velmarra", "Velmarre", "Ys"])
    ]
    spellings = [
        " VELMARR",
        "velmarr",
        "evlmarre",
        "marra",
        "velm",
        "q",
        "velmarra ",
        " ",
    ]
    rows = [make_request(location_city=spelling) for spelling in spellings]
    assert collect_rows(
        run(quality.suggest_city_aliases, raw_requests=rows, zip_areas=areas)
    ) == [
        ("evlmarre", 1, "Velmarre", 2),
        ("marra", 1, None, None),
        ("q", 1, "Ys", 2),
        ("velmarr", 2, "Velmarra", 1),
    ]


@pytest.mark.parametrize(
    "cities", ["|a|É|ab|bé|Bé|éé|aba|babé", "abé|ébab|ababé|bbaaéé|aébaéba"]
)
def test_alias_suggestions_match_sql_for_all_short_spellings(spark, tmp_path, cities):
    spellings = (
        "".join(chars)
        for length in range(1, 9)
        for chars in product("abé", repeat=length)
    )
    data_dir = write_tables(
        tmp_path,
        raw_requests=[make_request(location_city=spelling) for spelling in spellings],
        zip_areas=[
            make_zip_area(str(n), city=city) for n, city in enumerate(cities.split("|"))
        ],
    )
    suggestions_df = quality.suggest_city_aliases(spark, data_dir)
    assert_matches_sql(
        suggestions_df, load_sql_definition("alias_suggestions"), data_dir
    )
