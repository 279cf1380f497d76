import random
from datetime import date
from itertools import product

import pytest

from curbledger.history.months import apply_and_report, apply_changes
from curbledger.history.statuses import status_periods
from curbledger.history.upsert import CurrentRequests
from curbledger.history.versions import extract_diff, latest_versions
from curbledger.operators.curate import curate
from curbledger.sinks.main_table import MainTable
from tests.support import (
    RULES,
    at,
    make_raw_df,
    make_request,
    update,
    make_updates_df,
    values,
)


def test_latest_version_breaks_ties_by_greatest_value(spark):
    raw_df = make_raw_df(
        spark,
        make_request(updated_date=None, status_desc="Z"),
        make_request(status_desc=None),
        make_request(location_x=float("inf")),
        make_request(location_x=float("nan"), location_y=1.0),
        make_request(request_id=None),
    )
    assert values(latest_versions(raw_df), "location_y", "row_count") == [(1.0, 4)]


def test_diff_of_identical_extracts_is_empty(sample):
    extract = sample.table("raw_requests")
    assert extract_diff(extract, extract.repartition(5)).isEmpty()


@pytest.mark.parametrize("seed", range(2))
def test_merge_is_order_independent_and_idempotent(spark, workspace, seed):
    updates = [
        update(1, request_id="stale", updated_date="2024-01-01"),
        update(2, request_id="tied"),
        update(3, request_id="tied", type_desc=None),
        update(4, request_id="new", updated_date="2024-05-01"),
        update(5, request_id="new", updated_date=None),
        update(6, request_id=None),
    ] * 2
    random.Random(seed).shuffle(updates)
    current = CurrentRequests(workspace, bucket_bytes=3000)
    current.start_from(
        make_raw_df(
            spark, make_request(request_id="stale"), make_request(request_id="tied")
        )
    )
    for start in range(0, len(updates), 3):
        current.merge(make_updates_df(spark, *updates[start : start + 3]))
    assert values(
        current.read(), "request_id", "type_desc", "last_update_id", "outcome"
    ) == [
        ("new", "Pothole", 4, "inserted"),
        ("stale", "Pothole", None, "kept"),
        ("tied", None, 3, "updated"),
    ]
    with pytest.raises(ValueError, match="started already"):
        current.start_from(make_raw_df(spark, make_request()))


def test_rewrites_only_month_partitions_with_curated_changes(spark, workspace):
    def make_month_fields(month):
        return {"request_id": f"SR-{month}", "created_date": f"2024-0{month}-01"}

    current = CurrentRequests(workspace, bucket_bytes=3000)
    current.start_from(
        make_raw_df(
            spark, *(make_request(**make_month_fields(month)) for month in (1, 2, 3))
        )
    )
    main_table = MainTable.within(workspace)
    main_table.replace(curate(current.read(), RULES))
    changes = current.merge_tracked(
        make_updates_df(
            spark,
            update(1, **make_month_fields(1), status_desc="Resolved"),
            update(2, **make_month_fields(2), location_city=None),
            update(3, request_id="SR-3", created_date="2024-04-01"),
        )
    )
    report = apply_and_report(main_table, changes, RULES)
    assert [row[1:] for row in values(report, *report.columns)] == [
        (1, 1, 0, 0, False),
        (1, 0, 0, 1, True),
        (1, 0, 0, 1, True),
        (0, 1, 1, 0, True),
    ]
    apply_changes(main_table, changes, RULES)
    assert set(main_table.version()) == {date(2024, 1, 1), date(2024, 4, 1)}
    assert values(main_table.read(), "request_id") == ["SR-1", "SR-3"]


@pytest.mark.parametrize("others", [0, 100])
def test_status_periods_span_hours_for_skewed_and_regular_keys(spark, others):
    status_by_time = {
        "08:10": "New",
        "08:50": "Open",
        "09:00": "Open",
        "10:05": "New",
        "10:10": "Resolved",
        "10:20": "Open",
        "10:30": "Closed",
        "11:00": "Closed",
        "13:00": "Open",
        "14:00": "Open",
    }
    request_ids = ["hot"] * (1 + others) + [f"SR-{index}" for index in range(others)]
    updates = [
        update(
            -index,
            request_id=request_id,
            updated_date=f"2024-03-01 {time}",
            status_desc=status_by_time[time],
        )
        for index, (request_id, time) in enumerate(product(request_ids, status_by_time))
    ]
    periods = status_periods(make_updates_df(spark, *updates), RULES.statuses)
    starts = [
        at(f"2024-03-01 {time}")
        for time in ("08:10", "10:10", "10:20", "10:30", "13:00")
    ]
    statuses = ["Open", "Closed", "Open", "Closed", "Open"]
    expected = list(zip(range(1, 6), statuses, starts, [*starts[1:], None]))
    actual = values(
        periods, "request_id", "period_no", "status", "valid_from", "valid_to"
    )
    assert sorted(actual) == [
        (request_id, *row)
        for request_id in sorted(set(request_ids))
        for row in expected
    ]
