from pyspark.sql import functions as F

from curbledger.operators.lookup import InlineLookup
from curbledger.quality.ranges import find_failing_rows
from curbledger.quality.raw import find_incomplete_rows, losses_by_month
from tests.support import make_raw_df, make_request, values


def test_dropped_and_curated_counts_sum_to_raw_count(sample):
    raw_df = sample.table("raw_requests")
    dropped_df = find_incomplete_rows(raw_df)
    assert dropped_df.count() + sample.curated().count() == raw_df.count()
    assert (
        losses_by_month(raw_df, dropped_df).agg(F.sum("dropped_rows")).first()[0]
        == dropped_df.count()
    )


def test_quarantined_rows_list_missing_columns(spark):
    raw_df = make_raw_df(
        spark,
        make_request(type_desc=""),
        make_request(location_y=float("nan"), type_desc=None),
    )
    assert values(find_incomplete_rows(raw_df), "missing_columns") == [
        "type_desc,location_y"
    ]


def test_invalid_rows_list_failed_checks(spark):
    raw_df = make_raw_df(
        spark,
        make_request(location_lat=90.0, location_long=-180.0),
        make_request(
            location_lat=float("nan"), location_zip_code=None, status_date=None
        ),
        make_request(request_id="a", status_date="1970-01-01", location_zip_code="141"),
        make_request(
            request_id="b",
            updated_date="2024-03-02",
            location_lat=0.0,
            location_long=-0.0,
        ),
        make_request(request_id="c", location_long=180.5),
    )
    invalid_df = find_failing_rows(raw_df, InlineLookup({"00141": "Velmarra"}))
    assert dict(values(invalid_df, "request_id", "failed_checks")) == {
        "a": "status_before_created,zip_format,zip_unknown",
        "b": "updated_before_status,point_zero",
        "c": "point_out_of_range",
    }
