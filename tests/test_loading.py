from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from curbledger.plans.ingest import (
    UnstableFeedError,
    MissingFieldsError,
    ingest,
    open_landing,
    write_raw_zone,
)
from curbledger.plans.landing import ExtractOptions
from curbledger.plans.layout import Layout
from curbledger.plans.publish import compute_control_totals, publish
from curbledger.plans.refresh import full_refresh
from curbledger.plans.responses import land_responses
from curbledger.plans.stage import EmptyCurationError, build_stage
from curbledger.quality.pages import run_audit
from curbledger.retry import RetryPolicy
from curbledger.sources.zones import read_raw, read_stage
from tests.endpoints import (
    FailingEndpoint,
    ListEndpoint,
    ChangingEndpoint,
    make_records,
    paging,
)
from tests.support import RULES, make_raw_df, make_feed_record, make_request, values

SMALL_BATCH_OPTIONS = ExtractOptions(paging(3), pages_per_wave=2)
NO_DELAY_RETRY = RetryPolicy(delay_seconds=0)


@pytest.fixture
def layout(workspace):
    return Layout.within(workspace)


@pytest.fixture
def run_ingest(spark, workspace, layout):
    def run(endpoint, options=SMALL_BATCH_OPTIONS):
        ingest(
            endpoint,
            workspace.folder("landing"),
            layout.raw,
            layout.quarantine,
            options,
        )
        return read_raw(spark, layout.raw.current(), with_record_id=True)

    return run


def test_malformed_payloads_are_quarantined(spark, layout, run_ingest):
    raw_df = run_ingest(
        ListEndpoint(
            ((1, make_feed_record()), (2, "[]"), (3, None), (4, make_feed_record()))
        )
    )
    assert values(raw_df, "record_id") == [1, 4]
    quarantined_df = spark.read.parquet(layout.quarantine.current())
    assert values(quarantined_df, "record_id", "payload") == [(2, "[]"), (3, None)]


def test_smaller_extract_fully_replaces_previous_load(run_ingest):
    run_ingest(ListEndpoint(make_records(range(10))))
    assert values(run_ingest(ListEndpoint(make_records(range(3)))), "record_id") == [
        0,
        1,
        2,
    ]


def test_strict_mode_failure_leaves_raw_zone_unchanged(spark, layout, run_ingest):
    run_ingest(ListEndpoint(make_records(range(3))))
    malformed_endpoint = ListEndpoint(((9, make_feed_record(sr_created_date="2024")),))
    with pytest.raises(Exception, match="malformed value in created_date"):
        run_ingest(malformed_endpoint, ExtractOptions(strict=True))
    assert read_raw(spark, layout.raw.current()).count() == 3


def test_missing_required_field_fails_load_before_any_zone_changes(
    spark, layout, run_ingest
):
    options = replace(
        SMALL_BATCH_OPTIONS, required_fields=("sr_number", "sr_location", "sr_area")
    )
    nested_payload = make_feed_record(sr_other={"sr_area": "1"}, SR_Location="x")
    missing_fields_endpoint = ListEndpoint(
        ((1, nested_payload), (2, '{"sr_area": "1", "sr_location": "cut off'))
    )
    with pytest.raises(
        MissingFieldsError, match="feed's 1 records has sr_area, sr_location$"
    ):
        run_ingest(missing_fields_endpoint, options)
    assert not layout.raw.is_loaded() and not layout.quarantine.is_loaded()
    sparse_endpoint = ListEndpoint(
        ((1, make_feed_record(sr_area="1")), (2, '{"sr_location": null}'), (3, "{}"))
    )
    assert values(run_ingest(sparse_endpoint, options), "record_id") == [1, 2, 3]
    with pytest.raises(MissingFieldsError):
        run_ingest(missing_fields_endpoint, options)
    assert read_raw(spark, layout.raw.current()).count() == 3
    assert values(run_ingest(missing_fields_endpoint), "record_id") == [1]


def test_restart_fetches_only_missing_pages(tmp_path, run_ingest):
    records = make_records(range(20))
    with pytest.raises(PySparkException):
        run_ingest(FailingEndpoint(records, 15, 99, tmp_path / "first"))
    failing_first_page_endpoint = FailingEndpoint(records, 0, 99, tmp_path / "second")
    for _ in range(2):
        raw_df = run_ingest(failing_first_page_endpoint, ExtractOptions(paging(5)))
        assert values(raw_df, "record_id") == list(range(20))


def test_batch_without_success_marker_is_ignored(spark, workspace, run_ingest):
    endpoint = ListEndpoint(make_records(range(20)))
    landing = open_landing(spark, workspace.folder("landing"), endpoint.revision())
    landing.land_next_wave(endpoint, SMALL_BATCH_OPTIONS)
    landing.land_next_wave(endpoint, SMALL_BATCH_OPTIONS)
    next(
        Path(landing.folder.removeprefix("file:")).glob("records-6-12/*/_SUCCESS")
    ).unlink()
    assert landing.read().count() == 6
    assert values(run_ingest(endpoint, ExtractOptions(paging(4))), "record_id") == list(
        range(20)
    )


@pytest.mark.parametrize("tells_revision", [True, False])
def test_extracts_consistent_snapshot_when_feed_changes(
    tmp_path, run_ingest, tells_revision
):
    before = ListEndpoint(make_records(range(0, 16, 2), status_desc="New"))
    after = ListEndpoint(make_records(range(16)))
    endpoint = ChangingEndpoint((before, after), tmp_path / "tally", tells_revision)
    raw_df = run_ingest(endpoint)
    assert values(raw_df, "record_id", "status_desc") == [
        (n, "Closed") for n in range(16)
    ]


def test_ingest_fails_until_feed_stabilizes(tmp_path, run_ingest):
    states = tuple(ListEndpoint(make_records([n])) for n in range(10))
    endpoint = ChangingEndpoint(states, tmp_path / "tally", tells_revision=False)
    with pytest.raises(UnstableFeedError):
        run_ingest(endpoint)
    assert values(run_ingest(endpoint), "record_id") == [9]


def test_raw_zone_limits_rows_per_file(spark, layout):
    raw_df = write_raw_zone(spark.range(250_000, numPartitions=1), layout.raw)
    rows_per_file = raw_df.groupBy("_metadata.file_path").count()
    assert values(rows_per_file, "count") == [50_000, 100_000, 100_000]


def test_failed_responses_are_quarantined(spark, sample, layout):
    responses = sample.table("feed_pages")
    land_responses(responses, layout.raw, layout.quarantine)
    bad_response_count = sum(values(run_audit(responses), "bad_responses"))
    assert (
        spark.read.parquet(layout.quarantine.current()).count()
        == bad_response_count
        > 0
    )


def test_build_stage_supports_single_output_file(spark, layout):
    write_raw_zone(make_raw_df(spark, *[make_request()] * 8).repartition(4), layout.raw)
    build_stage(layout.raw.current(), layout.stage, RULES, num_files=1)
    stage_df = read_stage(spark, layout.stage.current())
    assert (stage_df.count(), len(stage_df.inputFiles())) == (8, 1)


def test_empty_curation_leaves_stage_zone_unchanged(spark, layout):
    write_raw_zone(make_raw_df(spark, make_request()), layout.raw)
    build_stage(layout.raw.current(), layout.stage, RULES)
    write_raw_zone(make_raw_df(spark, make_request(location_y=None)), layout.raw)
    with pytest.raises(EmptyCurationError):
        build_stage(layout.raw.current(), layout.stage, RULES)
    assert read_stage(spark, layout.stage.current()).count() == 1


def test_overlapping_storage_locations_are_rejected(layout):
    with pytest.raises(ValueError, match="overlap"):
        replace(layout, raw=layout.stage)
    with pytest.raises(ValueError, match="source and the target"):
        publish(layout.stage.folder, layout.main.name, layout.main)


def test_refresh_retries_failed_stage_and_is_idempotent(layout, tmp_path):
    endpoint = FailingEndpoint(make_records(range(10)), 6, 6, tmp_path / "tally")
    for _ in range(2):
        full_refresh(endpoint, layout, RULES, SMALL_BATCH_OPTIONS, retry=NO_DELAY_RETRY)
        assert values(
            compute_control_totals(layout.main), "requests", "total_duration_days"
        ) == [(10, 30)]


def test_refresh_fails_after_three_attempts(spark, layout, tmp_path):
    endpoint = FailingEndpoint(make_records(range(4)), 0, 99, tmp_path / "tally")
    options = ExtractOptions(replace(paging(9), retry=RetryPolicy(attempts=1)))
    with pytest.raises(PySparkException):
        full_refresh(endpoint, layout, RULES, options, retry=NO_DELAY_RETRY)
    assert endpoint.tally.read_text() == "xxx"
    assert not layout.stage.is_loaded()
    assert not spark.catalog.tableExists(layout.main.name)
