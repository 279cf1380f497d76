"""Regression tests for the physical plan properties that the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from curbledger import storage
from curbledger.history import queries as history
from curbledger.history.statuses import status_periods
from curbledger.history.upsert import CurrentRequests, select_newer_updates
from curbledger.operators.joins import MAX_BROADCAST_SETTING
from curbledger.plans import queries as loads
from curbledger.plans.responses import parse_response_elements, deduplicate_records
from curbledger.quality import queries as quality
from curbledger.reports import queries as reports
from curbledger.spatial import queries as spatial
from tests.support import get_executed_plan, settings

# Maximum number of shuffles allowed per job after its single scan of the raw extract.
SHUFFLE_BUDGETS = {
    loads.curate_usable_rows: 0,
    spatial.locate_zip_by_coordinates: 0,
    history.latest_request_versions: 1,
    history.weekly_extract_diff: 1,
    reports.monthly_channel_summary: 1,
    reports.channel_mix_by_year: 1,
    reports.approx_duration_quantiles: 1,
    reports.approx_frequent_locations: 1,
    reports.top_types_by_city: 2,
    reports.weekday_hour_profile: 2,
    reports.duration_percentiles_by_type: 2,
    quality.raw_column_profile: 2,
    quality.dropped_rows_report: 2,
    quality.rule_coverage_report: 2,
    reports.place_rollup: 3,
    reports.map_grid_density: 3,
}


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with settings(spark, conf_overrides):
        yield


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("job", SHUFFLE_BUDGETS, ids=lambda job: job.__name__)
def test_job_scans_once_and_stays_within_shuffle_budget(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("raw_requests.parquet") == 1
    assert count_shuffles(plan) <= SHUFFLE_BUDGETS[job]
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(reports.approx_frequent_locations(spark, sample_dir))
    assert "ReadSchema: struct<location_lat:double,location_long:double>" in plan


def test_range_read_prunes_partitions_and_pushes_down_filters(spark, sample_dir):
    plan = get_executed_plan(loads.main_table_range_read(spark, sample_dir))
    months = re.findall(r"/partition_month=([\d-]+)", plan)
    assert sorted(months) == [f"2023-0{month}-01" for month in range(1, 7)]
    assert "EqualTo(method_received,app)" in plan and "LessThan(created_date" in plan


def test_upsert_does_not_shuffle_bucketed_target(sample, workspace):
    current_requests = CurrentRequests(workspace, bucket_bytes=50_000)
    current_requests.start_from(sample.table("raw_requests"))
    updates_df = sample.table("request_updates")
    with settings(sample.spark, {MAX_BROADCAST_SETTING: 0}):
        plan = get_executed_plan(
            select_newer_updates(current_requests.table.look_up(updates_df), updates_df)
        )
    [target_key] = re.findall(r"\[(request_id#\d+),.*Bucketed: true", plan)
    assert f"hashpartitioning({target_key}," not in plan


def test_status_transitions_scan_updates_once(spark, sample_dir):
    plan = get_executed_plan(history.status_transitions(spark, sample_dir))
    assert plan.count("request_updates.parquet") == 1


def test_status_periods_use_one_shuffle_without_skew(sample):
    updates_df = sample.table("request_updates").withColumn(
        "request_id", F.hex("update_id")
    )
    assert (
        count_shuffles(
            get_executed_plan(status_periods(updates_df, sample.lookup("status_rules")))
        )
        == 1
    )


def test_refetched_records_are_partially_deduplicated_before_shuffle(sample):
    plan = get_executed_plan(
        deduplicate_records(parse_response_elements(sample.table("feed_pages")))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan) and count_shuffles(plan) == 1


def test_city_alias_join_is_not_partitioned_by_length(spark, sample_dir):
    with settings(spark, {MAX_BROADCAST_SETTING: 0}):
        plan = get_executed_plan(quality.suggest_city_aliases(spark, sample_dir))
    assert "hashpartitioning(piece" in plan and "hashpartitioning(length" not in plan


def test_iterative_job_cleans_up_intermediate_tables(spark, odd_dir):
    paths_before = storage.find(spark, storage.get_shared_root(spark), "*")
    assert spatial.incident_clusters(spark, odd_dir).count()
    assert (
        len(storage.find(spark, storage.get_shared_root(spark), "*"))
        == len(paths_before) + 1
    )
