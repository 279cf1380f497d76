"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from curbledger import storage
from curbledger.dataset import Dataset
from curbledger.definitions import load_sql_definition
from curbledger.functions.dates import epoch_micros
from curbledger.sinks.folders import BatchFolders
from curbledger.sinks.keyed_table import KeyedTable
from curbledger.streaming.current import LiveMainTable, LiveMonthlySummary, LiveRequests
from curbledger.streaming.feed import FeedToMain
from curbledger.streaming.job import read_inbox
from curbledger.streaming.lateness import LateUpdateRouter
from curbledger.streaming.overdue import OverdueAlerts
from curbledger.streaming.redeliveries import (
    RedeliveryDeduplicator,
    SlidingWindowCounts,
)
from curbledger.streaming.replay import replay
from tests.support import RULES, assert_matches_sql, update, make_updates_df, values


def at_random():
    return F.hash("update_id")


def in_order_but_split():
    return epoch_micros(col("delivered_at")) + pmod(F.hash("update_id"), lit(1000))


JOBS = {
    "distinct_versions": (RedeliveryDeduplicator, at_random),
    "surge_windows": (SlidingWindowCounts, at_random),
    "latest_updates": (LiveRequests, at_random),
    "summary_of_latest_updates": (
        lambda workspace: LiveMonthlySummary(workspace, RULES),
        at_random,
    ),
    "delivery_lateness": (LateUpdateRouter, in_order_but_split),
    "overdue_alerts": (
        lambda workspace: OverdueAlerts(workspace, RULES.statuses),
        in_order_but_split,
    ),
}


def crash_after_each_first_write(monkeypatch, job):
    """Fail the query after the first write of each batch to each sink, then restart it."""
    written_batches = set()

    def inject_crash(write):
        def write_then_crash(sink, batch_id, df):
            result = write(sink, batch_id, df)
            if (repr(sink), batch_id) not in written_batches:
                written_batches.add((repr(sink), batch_id))
                raise ConnectionError("executor lost")
            return result

        return write_then_crash

    def catch_up_with_retries(stream, catch_up=job.catch_up):
        while True:
            try:
                return catch_up(stream)
            except StreamingQueryException as error:
                assert "executor lost" in str(error)

    monkeypatch.setattr(BatchFolders, "write", inject_crash(BatchFolders.write))
    monkeypatch.setattr(KeyedTable, "put", inject_crash(KeyedTable.put))
    monkeypatch.setattr(job, "catch_up", catch_up_with_retries)
    return written_batches


@pytest.mark.parametrize("definition", JOBS)
def test_results_are_independent_of_batching_and_crashes(
    spark, odd_dir, workspace, monkeypatch, definition
):
    make_job, replay_order = JOBS[definition]
    job = make_job(workspace)
    crashes = crash_after_each_first_write(monkeypatch, job)
    result_df = replay(
        Dataset(spark, odd_dir).table("request_updates"), replay_order(), job, batches=4
    )
    assert_matches_sql(result_df, load_sql_definition(definition), odd_dir)
    assert {batch_id for _, batch_id in crashes} == {0, 1, 2, 3}


def test_main_table_applies_updates_across_crashes(
    spark, odd_dir, workspace, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    job = LiveMainTable(workspace, RULES)
    job.start_from(dataset.table("raw_requests"))
    crash_after_each_first_write(monkeypatch, job)
    main_df = replay(dataset.table("request_updates"), at_random(), job)
    assert_matches_sql(main_df, load_sql_definition("updated_main_table"), odd_dir)


def test_feed_to_main_handles_out_of_order_records(spark, odd_dir, workspace):
    feed_df = Dataset(spark, odd_dir).table("feed_records")
    main_df = replay(
        feed_df, F.hash("record_id"), FeedToMain(workspace, RULES), batches=4
    )
    assert_matches_sql(
        main_df.drop("partition_month"), load_sql_definition("curated_feed"), odd_dir
    )
    assert all("/partition_month=20" in file for file in main_df.inputFiles())


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, workspace):
    original_conf = spark.conf.getAll
    replay(
        make_updates_df(spark, update(1)),
        col("update_id"),
        RedeliveryDeduplicator(workspace),
    )
    assert "RocksDB" in storage.read_text(spark, workspace.folder("progress/offsets/0"))
    assert spark.conf.getAll == original_conf


def test_routes_each_update_to_exactly_one_sink(spark, workspace):
    updates_df = make_updates_df(
        spark,
        update(1, "2024-03-10", updated_date="2024-03-09 12:00"),
        update(2, "2024-03-10", updated_date="2020-01-01"),
        update(3, "2024-03-11", updated_date="2024-03-06 12:00"),
        update(4, "2024-03-11", updated_date="2024-03-06 11:59"),
        update(5, "2024-03-12", updated_date=None),
    )
    job = LateUpdateRouter(workspace)
    replay(updates_df, col("update_id"), job)
    assert values(job.late.read(), "update_id") == [4]
    assert values(job.on_time.read(), "update_id") == [1, 2, 3, 5]


def test_deadline_is_inclusive_and_alerts_are_not_retracted(spark, workspace):
    events = [
        ("silent", "2024-03-01", "New"),
        ("just in time", "2024-03-01", "Open"),
        ("too late", "2024-03-01", "Open"),
        ("due at the last tick", "2024-03-06", "Open"),
        ("just in time", "2024-03-15", "Closed"),
        ("too late", "2024-03-15 00:01", "Closed"),
        (None, "2024-03-20", "Closed"),
    ]
    updates = [
        update(update_id, delivered_at, request_id=request_id, status_desc=status)
        for update_id, (request_id, delivered_at, status) in enumerate(events)
    ]
    job = OverdueAlerts(workspace, RULES.statuses)
    alerts_df = replay(
        make_updates_df(spark, *updates), col("update_id"), job, batches=7
    )
    assert values(alerts_df, "request_id") == ["silent", "too late"]


def test_first_delivery_split_across_batches_emits_one_alert(spark, workspace):
    updates_df = make_updates_df(
        spark,
        update(9, "2024-03-01", status_desc="Open", type_desc="read first"),
        update(8, "2024-03-01", status_desc="Open", type_desc="numbered first"),
        update(7, "2024-04-01", request_id=None),
    )
    alerts_df = replay(
        updates_df, -col("update_id"), OverdueAlerts(workspace, RULES.statuses)
    )
    assert values(alerts_df, "type_desc") == ["numbered first"]


@pytest.mark.parametrize("definition", ["delivery_lateness", "overdue_alerts"])
def test_directory_listing_does_not_grow_with_batch_count(
    spark, workspace, monkeypatch, definition
):
    job = JOBS[definition][0](workspace)
    path_counts = []

    def find_spy(*args, find=storage.find):
        paths = find(*args)
        path_counts[-1] += len(paths)
        return paths

    monkeypatch.setattr(storage, "find", find_spy)
    for day in range(1, 5):
        updates_df = make_updates_df(
            spark, update(day, f"2024-03-0{day}", status_desc="Open")
        )
        updates_df.write.parquet(workspace.folder("inbox"), "append")
        path_counts.append(0)
        job.catch_up(read_inbox(spark, workspace.folder("inbox"), job.input_schema))
    assert 0 < path_counts[1] == path_counts[3] <= 2
