import re
import shutil
from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from curbledger import storage
from curbledger.operators.joins import MAX_BROADCAST_SETTING
from curbledger.plans.compact import _repartition_for_compaction, compact
from curbledger.schemas import CURATED_COLUMNS, CURATED_SCHEMA, LONG, TEXT, build_schema
from curbledger.sinks import catalog
from curbledger.sinks.folders import BatchFolders, Zone, write_folder, write_load
from curbledger.sinks.keyed_table import KeyedTable
from curbledger.sinks.main_table import (
    MainTable,
    cluster_by_channel,
    with_partition_month,
)
from tests.support import (
    at,
    make_curated_df,
    get_executed_plan,
    make_request,
    settings,
    values,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


def make_monthly_requests_df(spark, *months, **overrides):
    return make_curated_df(
        spark, *(make_request(created_date=str(m), **overrides) for m in months)
    )


@pytest.fixture
def main(spark, workspace):
    table = MainTable(
        spark, workspace.table_name("requests"), workspace.folder("o'main table")
    )
    table.replace(make_monthly_requests_df(spark, JANUARY, FEBRUARY, MARCH))
    return table


def test_zone_points_to_last_successful_load_and_deletes_nothing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    zone = Zone(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        zone.current()
    zone.replace(spark.range(10))
    with pytest.raises(Exception, match="boom"):
        zone.replace(spark.range(5).filter(assert_true(col("id") < 4, "boom").isNull()))
    assert spark.read.parquet(zone.current()).count() == 10
    zone.replace(spark.range(3))
    assert spark.read.parquet(zone.current()).count() == 3
    assert len(zone.unused_loads()) == 2 and (tmp_path / "notes.txt").exists()


def test_external_table_reads_only_files_matching_glob(spark, workspace, tmp_path):
    staging_dir = tmp_path / "stage"
    write_folder(make_monthly_requests_df(spark, JANUARY).coalesce(1), str(staging_dir))
    shutil.copy(next(staging_dir.glob("part*")), staging_dir / "stray.parquet")
    table_name = workspace.table_name("stage")
    assert (
        catalog.create_external_table(
            spark, table_name, str(staging_dir), CURATED_SCHEMA, "part*"
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="lack the columns extra"):
        catalog.create_external_table(
            spark, table_name, str(staging_dir), build_schema(extra=LONG), "part*"
        )


def test_managed_table_is_never_dropped(spark, workspace, main):
    managed_table_name = workspace.table_name("managed")
    spark.range(3).write.saveAsTable(managed_table_name)
    with pytest.raises(ValueError, match="not an external table"):
        MainTable(spark, managed_table_name, main.location).replace(
            make_monthly_requests_df(spark, APRIL)
        )
    assert spark.table(managed_table_name).count() == 3


def test_replace_supersedes_all_partitions_and_can_be_rolled_back(spark, main):
    main.replace(make_monthly_requests_df(spark, APRIL))
    assert values(main.read(), "partition_month") == [APRIL] and set(
        main.version()
    ) == {APRIL}
    assert main.unused_loads() == []
    main.switch_to(main.version(back=1))
    assert values(main.read(), "partition_month") == [JANUARY, FEBRUARY, MARCH]
    main.switch_to(main.version())
    assert main.unused_loads() == [f"{main.location}/{main.version(back=2)[APRIL]}"]


@pytest.mark.parametrize("failure", [ConnectionError, SystemExit])
def test_version_switch_interrupted_at_any_step_keeps_old_version(spark, main, failure):
    old_version = main.version()
    new_version = main.write_load(make_monthly_requests_df(spark, APRIL))

    def inject_failure(func):
        def wrapper(*args):
            if next(step_counter) == failure_step:
                raise failure
            return func(*args)

        return wrapper

    for failure_step in count():
        with pytest.MonkeyPatch.context() as patch, suppress(failure):
            step_counter = count()
            patch.setattr(spark, "sql", inject_failure(spark.sql))
            patch.setattr(storage, "write_text", inject_failure(storage.write_text))
            main.switch_to(new_version)
            break
        if failure is ConnectionError:
            assert spark.table(main.name).count() == 3
        assert main.unused_loads() == [f"{main.location}/{new_version[APRIL]}"]
        assert main.read().count() == 3 and main.version() == old_version
    assert failure_step >= 6 and values(spark.table(main.name), "partition_month") == [
        APRIL
    ]


def test_external_reader_resolves_current_load_from_pointer_file(spark, tmp_path):
    zone = Zone(spark, str(tmp_path))

    def count_visible_rows():
        return len(pq.read_table(tmp_path / Path(zone.address).read_text()))

    zone.replace(spark.range(10))
    write_load(spark.range(5), zone.folder)
    assert count_visible_rows() == 10 == spark.read.parquet(zone.current()).count()
    assert zone.unused_loads() == []
    zone.replace(spark.range(3))
    assert count_visible_rows() == 3


def test_interrupted_append_completes_on_retry_without_duplicates(
    spark, main, monkeypatch
):
    def move_or_fail_on_april(session, source, target, original_move=storage.move):
        if str(APRIL) in target:
            raise ConnectionError
        original_move(session, source, target)

    batch_df = make_monthly_requests_df(spark, MARCH, APRIL)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", move_or_fail_on_april)
        main.append(0, batch_df)
    for _ in range(2):
        main.append(0, batch_df)
        assert values(main.read(), "partition_month") == [
            JANUARY,
            FEBRUARY,
            MARCH,
            MARCH,
            APRIL,
        ]


def test_compaction_clusters_by_channel_and_skips_compacted_partitions(
    spark, main, monkeypatch
):
    methods = ["Phone"] * 5 + ["Web", "E-Mail", "Mobile Device"]
    batch_df = make_curated_df(
        spark, *(make_request(method_received_desc=method) for method in methods)
    )
    for batch_id in range(3):
        main.append(batch_id, batch_df)
    expected_rows = values(main.read(), *CURATED_COLUMNS)
    old_version = main.version()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "write_text", Mock(side_effect=ConnectionError))
        compact(main, max_rows_per_file=10)
    assert values(main.read(), *CURATED_COLUMNS) == expected_rows

    assert compact(main, max_rows_per_file=10) == [MARCH]
    assert values(main.read(), *CURATED_COLUMNS) == expected_rows
    assert main.version()[JANUARY] == old_version[JANUARY] and compact(main, 10) == []
    grouped_by_file = (
        main.read().filter("month = 'March'").groupBy("_metadata.file_path")
    )
    assert values(
        grouped_by_file.agg(collect_list("method_received").alias("channels")),
        "channels",
    ) == [
        ["app"] * 3 + ["e-mail"] * 3 + ["phone"] * 4,
        ["phone"] * 10,
        ["phone"] * 2 + ["web"] * 3,
    ]


def test_compaction_partition_count_scales_with_row_count(spark, main, monkeypatch):
    def get_partition_counts(row_count):
        monkeypatch.setattr(type(table_df), "count", Mock(return_value=row_count))
        plan = (
            _repartition_for_compaction(table_df, 10)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return [
            int(num_partitions)
            for num_partitions in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        ]

    table_df = main.read()
    assert get_partition_counts(100_000_000) == [500, 500] and get_partition_counts(
        600_000_000
    ) == [3000, 3000]


def test_failed_load_leaves_table_unchanged(spark, main):
    failing_df = make_monthly_requests_df(spark, APRIL).withColumn(
        "month", raise_error("boom").cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        main.replace(failing_df)
    assert main.read().count() == 3


def test_replace_months_does_not_rewrite_other_partitions(spark, main):
    def get_partition_files(month):
        return values(
            main.read().filter(col("partition_month") == month), "_metadata.file_path"
        )

    january_files = get_partition_files(JANUARY)
    main.replace_months(
        make_monthly_requests_df(spark, MARCH, APRIL, request_id="new"),
        [FEBRUARY, MARCH, APRIL],
    )
    assert get_partition_files(JANUARY) == january_files
    assert set(main.version()) == {JANUARY, MARCH, APRIL} and main.unused_loads() == []
    assert values(main.read(), "month", "request_id") == [
        ("April", "new"),
        ("January", "SR-1"),
        ("March", "new"),
    ]
    with pytest.raises(ValueError, match="outside the months"):
        main.replace_months(make_monthly_requests_df(spark, JANUARY), [MARCH])


def test_main_table_is_readable_after_database_is_dropped(spark, main):
    main.replace_months(make_monthly_requests_df(spark, APRIL), [FEBRUARY, APRIL])
    spark.sql(f"DROP DATABASE {main.name.partition('.')[0]} CASCADE")
    assert values(main.read(), "partition_month") == [JANUARY, MARCH, APRIL]


def test_read_range_is_half_open_and_prunes_partitions(main):
    range_df = main.read_range(at("2024-01-01 00:01"), at("2024-03-01"), "phone")
    assert tuple(range_df.columns) == CURATED_COLUMNS and values(range_df, "month") == [
        "February"
    ]
    assert "InMemoryFileIndex(2 paths)" in get_executed_plan(range_df)
    assert main.read_range(at("2024-03-01"), at("2024-03-02")).count() == 1
    assert main.read_range(at("2024-01-01"), at("2025-01-01"), "app").count() == 0


def test_identical_rows_are_spread_across_partitions(spark):
    row = make_monthly_requests_df(spark, JANUARY).first().asDict()
    duplicates_df = spark.range(8000, numPartitions=8).select(
        *(lit(v).alias(k) for k, v in row.items())
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        grouped_by_partition = cluster_by_channel(
            with_partition_month(duplicates_df)
        ).groupBy(spark_partition_id())
        assert max(values(grouped_by_partition.count(), "count")) <= 2000


def test_batch_folders_write_idempotently_and_skip_incomplete_batches(spark, tmp_path):
    batches = BatchFolders(spark, str(tmp_path), "id bigint")
    assert batches.read().count() == 0
    for batch_id in (0, 1, 1, 10):
        batches.write(batch_id, spark.range(batch_id, batch_id + 1))
    last_batch_dir = max(tmp_path.iterdir())
    shutil.copytree(
        last_batch_dir,
        f"{str(last_batch_dir)[:-1]}1",
        ignore=shutil.ignore_patterns("*SUCCESS*"),
    )
    assert values(batches.read(), "id") == [0, 1, 10]
    assert values(batches.read_last(before=10), "id") == [1]


def open_counter_table(workspace, **options):
    return KeyedTable(
        workspace, "counter", build_schema(id=LONG, seen=LONG), "id", **options
    )


def put(table, batch_id, start, end):
    table.put(batch_id, table.spark.range(start, end).withColumn("seen", lit(batch_id)))


@pytest.mark.parametrize("compact_after", [2, 30])
def test_keyed_table_returns_latest_row_per_key(workspace, compact_after):
    table = open_counter_table(workspace, compact_after=compact_after)
    for batch_id in (0, 1, 2, 2, 3):
        put(table, batch_id, batch_id, batch_id + 2)
    assert values(table.read(), "id", "seen") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert values(table.read(before=3), "id", "seen") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert values(table.look_up(table.spark.range(2, 4), 3), "id", "seen") == [
        (2, 2),
        (3, 2),
    ]
    input_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
    assert len(input_dirs) == (4 if compact_after == 30 else 1)
    with pytest.raises(ValueError, match="gone on beyond batch 2"):
        put(table, 2, 0, 1)


def test_bucketing_scales_with_data_size_and_survives_database_drop(spark, workspace):
    table = open_counter_table(workspace, bucket_bytes=50_000)
    put(table, 0, 0, 30_000)
    initial_file_count = len(table.read().inputFiles())
    spark.sql(f"DROP DATABASE {workspace.namespace} CASCADE")
    put(table, table.next_batch_no(), 20_000, 150_000)
    assert 1 < initial_file_count < len(table.read().inputFiles()) / 3
    assert values(table.read().groupBy("seen").count(), "count") == [20_000, 130_000]
    assert "Exchange" not in get_executed_plan(table.read())
    assert "SelectedBucketsCount: 1 out of" in get_executed_plan(
        table.look_up(spark.range(1))
    )


def test_compressible_rows_do_not_create_oversized_buckets(spark, workspace):
    schema = build_schema(id=LONG, note=TEXT)
    table = KeyedTable(
        workspace, "notes", schema, "id", bucket_bytes=200_000, compact_after=1
    )
    table.put(0, spark.range(4000).withColumn("note", when(col("id") > 0, "x" * 400)))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in table.read().inputFiles()
    ]
    assert (
        sum(rows_per_file) == 4000
        and 400 * max(rows_per_file) < 1.2 * table.bucket_bytes
    )


@pytest.mark.parametrize("max_broadcast", [0, 1 << 20])
def test_lookup_shuffles_and_ranks_only_requested_keys(spark, workspace, max_broadcast):
    table = open_counter_table(workspace, bucket_bytes=50_000)
    put(table, 0, 0, 100_000)
    put(table, 1, 1500, 2500)
    broadcast_conf = {
        MAX_BROADCAST_SETTING: max_broadcast,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf):
        matched_df = table.look_up(spark.range(2000))
        lookup_plan = get_executed_plan(matched_df)
        full_scan_plan = get_executed_plan(table.read())
    assert values(matched_df, "seen") == [0] * 1500 + [1] * 500
    assert (
        lookup_plan.rindex("Window") < lookup_plan.index("LeftSemi")
        and lookup_plan.count("LeftSemi") == 2
    )
    assert (
        "LessThanOrEqual(id,1999)" in lookup_plan and "Bucketed: true" in full_scan_plan
    )
    assert max_broadcast or "Bucketed: true" in lookup_plan


def test_writes_become_unused_once_not_needed_for_batch_replay(workspace):
    table = open_counter_table(workspace, compact_after=2)
    put(table, 0, 0, 1)
    [first_write_dir] = (
        f"{table.folder}/{name}"
        for name in storage.find(table.spark, table.folder, "write_*")
    )
    put(table, 1, 1, 2)
    assert first_write_dir not in table.unused_writes()
    put(table, 2, 2, 3)
    assert first_write_dir in table.unused_writes() and len(table.unused_writes()) == 2
