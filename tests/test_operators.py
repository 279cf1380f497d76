import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from curbledger import storage
from curbledger.operators.components import connected_components
from curbledger.operators.joins import MAX_BROADCAST_SETTING, join_by_key
from curbledger.session import get_parallelism
from tests.support import get_executed_plan, find_connected_components, settings, values

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") > 10, col("id") % 3000)
    skewed_df = spark.range(24_000, numPartitions=16).withColumn("key", join_key)
    lookup_df = spark.range(2000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_broadcasts_only_below_size_threshold(spark, skewed, how):
    skewed_df, lookup_df = skewed
    expected_df = skewed_df.join(lookup_df, "key", how)
    for threshold, strategy in (
        ("1000000", "BroadcastHashJoin"),
        ("1000", "SortMergeJoin"),
    ):
        with settings(spark, {MAX_BROADCAST_SETTING: threshold}):
            joined_df = join_by_key(skewed_df, lookup_df, ["key"], how)
        assert (
            strategy in get_executed_plan(joined_df)
            and joined_df.columns == expected_df.columns
        )
        assert values(joined_df, *joined_df.columns) == values(
            expected_df, *joined_df.columns
        )


def test_skewed_join_key_is_spread_across_partitions(spark, skewed):
    with settings(spark, {MAX_BROADCAST_SETTING: "0", **NO_COALESCING_CONF}):
        joined_df = join_by_key(*skewed, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows_per_partition = values(
            joined_df.filter("key = 7").groupBy("task").count(), "count"
        )
    assert max(rows_per_partition) <= sum(rows_per_partition) / 2


def chain(size):
    return [(node, node + 1) for node in range(size)]


def hub(size):
    return [(size // 2, node) for node in range(size)]


def scattered(size):
    rng = random.Random(3)
    return [tuple(f"é{rng.randrange(2 * size)}" for _ in "ab") for _ in range(size)]


def shuffled_chain(size):
    nodes = random.Random(4).sample(range(size), size)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize("graph", [chain, shuffled_chain, hub, scattered])
def test_connected_components_merge_across_batches(spark, graph):
    edges = graph(3000)
    with settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "50", **NO_COALESCING_CONF},
    ):
        assignments = connected_components(
            spark.createDataFrame(edges, ["src", "dst"]), 100
        ).collect()
    assert len(assignments) == len({node for edge in edges for node in edge})
    assert find_connected_components(assignments) == find_connected_components(edges)
    assert len({row.component for row in assignments}) == len(
        find_connected_components(edges)
    )


def test_temporary_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with storage.temporary_folder(spark, "trial") as temp_dir:
        storage.write_text(spark, f"{temp_dir}/marker")
        assert spark.conf.get("spark.checkpoint.dir") in temp_dir and storage.exists(
            spark, temp_dir
        )
    assert not storage.exists(spark, temp_dir)


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.temporary_tables(spark):
        temp_files = storage.materialize(spark.range(3)).inputFiles()
    assert (
        outer_df.count() == 3
        and temp_files
        and not any(storage.exists(spark, file) for file in temp_files)
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_parallelism_uses_shuffle_partitions_on_idle_cluster():
    spark_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    session = SimpleNamespace(
        conf={"spark.sql.shuffle.partitions": "4000"}, sparkContext=spark_context
    )
    assert get_parallelism(session) == 4000
