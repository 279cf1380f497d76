import math

import numpy as np
import pytest

from curbledger.llm import prefix_forest
from curbledger.llm.prefix_forest import PrefixForest
from curbledger.llm.queries import nearest_embeddings
from tests.llm.support import make_df, read_sample_rows, with_clashing_columns

COLUMNS = "vec_id long, embedding array<double>"


def pairwise_cosines(rows):
    unit_vectors = np.array(
        [np.divide(vector, np.linalg.norm(vector)) for _, vector in sorted(rows)]
    )
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(rows))


def compute_recall(neighbors, rows, k):
    """Validate scores and ranks, then return recall@k. IDs in ``rows`` must be consecutive from 0."""
    exact_scores = pairwise_cosines(rows)
    ranked = sorted(neighbors)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], 1e-12)
        for row in neighbors
    )
    assert ranked == sorted(
        neighbors, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.rank for row in ranked] == list(range(1, k + 1)) * (len(neighbors) // k)
    return np.mean(
        [row.vec_id in np.argsort(-exact_scores[row.query_id])[:k] for row in neighbors]
    )


@pytest.mark.parametrize("clusters", [1, 40, 250])
def test_search_meets_recall_target_across_shards_and_blocks(
    spark, workspace, clusters
):
    rng = np.random.default_rng(clusters)
    centers = rng.normal(size=(clusters, 24)) * (clusters > 1) * 3
    rows = list(
        enumerate((rng.choice(centers, 2000) + rng.normal(size=(2000, 24))).tolist())
    )
    vectors_df = make_df(spark, rows, COLUMNS)
    queries_df = make_df(spark, rows[:100], COLUMNS)
    PrefixForest.build(
        vectors_df, workspace.folder("forest"), trees=16, shard_bytes=200_000
    )
    forest = PrefixForest.open(spark, workspace.folder("forest"))
    neighbors = forest.search(queries_df, 5, recall=0.9, block_bytes=10_000).collect()
    assert (
        len(neighbors) == 500
        and forest.shards.count() > 2
        and compute_recall(neighbors, rows, 5) >= 0.9
    )
    assert forest.measure_recall(queries_df, 5, recall=0.9) == pytest.approx(
        compute_recall(neighbors, rows, 5)
    )


def test_search_prunes_candidates_in_shards_without_near_neighbors(
    spark, workspace, monkeypatch
):
    rng = np.random.default_rng(0)
    centers = np.repeat(rng.normal(size=(500, 24)), 8, axis=0)
    rows = list(enumerate((4 * centers + rng.normal(size=centers.shape)).tolist()))
    vectors_df = make_df(spark, rows, COLUMNS)
    queries_df = make_df(spark, rows[::80], COLUMNS)
    forest = PrefixForest.build(
        vectors_df, workspace.folder("forest"), shard_bytes=300_000
    )
    scored_count = spark.sparkContext.accumulator(0)

    def deduplicate_and_count(candidates):
        candidates = np.unique(candidates)
        scored_count.add(len(candidates))
        return candidates

    monkeypatch.setattr(prefix_forest, "distinct", deduplicate_and_count)
    neighbors = forest.search(queries_df, 5).collect()
    assert len(neighbors) == 250 and compute_recall(neighbors, rows, 5) >= 0.95
    assert 0 < scored_count.value / (50 * len(rows)) < 0.1


def test_search_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(
    spark, workspace
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e200, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    valid_rows += [(1, [-2.0, 0.0]), (4, [1.0, 1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [1.0, 0.0])]
    vectors_df = with_clashing_columns(make_df(spark, rows, COLUMNS))
    forest = PrefixForest.build(vectors_df, workspace.folder("forest"))
    neighbors = forest.search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 4"), 5
    ).collect()
    assert sorted(neighbors) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)]
    assert forest.search(vectors_df.limit(0), 5).collect() == []
    empty_forest = PrefixForest.build(vectors_df.limit(0), workspace.folder("empty"))
    assert empty_forest.search(vectors_df, 5).collect() == []


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, workspace):
    vector = np.random.default_rng(0).normal(size=13).tolist()
    duplicates_df = make_df(spark, [(vec_id, vector) for vec_id in range(900)], COLUMNS)
    forest = PrefixForest.build(
        duplicates_df, workspace.folder("forest"), shard_bytes=100_000
    )
    neighbors = forest.search(duplicates_df.filter("vec_id IN (1, 500)"), 3).collect()
    assert [row.vec_id for row in sorted(neighbors)] == [0, 2, 3, 0, 1, 2]


def test_query_meets_recall_target(spark, large_sample_dir):
    rows = read_sample_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    neighbors = nearest_embeddings(spark, large_sample_dir).collect()
    assert {row.query_id for row in neighbors} == set(range(0, len(rows), 50))
    assert compute_recall(neighbors, rows, 5) >= 0.95
