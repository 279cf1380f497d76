import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbledger.llm import overlaps
from curbledger.llm.jaccard import jaccard_components
from curbledger.llm.partenum import PartEnum
from curbledger.llm.queries import similar_documents
from tests.llm.support import (
    make_df,
    sort_rows,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support import find_connected_components, settings

NO_COMMON_SHINGLES = np.empty(0, np.int64), np.empty(0, np.int64)


def expected_components(rows, shingle_words=4, percent=85):
    """Compute the expected components by comparing every pair of rows that share a shingle."""
    rows, shingle_sets, postings = (
        [row for row in rows if row[0] is not None],
        [],
        defaultdict(list),
    )
    edges = [(i, i) for i in range(len(rows))]
    for i, (_, text) in enumerate(rows):
        words = split_words(text)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
        for j, overlap in Counter(
            n for s in shingle_sets[-1] for n in postings[s]
        ).items():
            if 100 * overlap >= percent * (
                len(shingle_sets[j]) + len(shingle_sets[-1]) - overlap
            ):
                edges.append((j, i))
        for shingle in shingle_sets[-1]:
            postings[shingle].append(i)
    degrees = Counter(node for edge in edges for node in edge)
    for component in find_connected_components(edges):
        component_id = min(rows[i][0] for i in component)
        yield from (
            (rows[n][0], len(shingle_sets[n]), component_id, degrees[n] - 2)
            for n in component
        )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "scheme",
    [PartEnum(85), PartEnum(80, 4, 2), PartEnum(50, 1, 0), PartEnum(100)],
    ids=str,
)
def test_sets_at_threshold_always_share_a_signature(scheme):
    rng = np.random.default_rng(scheme.percent)
    for num_shared in [*range(1, 300), 1000, 4096, 30_000]:
        num_differing = num_shared * (100 - scheme.percent) // scheme.percent
        features = rng.integers(0, 2**64, num_shared + num_differing, np.uint64)
        for offset in {0, num_differing // 2}:
            pair = np.sort(features[: num_shared + offset]), np.sort(features[offset:])
            common_signatures = np.unique(
                rng.choice(scheme.all_signatures(pair[0]), num_shared // 4)
            )
            for common_args in (
                NO_COMMON_SHINGLES,
                (common_signatures, rng.integers(3, 6, len(common_signatures))),
            ):
                left, right = (
                    set(scheme.signatures(feature_set, *common_args))
                    for feature_set in pair
                )
                assert left & right


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    feature_sets = [
        np.sort(rng.integers(0, 2**64, size, np.uint64))
        for size in [*range(1, 200)] * 10
    ]
    signatures = np.concatenate(
        [
            PartEnum(85).signatures(features, *NO_COMMON_SHINGLES)
            for features in feature_sets
        ]
    )
    assert len(set(signatures)) == len(signatures)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    lengths = {9: 20, 5: 23, 7: 26, 3: 16, 8: 23}
    rows = [
        (doc_id, " ".join(map(str, range(length))))
        for doc_id, length in lengths.items()
    ]
    actual = sorted(jaccard_components(make_df(spark, rows), 4, 85).collect())
    assert actual == [
        (3, 13, 3, 0),
        (5, 20, 5, 3),
        (7, 23, 5, 2),
        (8, 20, 5, 3),
        (9, 17, 5, 2),
    ]


@pytest.mark.parametrize(
    ("shingle_words", "percent", "limit"), [(4, 85, 1 << 20), (5, 80, 0)]
)
def test_large_clusters_boilerplate_and_edge_cases_match_brute_force(
    spark, shingle_words, percent, limit
):
    rng = random.Random(percent)
    chain_words = generate_words("chain", 900)
    texts = [
        apply_random_edits(generate_words(n % 40, 3 + 5 * (n % 40)), n % 5, rng)
        for n in range(300)
    ]
    texts += [
        apply_random_edits(generate_words("crowd", 200), n % 7, rng) for n in range(400)
    ]
    texts += [
        " ".join(generate_words("footer", 40) + generate_words(n, n % 12))
        for n in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 6)]
    rows = with_edge_case_rows(
        list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    )
    docs_df = with_clashing_columns(make_df(spark, rows))
    with settings(spark, {"spark.curbledger.maxBroadcastBytes": limit}):
        actual = jaccard_components(
            docs_df, shingle_words, percent, block_sets=48
        ).collect()
    assert sort_rows(actual) == sort_rows(
        expected_components(rows, shingle_words, percent)
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(tile, percent):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(overlaps, "_compare", fail_on_compare)
    words = generate_words("crowd", 150)
    rows = [
        (n, " ".join([*words[: n % 150], f"e{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    components_df = jaccard_components(make_df(spark, rows), 4, 85).select(
        "component_id", "n_links"
    )
    assert components_df.collect() == [(0, 2999)] * 3000


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert sort_rows(similar_documents(spark, sample_dir).collect()) == sort_rows(
        expected_components(rows)
    )
