import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbledger.llm.mixing import MixPolicy, find_golden_stride, mix_sources
from curbledger.llm.queries import source_mix
from tests.llm.support import (
    make_df,
    sort_rows,
    read_sample_rows,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)

POLICY = MixPolicy((5, 2, 1), budget=1.5, block_words=16)


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if scale * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(usage, rows):
    """Assert that each source meets its word target, given ``rows`` of (doc_id, text, source)."""
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in usage:
        assert row[2:4] == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 9 + ["", "Z", "é", "~", "😀", "\uffff", None]
    rows = [
        (doc_id, "word " * rng.randint(1, 90), None, rng.choice(sources))
        for doc_id in range(400)
    ]
    return [
        (*row, None, None)[:4]
        for row in [*with_edge_case_rows(rows), (-1, None, None, "blank")]
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(with_clashing_columns(make_df(spark, rows)), POLICY)


@pytest.fixture(scope="module")
def schedule(mixture):
    return sorted(mixture.schedule.collect())


def test_every_source_meets_its_target(mixture, rows):
    assert_meets_targets(
        mixture.usage().collect(), [(row[0], row[1], row[3]) for row in rows]
    )


def test_slots_are_full_and_every_prefix_approximates_source_weights(schedule):
    slot_sizes = Counter()
    source_by_slot = {}
    word_positions = defaultdict(list)
    for segment in schedule:
        assert segment.offset == slot_sizes[segment.slot]
        assert source_by_slot.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.words
        word_positions[segment.row, segment.epoch] += range(
            segment.first_word, segment.first_word + segment.words
        )
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert all(
        positions == list(range(len(positions)))
        for positions in word_positions.values()
    )
    for source in set(source_by_slot.values()):
        source_mask = np.array(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert all(slot_sizes[slot] == 16 for slot in np.flatnonzero(source_mask)[:-1])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 5


def test_schedule_is_independent_of_row_order_and_partitioning(spark, rows, schedule):
    schedule_df = mix_sources(
        make_df(spark, rows[::-1]).repartition(3), POLICY
    ).schedule.drop("row")
    assert sorted(schedule_df.collect()) == [
        (*segment[:4], *segment[5:]) for segment in schedule
    ]


def test_named_weights_respect_max_epochs(spark):
    source_sizes = {"a": 10, "b": 100, "c": 90}
    docs_df = make_df(
        spark,
        [(size, "w " * size, None, source) for source, size in source_sizes.items()],
    )
    usage_df = mix_sources(
        docs_df, MixPolicy({"a": 3, "b": 0.5}, budget=0.5, max_epochs=3)
    ).usage()
    assert dict(usage_df.select("source", "taken").collect()) == {
        "a": 30,
        "b": 70,
        "c": 0,
    }


def test_empty_input_produces_empty_mixture(spark):
    mixture = mix_sources(make_df(spark, []), POLICY)
    assert mixture.usage().collect() == mixture.schedule.collect() == []


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 30_030, 2**20])
def test_golden_stride_produces_low_discrepancy_permutation(slots):
    permutation = np.arange(slots) * find_golden_stride(slots) % slots
    in_lower_third = permutation < slots / 3
    assert (
        len(set(permutation)) == slots
        and np.abs(np.cumsum(in_lower_third - in_lower_third.mean())).max() < 8
    )


def test_query_meets_source_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample_dir).collect(), rows)
