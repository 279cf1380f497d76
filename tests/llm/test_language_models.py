import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from curbledger.llm import bloom
from curbledger.llm.arrays import encode_byte_planes, decode_byte_planes
from curbledger.llm.ngram_model import Corpus, NgramModel, Smoothing
from curbledger.llm.queries import language_model_scores
from curbledger.llm.unigram_model import UnigramModel
from tests.llm.support import (
    make_df,
    sort_rows,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)

ROWS = with_edge_case_rows(
    [(doc_id, " ".join(generate_words(doc_id % 50, 200, 300))) for doc_id in range(60)]
)
TRAINING_ROWS = ROWS[10:]


def tokenize(text):
    return [*split_words(text), None]


def expected_unigram_scores(training_rows, rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), pytest.approx(
            score
        )


def extract_ngrams(text):
    tokens = [0, 0, *tokenize(text)]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3)]
        for end in range(3, len(tokens) + 1)
    ]


def expected_ngram_score(counts, text, smoothing=Smoothing(), in_training=False):
    """Compute the reference n-gram score from a dictionary of counts, quantised on lookup."""

    def estimate_count(ngram):
        count = counts[(None,) if ngram[-1] == 0 else ngram]
        return max(0, bloom.expected_counts(bloom.quantise(count)) - in_training)

    score, total_tokens = 0, counts.total() / 3
    distinct_tokens = sum(len(ngram) == 1 for ngram in counts)
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        probability = (estimate_count(unigram) + 1) / (
            total_tokens + distinct_tokens + 1
        )
        for ngram in higher_order_ngrams:
            weight = smoothing.max_trust / (
                estimate_count(ngram[:-1]) + smoothing.half_trust_repeats
            )
            probability = (
                weight * estimate_count(ngram)
                + (1 - weight * estimate_count(ngram[:-1])) * probability
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = rng.choice(2**32, 100_000, replace=False).astype(np.uint64)
    levels = bloom.quantise(np.minimum(rng.zipf(1.5, len(keys)), 2**40) - 1)
    shard = bloom.build_shard(keys, levels)
    errors = (
        bloom.lookup_levels(shard, np.array([0, len(shard)]), keys).astype(int) - levels
    )
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.02 and (errors > 1).mean() < 0.001
    )


def test_counts_are_quantised_in_powers_of_two():
    assert bloom.quantise(np.array([0, 1, 2, 3, 4, 7, 8])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
    ]
    assert bloom.expected_counts(np.arange(4)) == pytest.approx([0, 1, 6**0.5, 28**0.5])


@pytest.mark.parametrize("frequent_tokens", [1, 500, 1_000_000])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, frequent_tokens):
    model = UnigramModel.train(with_clashing_columns(make_df(spark, TRAINING_ROWS)))
    scored_df = model.score(
        with_clashing_columns(make_df(spark, ROWS)), frequent_tokens
    )
    actual = scored_df.select("doc_id", "n_tokens", "n_known", "base_score").collect()
    assert sort_rows(actual) == sort_rows(expected_unigram_scores(TRAINING_ROWS, ROWS))


def test_ngram_scores_match_reference_with_and_without_broadcast(spark, workspace):
    training_df = with_clashing_columns(make_df(spark, TRAINING_ROWS))
    model = NgramModel.train(
        training_df, workspace.folder("filter"), text_bytes_per_shard=20_000
    )
    docs_df = with_clashing_columns(make_df(spark, ROWS * 2))
    scored_dfs = (
        model.score(docs_df, limit)["doc_id", "text", "score"] for limit in (1 << 20, 0)
    )
    broadcast_rows, shuffle_rows = (sort_rows(df.collect()) for df in scored_dfs)
    assert broadcast_rows == shuffle_rows and len(shuffle_rows) == 2 * len(ROWS)
    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    ratios = [
        score / expected_ngram_score(counts, text) for _, text, score in broadcast_rows
    ]
    assert np.median(np.abs(np.subtract(ratios, 1))) < 0.01
    assert 0.7 < min(ratios) < max(ratios) < 1.3


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_singleton_ngrams_increase_scores_of_new_texts(spark, workspace, limit):
    training_df = make_df(spark, [(1, "red fox runs"), (2, "old fox sleeps")])
    model = NgramModel.train(training_df, workspace.folder("filter"))
    texts = ["owl red owl", "owl elk owl", "owl red fox", "owl runs fox"]
    texts += ["red fox runs", "red fox sleeps"]
    scored_df = model.score(make_df(spark, list(enumerate(texts))), limit)
    scores = dict(scored_df.select("text", "score").collect())
    assert scores["owl red owl"] > scores["owl elk owl"]
    assert scores["owl red fox"] > scores["owl runs fox"]
    assert scores["red fox runs"] > scores["red fox sleeps"]


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_leave_one_out_applies_only_to_training_rows(spark, workspace, limit):
    training_rows = [(1, "red fox runs"), (2, "old fox sleeps")]
    model = NgramModel.train(make_df(spark, training_rows), workspace.folder("filter"))
    docs_df = make_df(
        spark, [(3, "red fox runs"), (None, "red fox runs"), *training_rows]
    ).coalesce(1)
    counts = Counter(
        ngram
        for _, text in training_rows
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    scored_rows = model.score(docs_df, limit, in_training=col("doc_id") < 3).collect()
    expected = [
        expected_ngram_score(counts, row.text, in_training=row.doc_id in (1, 2))
        for row in scored_rows
    ]
    assert len(scored_rows) == 4 and [
        row.score for row in scored_rows
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "chosen, is_answered", [("doc_id > 9", True), ("doc_id < 9", False)]
)
def test_reusing_training_shuffle_does_not_change_corpus_scores(
    spark, workspace, chosen, is_answered
):
    docs_df = with_clashing_columns(make_df(spark, ROWS)).repartition(3)
    in_training = expr(chosen)
    corpus = Corpus(docs_df, in_training)
    model, baseline_model = (
        NgramModel.train(
            training_data, workspace.folder(name), text_bytes_per_shard=20_000
        )
        for name, training_data in {
            "corpus": corpus,
            "plain": docs_df.filter(in_training),
        }.items()
    )
    scored_df = model.score(corpus, 0)
    expected_df = baseline_model.score(docs_df, in_training=in_training)
    assert sort_rows(scored_df.collect()) == sort_rows(expected_df.collect())
    assert (
        model.scorer == baseline_model.scorer
        and (model.answered is corpus) == is_answered
    )


def test_byte_plane_encoding_groups_high_bytes_and_round_trips():
    values = np.array([1, 2, 259, 2**32 - 1], np.uint32)
    packed = encode_byte_planes(values, np.array([0, 3, 3, 4]))
    assert packed.to_pylist() == [
        bytes([1, 2, 3, 0, 0, 1]) + bytes(6),
        b"",
        b"\xff" * 4,
    ]
    assert [array.tolist() for array in decode_byte_planes(packed)] == [
        values.tolist(),
        [3, 0, 1],
    ]


def test_distinct_tokens_are_counted_once_across_partitions_and_shards(
    spark, workspace
):
    training_df = make_df(spark, TRAINING_ROWS).repartition(3)
    model = NgramModel.train(
        training_df, workspace.folder("filter"), text_bytes_per_shard=20_000
    )
    vocabulary = {token for _, text in TRAINING_ROWS for token in tokenize(text)}
    assert model.scorer.shards > 1 and model.scorer.distinct_tokens == len(vocabulary)


def test_handles_empty_training_and_scoring_input(spark, workspace):
    empty_df = make_df(spark, [])
    docs_df = make_df(spark, [(1, "two words")])
    unigram_model = UnigramModel.train(empty_df)
    ngram_model = NgramModel.train(empty_df, workspace.folder("f"))
    scored_df = unigram_model.score(ngram_model.score(docs_df)).drop("lang", "source")
    assert sort_rows(scored_df.collect()) == [(1, 0.0, 3, 0, 0.0)]
    assert unigram_model.score(ngram_model.score(empty_df)).collect() == []


def test_query_baseline_is_exact_and_ngram_model_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    actual = language_model_scores(spark, sample_dir).collect()
    baseline_scores = (
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    )
    assert sort_rows(baseline_scores) == sort_rows(
        expected_unigram_scores(training_rows, rows)
    )
    assert {row.train_tokens for row in actual} == {
        sum(len(tokenize(text)) for _, text in training_rows)
    }
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in actual if row.held_out
    ]
    assert len(gains) == len(rows) - len(training_rows) and np.median(gains) > 0.05
