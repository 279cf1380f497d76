import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from curbledger.llm.language import LanguageIdentifier, SuffixAutomaton, sample_passages
from curbledger.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    read_sample_rows,
    with_clashing_columns,
)

# Synthetic training sentences.
LABELLED_ROWS = [
    (1, "The lamp in the street is broken and nobody comes to mend it.", "en"),
    (2, "Die Lampe in der Straße ist kaputt und niemand kommt sie zu richten.", "de"),
    (3, "Фонарь на улице сломан, и никто не приходит его чинить.", "ru"),
    (4, "12345 ...", "digits"),
    (5, None, "nothing"),
    (None, "Unlabelled words teach nothing.", None),
]


def greedy_phrases(text, sample):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def predict(spark, identifier, texts):
    predictions_df = make_df(spark, enumerate(texts)).select(
        "doc_id", identifier.predict(col("text"))
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.train(
        with_clashing_columns(make_df(spark, LABELLED_ROWS * 2))
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_phrase_counts_match_greedy_parse(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=rng.randint(1, 400)))
    texts = [bytes(rng.choices(b"aaabbbccz", k=rng.randint(0, 60))) for _ in range(200)]
    columns = np.array([list(text.ljust(60, b"\0")) for text in texts], np.uint8).T
    counts = SuffixAutomaton.of(sample).count_phrases(columns)
    assert counts.tolist() == [greedy_phrases(text, sample) for text in texts]


def test_predicts_language_of_unseen_sentences(spark, identifier):
    texts = [
        "NOBODY in the street!",
        "Niemand ist in der Straße",
        "никто на улице",
        "4 + 4",
        None,
    ]
    predictions = predict(spark, identifier, texts)
    assert list(identifier.automata) == ["de", "en", "ru"]
    assert [prediction.lang_pred for prediction in predictions] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
    ]
    assert [round(prediction.score) for prediction in predictions] == [1, 1, 1, 0, 0]


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, identifier):
    mostly_german = LABELLED_ROWS[0][1] * 500 + LABELLED_ROWS[1][1] * 2000
    *edge_case_predictions, prediction = predict(
        spark, identifier, [*EDGE_CASE_TEXTS, mostly_german]
    )
    assert prediction.lang_pred == "de" and predict(
        spark, identifier, [mostly_german]
    ) == [prediction]
    assert [row.lang_pred == "und" for row in edge_case_predictions] == [True] * 3 + [
        False
    ] * 7
    assert all(0 <= row.score <= 1 for row in edge_case_predictions)


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_identifier = LanguageIdentifier.train(
        make_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert predict(spark, tied_identifier, ["some text"])[0][:2] == ("a", 0.5)


def test_max_passages_is_split_evenly_across_languages(spark):
    rows = [(0, f"{letter * 9} ", lang) for letter in "abcdefghij" for lang in "xyz"]
    capped_identifier = LanguageIdentifier.train(
        make_df(spark, rows), passages_per_language=5, max_passages=6
    )
    assert [
        automaton.sample_bytes for automaton in capped_identifier.automata.values()
    ] == [20, 20, 20]


def test_passages_are_deduplicated_before_per_language_ranking(spark):
    sampled_df = sample_passages(make_df(spark, LABELLED_ROWS[:1] * 5000), count=4)
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.rpartition("Exchange hashpartitioning")[2]
    assert sampled_df.collect() == [("en", LABELLED_ROWS[0][1], 1)]


def test_handles_empty_training_and_prediction_input(spark, identifier):
    untrained = LanguageIdentifier.train(make_df(spark, []))
    assert predict(spark, untrained, ["words"]) == [("und", 0.0, None)]
    assert predict(spark, identifier, []) == []


def test_query_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) >= 0.97
