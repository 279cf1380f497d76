from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbledger import storage
from curbledger.llm.__main__ import main
from curbledger.llm.token_store import TokenStore
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    make_df,
    sort_rows,
    generate_words,
    table,
    with_clashing_columns,
)

# Synthetic corpus with one case for each filtering rule.
ORIGINAL, QUESTION = (
    " ".join(generate_words(seed, size))
    for seed, size in (("original", 200), ("q", 12))
)
ROWS = [
    (1, ORIGINAL, "w", "a"),
    (1, ORIGINAL, "w", "a"),
    (2, ORIGINAL.upper(), None, "a"),
    (3, f"{ORIGINAL} w0", "w", "b"),
    (4, f"w1 w2 {QUESTION} w3", "w", "b"),
    (5, " ".join(generate_words("long", 30_000)), "w", "b"),
    (6, "1 + 1 = 2", "w", "b"),
    (7, None, None, None),
    (8, "", "w", None),
    (None, "w7 w8", "w", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(table(ROWS, DOCUMENT_COLUMNS), corpus_dir / "documents.parquet")
    benchmark_items = table([(0, QUESTION)], "item_id long, text string")
    pq.write_table(benchmark_items, corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_identified_languages, [1, 1, 2, 3, 4, 5, None]),
        (corpus_pipeline.drop_near_duplicates, [1, 4, 5, 6, 7, 8, None]),
        (corpus_pipeline.drop_contaminated, [1, 1, 2, 3, 5, 6, 7, 8, None]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, data_dir, stage, kept
):
    docs_df = with_clashing_columns(make_df(spark, ROWS))
    result_df = stage(spark, docs_df, data_dir)
    row_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert result_df.dtypes == docs_df.dtypes
    assert sort_rows(result_df.collect()) == sort_rows(map(row_by_id.get, kept))


def test_drops_documents_with_unidentified_language(spark, data_dir):
    rows = [
        (doc_id, f"{letter * 5} {letter * 3}", letter)
        for doc_id, letter in enumerate("abc")
    ]
    docs_df = make_df(spark, [*rows, (3, "zzz zzzz")])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, data_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2]


def test_mixing_upsamples_and_downsamples_whole_rows(spark, data_dir):
    sources = "a" * 45 + "b" * 20 + "c" * 35
    rows = [(doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)]
    docs_df = with_clashing_columns(
        make_df(spark, [*rows[1:], rows[1], (None, None, None, "a")])
    )
    mixed_df = corpus_pipeline.mix_to_weights(spark, docs_df, data_dir)
    actual = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and set(actual) <= set(docs_df.collect())
    assert Counter(row.source for row in actual) == {"a": 90, "b": 40, "c": 20}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, data_dir, stage):
    assert stage(spark, make_df(spark, []), data_dir).collect() == []


def test_run_packs_retained_documents_and_cleans_up_intermediate_data(spark, data_dir):
    existing_entries = set(storage.find(spark, storage.get_shared_root(spark), "*"))
    actual = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [None, None, 1, 1, 5]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]
    new_entries = (
        set(storage.find(spark, storage.get_shared_root(spark), "*")) - existing_entries
    )
    assert sorted(name.split("_")[0] for name in new_entries) == ["table", "tokens"]


def test_cli_writes_token_store_to_requested_path(
    spark, data_dir, workspace, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(["--data", data_dir, "--tokens", workspace.root])
    assert TokenStore.open(spark, workspace.root).documents().count() == len(ROWS)


def test_cli_runs_single_operator(spark, data_dir, workspace):
    main(["benchmark_contamination", "--data", data_dir, "--output", workspace.root])
    assert spark.read.parquet(workspace.root).filter("contaminated").first()[:4] == (
        4,
        15,
        12,
        1,
    )
