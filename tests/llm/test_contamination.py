import random

import pytest

from curbledger.definitions import load_sql_definition
from curbledger.llm.contamination import build_contamination_report, find_contamination
from curbledger.llm.phrase_index import PhraseIndex
from curbledger.llm.queries import benchmark_contamination
from tests.llm.support import (
    make_df,
    sort_rows,
    query_duckdb,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)

ITEM_COLUMNS = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_covered_positions(words, item_words, ngram_size, slop):
    """Return the word positions covered by phrase matches, trying every n-gram at every offset."""
    positions = set()
    for offset in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
        phrase = item_words[offset : offset + ngram_size]
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            remaining = list(phrase)
            for pos in range(start, min(len(words), start + len(phrase) + slop)):
                remaining = remaining[words[pos] == remaining[0] :]
                if not remaining:
                    positions.update(range(start, pos + 1))
                    break
    return positions


def expected_report(rows, items, ngram_size, slop):
    items = [(item_id, split_words(text, WORD_PATTERN)) for item_id, text in items]
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        exact_matches = [
            (item_id, find_covered_positions(words, item, ngram_size, 0))
            for item_id, item in items
        ]
        exact_positions = set().union(*(positions for _, positions in exact_matches))
        near_positions = set().union(
            *(
                find_covered_positions(words, item, ngram_size, slop)
                for _, item in items
            )
        )
        matched_ids = {item_id for item_id, positions in exact_matches if positions} - {
            None
        }
        yield doc_id, len(words), len(exact_positions), len(
            near_positions - exact_positions
        ), sorted(matched_ids)


def test_search_finds_exact_and_near_spans_within_document_boundaries(spark, workspace):
    rows = [
        (1, "x A, b-c d y"),
        (2, "a b and c"),
        (3, "x a b"),
        (4, "c d"),
        (5, "a 1 2 b 3 c"),
    ]
    PhraseIndex.build(make_df(spark, rows).coalesce(1), workspace.folder("index"))
    index = PhraseIndex.open(spark, workspace.folder("index"))
    matches_df = index.search(
        make_df(spark, [("q", "a b c d")], "item_id string, text string"), 3, slop=2
    )
    assert sort_rows(matches_df.drop("segment", "place").collect()) == [
        (1, "q", True, 1, 5),
        (2, "q", False, 0, 4),
    ]


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 1 << 20), (2, 250)])
def test_report_matches_brute_force(spark, workspace, monkeypatch, slop, block_bytes):
    rng = random.Random(slop)

    def generate_text(max_words):
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7", "rare"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice(" ,\n_") for word in words)

    rows = with_edge_case_rows([(doc_id, generate_text(80)) for doc_id in range(150)])
    items = [(item_id, generate_text(12)) for item_id in range(20)]
    items += [items[0], (1, "again " * 9), (None, "one two"), (30, None), (31, "?!")]
    docs_df = with_clashing_columns(make_df(spark, rows))
    index = PhraseIndex.build(docs_df, workspace.folder("index"), segment_bytes=1000)
    monkeypatch.setattr(PhraseIndex.search, "__defaults__", (0, block_bytes))
    report_df = build_contamination_report(
        index, make_df(spark, items, ITEM_COLUMNS), 4, slop
    )
    assert sort_rows(report_df.collect()) == sort_rows(
        expected_report(rows, items, 4, slop)
    )


def test_handles_blank_text_and_empty_inputs(spark):
    blank_df = make_df(spark, [(1, None), (2, "...")])
    items_df = make_df(spark, [(1, "a")], ITEM_COLUMNS)
    expected = [(1, 0, 0, 0, []), (2, 0, 0, 0, [])]
    assert sort_rows(find_contamination(blank_df, items_df).collect()) == expected
    assert (
        sort_rows(find_contamination(blank_df, items_df.limit(0)).collect()) == expected
    )
    assert find_contamination(blank_df.limit(0), items_df).collect() == []


def test_query_matches_sql_definition(spark, sample_dir):
    actual = benchmark_contamination(spark, sample_dir).drop("n_near").collect()
    assert sort_rows(actual) == sort_rows(
        query_duckdb(load_sql_definition("benchmark_hits"), sample_dir)
    )
    assert any(row.contaminated for row in actual)
