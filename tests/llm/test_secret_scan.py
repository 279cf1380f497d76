import hashlib
import random
import re
import string

import pytest

from curbledger.llm.corpus import read_table
from curbledger.llm.queries import secret_findings
from curbledger.llm.secret_scan import (
    RandomnessModel,
    generate_training_samples,
    scan_for_secrets,
)
from tests.llm.support import (
    assert_no_python_udfs,
    make_df,
    sort_rows,
    read_sample_rows,
    with_clashing_columns,
    with_edge_case_rows,
)

# All credentials in this file are fake test data.
HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
FRAGMENTS = [
    *(
        "password",
        "API_KEY",
        "Token",
        "paſſwd",
        "apiKey",
        "secret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
    ),
    *(
        "AKIA",
        "AKIA0123456789AB",
        "short",
        "long-enough.value",
        HEX,
        HEX[:31],
        " ",
        "\n",
        "😀é",
    ),
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def expected_secret_spans(text, whole_matches=False):
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_scan(spark, model, rows):
    scanned_df = scan_for_secrets(with_clashing_columns(make_df(spark, rows)), model)
    return [(row.doc_id, list(map(tuple, row.secrets))) for row in scanned_df.collect()]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    training_df = read_table(spark, sample_dir, "documents").filter("doc_id < 700")
    return RandomnessModel.train(
        generate_training_samples(training_df, max_samples=2000)
    )


def test_rules_find_exact_spans_in_edge_case_rows(spark):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=30))) for doc_id in range(300)]
    rows = with_edge_case_rows([*rows, (300, f"token={HEX} " * 20_000)])
    untrained = RandomnessModel.train(generate_training_samples(make_df(spark, [])))
    expected = [(doc_id, expected_secret_spans(text)) for doc_id, text in rows]
    assert sort_rows(run_scan(spark, untrained, rows)) == sort_rows(expected)
    assert run_scan(spark, untrained, []) == []


def test_model_adds_findings_without_duplicating_rule_matches(spark, model):
    text = f'😀 token = "{HEX}" and Zx8Qk2LmV9pWc4RtY7bNd1Hs, '
    text += "but not the_other_thing_in_the_end or 12345678901234567890"
    [(_, spans)] = run_scan(spark, model, [(1, text)])
    assert spans == [("assign", 11, 51), ("hex", 11, 51), ("random", 57, 81)]


def test_standalone_keys_require_at_least_sixteen_characters(spark, model):
    # These keys are fake test data.
    rows = [
        (length, f"use {'Zx8Qk2LmV9pWc4RtY7bN'[:length]} here")
        for length in range(15, 21)
    ]
    rows += [(1, "AKIA7Q2XZ9K4W8JV"), (2, "the_other_thing_in")]
    expected = {length: [("random", 4, 4 + length)] for length in range(16, 21)}
    assert dict(run_scan(spark, model, rows)) == expected | {
        15: [],
        1: [("access", 0, 16)],
        2: [],
    }


def test_flags_held_out_keys_but_not_held_out_identifiers(spark, sample_dir, model):
    rng = random.Random(2)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [letters + digits, letters + digits + "-_", letters[:26] + digits]
    alphabets += [letters[26:] + digits, "ABCDEF" + digits]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        for alphabet in alphabets * 200
    ]
    held_out_text = " ".join(
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")[700:]
    )
    words = re.findall("[a-z]{4,}", held_out_text)
    styles = ["_".join, "-".join, "".join, lambda parts: "".join(map(str.title, parts))]
    identifiers = [style(rng.sample(words, 5)) for style in styles * 250]
    flagged = [
        bool(spans)
        for _, spans in sorted(run_scan(spark, model, enumerate(keys + identifiers)))
    ]
    assert sum(flagged[:1000]) >= 980 and sum(flagged[1000:]) <= 2


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        "😀 my_PassWord = 'hunter22'": "assign:5:25",
        "password = 'hunter2'": "",
        f"token:{HEX} AKIA0123456789AB": "assign:0:46,hex:6:46,access:47:63",
        None: "",
    }
    make_df(spark, list(enumerate(expected))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings_df = secret_findings(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    assert sorted(findings_df.collect()) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected.values())
    ]


def test_query_hashes_rule_spans_without_python_udfs(spark, sample_dir):
    findings_df = secret_findings(spark, sample_dir)
    assert_no_python_udfs(findings_df)
    findings_by_id = {row.doc_id: row for row in findings_df.collect()}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans, row = expected_secret_spans(
            text, whole_matches=True
        ), findings_by_id.pop(doc_id)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert row.spans == serialized_spans or re.search(r"\d", text)
    assert not findings_by_id
