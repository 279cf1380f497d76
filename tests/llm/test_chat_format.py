import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies

from curbledger.llm.chat_format import audit_transcripts, format_conversations
from curbledger.llm.chat_grammar import CHATML, ChatTemplate, Turn
from tests.llm.support import EDGE_CASE_TEXTS, make_df, sort_rows, with_clashing_columns

COLUMNS = "conv_id long, turn long, role string, text string"

# All turns here are synthetic, and many deliberately resemble chat template delimiters.
FRAGMENTS = [
    "### ",
    "#",
    ": ",
    ":",
    " ",
    "</turn>",
    "</turn",
    ">",
    "\\",
    "\n",
    "a",
    "<|im_end|>",
]
texts = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=8).map("".join)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


@pytest.mark.parametrize(
    ("content", "escaped"),
    [
        ("plain: C:\\dir <b>#1</b>", "plain: C:\\dir <b>#1</b>"),
        ("a</turn>\n### user: b", "a</turn\\>\n###\\ user: b"),
        ("a\\ b \\\\", "a\\\\ b \\\\\\\\"),
    ],
)
def test_render_escapes_only_conflicting_sequences(content, escaped):
    transcript, [parsed] = ChatTemplate().render([Turn("user", content)])
    assert transcript == f"### user: {escaped}</turn>\n"
    assert transcript[parsed.start : parsed.end] == escaped


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
@settings(deadline=None, database=None, max_examples=300)
@given(turns=strategies.lists(strategies.builds(Turn, texts, texts), max_size=4))
def test_turns_round_trip_without_delimiter_injection(template, turns):
    transcript, _ = template.render(turns)
    assert [parsed.turn for parsed in template.parse(transcript)] == turns
    assert (
        transcript.count(template.closing)
        == transcript.count(template.opening)
        == len(turns)
    )


@pytest.mark.parametrize(
    "transcript", ["hello", "### user: open", "### a: ### b: c</turn>\n"]
)
def test_parse_rejects_malformed_transcripts(transcript):
    with pytest.raises(ValueError, match="no well-formed turn"):
        ChatTemplate().parse(transcript)


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = make_df(
        spark, [(1, 1, "assistant", "😀 hi"), (1, 0, "user", "hello")], COLUMNS
    )
    [row] = format_conversations(turns_df).collect()
    assert row.text == "### user: hello</turn>\n### assistant: 😀 hi</turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 hi"]


def test_edge_case_and_long_conversations_round_trip(spark):
    roles = ["user", "assistant", None, "odd: role"]
    rows = [
        (1, n - 100, roles[n % 4], "".join(FRAGMENTS[n % 12 :])) for n in range(500)
    ]
    rows += [(2, 0, "assistant", text) for text in EDGE_CASE_TEXTS * 2]
    rows += [
        (2, None, "user", "last"),
        (None, 0, "user", "no id"),
        (3, None, None, None),
    ]
    turns_df = with_clashing_columns(make_df(spark, rows, COLUMNS))
    formatted_df = format_conversations(turns_df, piece_chars=500)
    assert formatted_df.filter("conv_id = 1 AND piece = 1").count() > 5
    actual = audit_transcripts(formatted_df).drop("formatted_chars").collect()
    assert sort_rows(actual) == sort_rows(expected_digests(rows))
    assert audit_transcripts(format_conversations(turns_df.limit(0))).collect() == []
