import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbledger.llm.bit_packing import pack, unpack, min_bit_width
from curbledger.llm.queries import packed_tokens
from curbledger.llm.token_store import TokenStore, write_tokens
from curbledger.llm.tokenizing import CachingEncoder, load_encoder
from tests.llm.support import (
    make_df,
    sort_rows,
    generate_words,
    read_sample_rows,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import settings

FRAGMENTS = [
    *(
        "the",
        "The",
        "é",
        "ß",
        "e\u0301",
        "日本",
        "😀",
        "7",
        "٣",
        "'s",
        "'ll",
        "'",
        ".",
        "--",
        "\x00",
    ),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "\x1c",
        "<|endoftext|>",
    ),
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(texts, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_packs_least_significant_bits_first():
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError):
        unpack(b"\0", 3, 0, 3)


@pytest.mark.parametrize("width", range(1, 33))
def test_unpacks_arbitrary_ranges(width):
    rng = np.random.default_rng(width)
    for count in (0, 1, 8, 77):
        values = rng.integers(0, 2**width, count)
        packed = pack(values, width)
        assert len(packed) == -(-count * width // 8)
        for start, stop in [
            (0, count),
            *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
        ]:
            assert (
                unpack(packed, width, start, stop).tolist()
                == values[start:stop].tolist()
            )


def test_caching_encoder_matches_reference_tokenizer():
    rng = random.Random(1)
    encoder = load_encoder(Tokenizer.from_file(tokenizer_path()).to_str())
    assert isinstance(encoder, CachingEncoder)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(2000)
        ]
        ids, token_counts = encoder.encode(pa.array(texts))
        actual = [
            token_ids.tolist()
            for token_ids in np.split(ids, np.cumsum(token_counts)[:-1])
        ]
        assert actual == expected_token_ids(texts, tokenizer_path())


@pytest.mark.parametrize(
    ("name", "end_id", "width"),
    [("byte_bpe_50k.json", 2, 16), ("word_bpe_49k.json", 70_000, 17)],
)
def test_store_round_trips_documents_and_supports_range_reads(
    spark, workspace, name, end_id, width
):
    rows = with_edge_case_rows(
        [(-7 * i, " ".join(generate_words(i, 60))) for i in range(80)]
    )
    docs_df = with_clashing_columns(make_df(spark, rows))
    store_dir = workspace.folder("tokens")
    write_tokens(docs_df, store_dir, tokenizer_path(name), end_id, block_ids=500)
    store = TokenStore.open(spark, store_dir)
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = expected_token_ids([text for _, text in rows], tokenizer_path(name))
    assert sort_rows(actual) == sort_rows(
        (row[0], [*ids, end_id]) for row, ids in zip(rows, expected)
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    stream = [token for _, ids in actual for token in ids]
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]
    assert (store.width, len(store)) == (width, len(stream))
    for start, stop in [
        (0, 1),
        (333, 4321),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
    ]:
        assert store.read(start, stop).tolist() == stream[start:stop]
    assert store.document(-21).collect() == [
        row for row in stored_rows if row.doc_id == -21
    ]


def test_empty_input_produces_empty_store_and_overwrite_is_rejected(spark, workspace):
    store = write_tokens(
        make_df(spark, []), workspace.folder("tokens"), tokenizer_path(), 2
    )
    assert (
        len(store) == 0
        and store.documents().collect() == []
        and len(store.read(0, 5)) == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_tokens(
            make_df(spark, []), workspace.folder("tokens"), tokenizer_path(), 2
        )


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    start = 0
    expected = []
    for (doc_id, _), ids in zip(
        rows, expected_token_ids([text for _, text in rows], tokenizer_path())
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert sorted(packed_tokens(spark, sample_dir).collect()) == expected
