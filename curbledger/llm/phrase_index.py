"""Build a positional inverted index of a corpus and search it for benchmark passages.

The index is partitioned by document. Each row is a segment: a few megabytes of whole documents,
their terms, and each term's sorted positions. A frequent word is thus spread over all segments,
and neither building nor searching shuffles postings.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)

from curbledger.llm.arrays import (
    Batches,
    chunk_by_size,
    distinct,
    iter_rows,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from curbledger.llm.bit_packing import pack, unpack, min_bit_width
from curbledger.llm.corpus import select_id_and_text, null_to_empty, write_large_rows
from curbledger.llm.query_blocks import search_in_blocks
from curbledger.llm.words import (
    NOT_ALPHANUMERIC,
    SLICE_BYTES,
    Words,
    slice_text_batches,
)
from curbledger.shipping import register_pickle_by_value

ITEM_BLOCK_BYTES = 4 << 20

_CANDIDATE_BATCH_SIZE = 1 << 20
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_sizes array<long>,"
    " terms array<binary>, term_counts array<int>, positions binary"
)


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted index segments. A document is keyed by ``segment`` and row offset (``place``)."""

    segments: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SLICE_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row and write the segments to the new directory ``path``.

        Null text has no words. Duplicate rows and rows with a null id are indexed like any other,
        and a long text makes its segment larger. Other columns are ignored.
        """
        register_pickle_by_value()

        def build_segments(batches: Batches) -> Batches:
            return map(_build_index_segment, slice_text_batches(batches, segment_bytes))

        segments = select_id_and_text(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA)
        with_ids = segments.withColumn("segment", monotonically_increasing_id())
        return cls(write_large_rows(with_ids, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``place``, ``doc_id`` and ``n_words`` of each indexed row."""
        doc_rows = posexplode(arrays_zip("doc_ids", "doc_sizes")).alias("place", "doc")
        exploded = self.segments.select("segment", doc_rows).select(
            "segment", "place", "doc.*"
        )
        return exploded.toDF("segment", "place", "doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window_size: int,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the document spans that match sliding windows of each item's ``text``.

        A window is ``window_size`` consecutive words; a shorter item is one window, and an item
        without words has none. A window matches where its words appear in order with at most
        ``slop`` other words in between, and ``is_exact`` if there are none. Overlapping matches
        with the same item and exactness are merged into one row with ``segment``, ``place``,
        ``doc_id``, ``item_id``, ``is_exact`` and the zero-based word positions ``start``
        (inclusive) and ``end`` (exclusive).
        """
        register_pickle_by_value()
        items = items.select("item_id", null_to_empty("text")).distinct()
        schema = (
            f"segment long, place int, doc_id long, item_id {items.dtypes[0][1]},"
            " is_exact boolean, start long, end long"
        )

        def search_block(block: Broadcast) -> DataFrame:
            def search_segments(batches: Batches) -> Batches:
                windows = _Windows.of(block.value, window_size)
                for segment in iter_rows(batches):
                    yield from _search_segment(segment, windows, slop)

            return self.segments.mapInArrow(search_segments, schema)

        item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 8
        return search_in_blocks(items, item_bytes, block_bytes, search_block)


def _build_index_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(rows["text"], NOT_ALPHANUMERIC)
    num_words = len(words.codes)
    num_terms = len(words.vocabulary)
    postings = np.sort(words.codes.astype(np.int64) << 32 | np.arange(num_words))
    return pa.record_batch(
        {
            "doc_ids": list_array(rows["doc_id"], [len(rows)]),
            "doc_sizes": list_array(words.sizes, [len(rows)]),
            "terms": list_array(words.vocabulary, [num_terms]),
            "term_counts": list_array(
                np.bincount(words.codes).astype(np.int32), [num_terms]
            ),
            "positions": [pack(postings & 0xFFFFFFFF, min_bit_width(num_words))],
        }
    )


@dataclass(frozen=True)
class _Windows:
    """Distinct sliding windows of each item. Short ones are padded by repeating the last word."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_Windows":
        words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        counts = np.maximum(words.sizes - window_size + 1, words.sizes > 0)
        starts = concat_ranges(sizes_to_offsets(words.sizes)[:-1], counts)
        item_idx = parent_indices(counts)
        lengths = np.minimum(words.sizes, window_size)[item_idx]
        codes = [
            words.codes[starts + np.minimum(offset, lengths - 1)]
            for offset in range(window_size)
        ]
        rows = np.unique(
            np.stack([item_idx, lengths, *codes], axis=1, dtype=np.int32), axis=0
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(item_ids, words.vocabulary, rows[:, 0], rows[:, 1], rows[:, 2:])


class _Postings:
    """The posting lists of one segment for the words of a vocabulary, in one sorted array."""

    def __init__(self, segment: pa.StructScalar, vocabulary: pa.Array) -> None:
        bounds = sizes_to_offsets(segment["term_counts"].values.to_numpy())
        num_words = int(bounds[-1])
        positions = unpack(
            segment["positions"].as_buffer(), min_bit_width(num_words), 0, num_words
        )
        codes = (
            pc.index_in(segment["terms"].values, vocabulary).fill_null(-1).to_numpy()
        )
        terms = np.flatnonzero(codes >= 0)
        starts, self.counts = np.zeros((2, len(vocabulary)), np.int32)
        starts[codes[terms]], self.counts[codes[terms]] = (
            bounds[terms],
            np.diff(bounds)[terms],
        )
        keys = (
            parent_indices(self.counts) << 32
            | positions[concat_ranges(starts, self.counts)]
        )
        self._keys, self._offsets = np.append(
            keys, len(vocabulary) << 32
        ), sizes_to_offsets(self.counts)

    def positions(self, codes: np.ndarray) -> np.ndarray:
        return (
            self._keys[concat_ranges(self._offsets[codes], self.counts[codes])]
            & 0xFFFFFFFF
        )

    def distance(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each word's next occurrence at or after the given position.

        The distance is very large if there is no such occurrence.
        """
        search_keys = (codes.astype(np.int64) << 32) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


def _search_segment(segment: pa.StructScalar, windows: _Windows, slop: int) -> Batches:
    doc_bounds = sizes_to_offsets(segment["doc_sizes"].values.to_numpy())
    for window_idx, start, gaps in _find_occurrences(
        _Postings(segment, windows.vocabulary), windows, slop
    ):
        end = start + windows.lengths[window_idx] + gaps
        within_doc = end <= doc_bounds[np.searchsorted(doc_bounds, start, "right")]
        group = 2 * windows.items[window_idx].astype(np.int64) + (gaps == 0)
        group, start, end = _merge_overlaps(
            group[within_doc], start[within_doc], end[within_doc]
        )
        doc_idx = np.searchsorted(doc_bounds, start, "right") - 1
        yield pa.record_batch(
            {
                "segment": pa.repeat(segment["segment"], len(doc_idx)),
                "place": doc_idx.astype(np.int32),
                "doc_id": segment["doc_ids"].values.take(doc_idx),
                "item_id": windows.item_ids.take(group // 2),
                "is_exact": group % 2 == 1,
                "start": start - doc_bounds[doc_idx],
                "end": end - doc_bounds[doc_idx],
            }
        )


def _find_occurrences(
    postings: _Postings, windows: _Windows, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the window index, start and skipped word count of each match, in bounded batches.

    Candidate starts are the rarest word's positions minus its offset in the window. They are then
    filtered against the other words' posting lists, shifted the same way, rarest first.
    """
    counts = postings.counts[windows.codes]
    eligible_windows = np.flatnonzero(counts.min(axis=1))
    candidate_counts = counts[eligible_windows].min(axis=1)
    for chunk in chunk_by_size(candidate_counts * (slop + 1), _CANDIDATE_BATCH_SIZE):
        window_idx = eligible_windows[chunk]
        codes = windows.codes[window_idx]
        last_offset = windows.lengths[window_idx] - 1
        offsets = np.minimum(
            np.argsort(counts[window_idx], axis=1), last_offset[:, None]
        )
        by_rarity = np.take_along_axis(codes, offsets, axis=1)
        row = parent_indices(candidate_counts[chunk])
        starts = (postings.positions(by_rarity[:, 0]) - offsets[row, 0])[
            :, None
        ] - range(slop + 1)
        row, start = np.divmod(
            distinct(((row << 32)[:, None] + starts)[starts >= 0]), 2**32
        )
        for rank in range(codes.shape[1]):
            offset = offsets[row, rank]
            distance = postings.distance(by_rarity[row, rank], start + offset)
            within_slop = distance <= np.where(offset > 0, slop, 0)
            row, start = row[within_slop], start[within_slop]
        gaps = np.zeros(len(row), np.int64)
        for word_idx in range(1, codes.shape[1] if slop else 0):
            min_position = start + np.minimum(word_idx, last_offset[row]) + gaps
            gaps += postings.distance(codes[row, word_idx], min_position)
            row = row[gaps <= slop]
            start = start[gaps <= slop]
            gaps = gaps[gaps <= slop]
        yield window_idx[row], start, gaps


def _merge_overlaps(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.sort(group << 32 | start)
    ends = np.sort(group << 32 | end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
