"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, which the
sample's suffix automaton finds in one transition per byte. The phrase count times the logarithm of
the sample length estimates the cross entropy. The language with the lowest estimate is predicted.
"""

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    count_if,
    dense_rank,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from curbledger.llm.arrays import chunk_by_size, parent_indices, concat_ranges
from curbledger.llm.corpus import null_to_empty
from curbledger.llm.words import SLICE_BYTES, concat_utf8
from curbledger.operators.joins import join_by_key
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import materialize_with_metrics, temporary_tables

UNDETERMINED = "und"
PASSAGE_CHARS = 256

# Parsing restarts at each chunk boundary, so it can be vectorized across all chunks of a text.
# This adds at most one phrase per chunk for every language.
CHUNK_BYTES = 256

_SPARE_PASSAGES = 8
_LETTER = r"\p{L}"
_SPACE, _PADDING = 0x20, 0
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the substrings of a sample. State 0 is the start; edges are parallel arrays."""

    sample_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        edges = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0
        for byte in sample:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = edges[state][byte]
            if depths[next_state] > depths[state] + 1:
                edges.append(dict(edges[next_state]))
                suffix_links.append(suffix_links[next_state])
                depths.append(depths[state] + 1)
                suffix_links[next_state] = suffix_links[last] = clone = len(edges) - 1
                while state >= 0 and edges[state].get(byte) == next_state:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        edge_list = [
            (state, *edge) for state, out in enumerate(edges) for edge in out.items()
        ]
        sources, labels, targets = np.array(edge_list, np.int32).T
        return cls(len(sample), sources.copy(), labels.astype(np.uint8), targets.copy())

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. A byte not in the sample is one phrase."""
        symbol_table, transitions = self._steps()
        symbols = np.frombuffer(chunks.tobytes().translate(symbol_table), np.uint8)
        entries = np.zeros(chunks.shape[1], np.int32)
        phrase_counts = (symbols[: chunks.shape[1]] > 1).astype(np.int32)
        for row in symbols.reshape(chunks.shape):
            entries = transitions.take((entries >> 1) + row)
            phrase_counts += entries & 1
        return phrase_counts

    def _steps(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-symbol table and the dense transition table.

        Each transition is twice the next state's row offset, plus 1 if a new phrase begins.
        Symbol 0 is padding and symbol 1 is any unknown byte, which leads to a state without edges.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels))
        symbol_table = np.ones(256, np.uint8)
        symbol_table[_PADDING], symbol_table[alphabet] = 0, 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        dead_state = self.targets.max() + 1
        symbols = symbol_table[self.labels]
        entries = 2 * width * self.targets
        restarts = np.full(width, 2 * width * dead_state + 1, np.int32)
        restarts[0], restarts[symbols[self.sources == 0]] = (
            0,
            entries[self.sources == 0] + 1,
        )
        transitions = np.tile(restarts, dead_state + 1)
        transitions[self.sources * width + symbols] = entries
        return symbol_table.tobytes(), transitions


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def train(
        cls,
        labelled_docs: DataFrame,
        passages_per_language: int = 256,
        max_passages: int = 4096,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, ignoring rows with no label or no letters.

        The sample is bounded: each language gets up to ``passages_per_language`` distinct passages
        of 256 characters, sampled by hash from all of its text. If the total would exceed
        ``max_passages``, that limit is split evenly across languages, with at least one each.
        """
        register_pickle_by_value()

        @arrow_udf("binary")
        def build_automata(samples: pa.Array) -> pa.Array:
            automata = (
                SuffixAutomaton.of(_normalize_texts(row.values)[0].tobytes())
                for row in samples
            )
            return pa.array(
                [pickle.dumps(vars(automaton)) for automaton in automata], pa.binary()
            )

        with temporary_tables(labelled_docs.sparkSession):
            passages = sample_passages(labelled_docs, passages_per_language)
            passages, n_langs = materialize_with_metrics(
                passages, count_if(passages.draw == 1)
            )
            capped = passages.filter(
                col("draw") <= max(1, max_passages // max(1, n_langs))
            )
            samples = capped.groupBy("lang").agg(
                sort_array(collect_list("passage")).alias("all")
            )
            pickled = samples.select("lang", build_automata("all")).collect()
        return cls(
            {
                name: SuffixAutomaton(**pickle.loads(data))
                for name, data in sorted(pickled)
            }
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and its ``bits_per_byte``.

        The score is a softmax probability: each extra phrase makes a language e times less likely.
        Ties are broken by language name. A text that is null or has no letters gets ``und`` with
        score 0, as does every text if the model has no languages. Texts are never truncated.
        """
        register_pickle_by_value()
        fields_by_lang = {
            name: vars(automaton) for name, automaton in self.automata.items()
        }
        broadcast = SparkSession.active().sparkContext.broadcast(fields_by_lang)

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            automata = {
                name: SuffixAutomaton(**fields)
                for name, fields in broadcast.value.items()
            }
            texts = texts.fill_null("")
            slices = chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
            return pa.concat_arrays(
                [_predict(automata, texts[row_slice]) for row_slice in slices]
            )

        return cross_parse(text.cast("string"))


def sample_passages(labelled_docs: DataFrame, count: int) -> DataFrame:
    """Sample the ``count`` lowest-hash distinct passages per language, ranked by ``draw``.

    A language has at least as many passages as texts, so hashes far too high to be selected are
    filtered out early. Duplicates would tie in rank, so they are removed before ranking. The number
    of rows ranked does not grow with the corpus.
    """
    texts = labelled_docs.select(col("lang").cast("string"), null_to_empty("text"))
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    hash_threshold = (_SPARE_PASSAGES * count / approx_count_distinct("text")).alias(
        "reach"
    )
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    scaled_hash = xxhash64("passage") / 2.0**64 + 0.5
    return (
        join_by_key(texts, texts.groupBy("lang").agg(hash_threshold), ["lang"])
        .select("lang", "reach", explode(passages).alias("passage"))
        .filter((scaled_hash <= col("reach")) & col("passage").rlike(_LETTER))
        .select("lang", "passage")
        .distinct()
        .withColumn(
            "draw", dense_rank().over(Window.partitionBy("lang").orderBy(scaled_hash))
        )
        .filter(col("draw") <= count)
    )


def _predict(automata: dict[str, SuffixAutomaton], texts: pa.Array) -> pa.StructArray:
    codes, sizes = _normalize_texts(texts)
    chunks, text_indices = _split_into_chunks(codes, sizes)
    phrase_bits = [
        math.log2(automaton.sample_bytes) for automaton in automata.values()
    ] or [1]
    bits = np.zeros((len(phrase_bits), len(texts)))
    for lang_index, automaton in enumerate(automata.values()):
        phrase_counts = np.bincount(
            text_indices, automaton.count_phrases(chunks), len(texts)
        )
        bits[lang_index] = phrase_counts * phrase_bits[lang_index]
    min_bits = bits.min(axis=0)
    score = 1 / np.exp((min_bits - bits) / np.mean(phrase_bits)).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    has_prediction = has_letter & bool(automata)
    predictions = np.where(has_prediction, bits.argmin(axis=0), len(automata))
    columns = {
        "lang_pred": pa.array([*automata, UNDETERMINED]).take(predictions),
        "score": np.where(has_prediction, score, 0.0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(sizes, 1), mask=~has_prediction
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased bytes with one space after each word, and the size of each text."""
    data, offsets = concat_utf8(pc.utf8_lower(texts), ending=b" ")
    codes = np.frombuffer(data.translate(_LETTER_TRANSLATION_TABLE), np.uint8)
    drop_mask = codes == _SPACE
    drop_mask[1:] &= codes[:-1] == _SPACE
    return codes[~drop_mask], np.diff(
        offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )


def _split_into_chunks(
    codes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded column per chunk, and the text index of each chunk."""
    counts = -(-sizes // CHUNK_BYTES)
    text_indices = parent_indices(counts)
    remaining = sizes[text_indices] - CHUNK_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    is_filled = np.arange(CHUNK_BYTES) < remaining[:, None]
    chunks = np.full(is_filled.shape, _PADDING, np.uint8)
    chunks[is_filled] = codes
    return np.ascontiguousarray(chunks.T), text_indices
