"""An interpolated n-gram language model with counts stored in a log-frequency Bloom filter.

Every training n-gram is added to the filter, even if it occurs only once. Let c be the count read
from the filter, N the number of training tokens and V the vocabulary size. Then

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = t * c(h w) / c(h) + (1 - t) * P(w | h without its first token)

where the interpolation weight t = max_trust * c(h) / (c(h) + half_trust_repeats) grows with c(h).

Texts marked as training data use leave-one-out counts: each c is reduced by one, so that an
occurrence does not contribute to its own probability. All other texts use the full counts.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
)

from curbledger import storage
from curbledger.llm import bloom
from curbledger.llm.arrays import (
    Batches,
    binary_array,
    encode_byte_planes,
    distinct,
    iter_rows,
    decode_byte_planes,
    list_array,
    splitmix64,
    sizes_to_offsets,
    find_run_starts,
)
from curbledger.llm.corpus import (
    released_shuffles,
    unnest_doc_columns,
    nest_doc_columns,
    write_large_rows,
)
from curbledger.llm.unigram_model import tokenize
from curbledger.llm.words import slice_text_batches
from curbledger.session import default_settings
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import materialize, new_scratch_table_path

MAX_BROADCAST_BYTES = 128 << 20
TEXT_BYTES_PER_SHARD = 2 << 20

_SCORING_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Smoothing:
    order: int = 3
    max_trust: float = 0.5
    half_trust_repeats: float = 100.0


@dataclass(frozen=True, eq=False)
class Corpus:
    """Documents to score, where ``in_training`` marks the rows also used for training."""

    docs: DataFrame
    in_training: Column | bool = True

    @cached_property
    def rows(self) -> DataFrame:
        return nest_doc_columns(
            self.docs, lit(self.in_training).eqNullSafe(True).alias("in_training")
        )

    @cached_property
    def text_bytes(self) -> tuple[int, int]:
        """The text size in bytes of the training rows and of all rows."""
        size = octet_length("text") + 1
        totals = self.rows.agg(F.sum(when(col("in_training"), size)), F.sum(size))
        return tuple(total or 1 for total in totals.first())

    @cached_property
    def slices(self) -> DataFrame:
        """Serialized ``rows`` per ``slice``, persisted to keep boundaries stable across passes."""

        def serialize_slices(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                yield pa.record_batch({"rows": [_serialize_batch(batch)]})

        slices = self.rows.mapInArrow(serialize_slices, "rows binary")
        slices = slices.withColumn("slice", monotonically_increasing_id())
        return write_large_rows(slices, new_scratch_table_path(self.docs.sparkSession))


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model backed by a sharded Bloom filter that grows with the training corpus.

    ``filter`` holds the 64-bit ``words`` of each ``shard``. ``answers`` holds the precomputed
    filter levels for each slice of the ``answered`` corpus.
    """

    filter: DataFrame
    filter_bytes: int
    text_bytes: int
    scorer: "_Scorer"
    answered: Corpus | None = None
    answers: DataFrame | None = None

    @classmethod
    def train(
        cls,
        docs: DataFrame | Corpus,
        model_dir: str,
        smoothing: Smoothing = Smoothing(),
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> "NgramModel":
        """Count the n-grams in ``text`` and write the filter to a new directory, ``model_dir``.

        Null text is treated as empty, and duplicate rows are counted each time. Counts are
        pre-aggregated per slice before the shuffle, and n-grams are hash-partitioned into shards.

        For a :class:`Corpus`, only training rows are counted. N-grams from the other rows are
        included with a count of 0 and each shard is queried as soon as it is built, so scoring that
        corpus avoids reshuffling them. This is skipped if the other rows hold more text than the
        training rows.
        """
        register_pickle_by_value()
        corpus = docs if isinstance(docs, Corpus) else Corpus(docs.select("text"))
        training_bytes, total_bytes = corpus.text_bytes
        n_shards = math.ceil(training_bytes / text_bytes_per_shard)
        precompute_lookups = corpus is docs and total_bytes <= 2 * training_bytes

        def count_text_ngrams(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                yield _count_ngrams(batch, smoothing.order, n_shards)

        def count_slice_ngrams(batches: Batches) -> Batches:
            for row in iter_rows(batches):
                counts = _count_ngrams(
                    _deserialize_batch(row["rows"]), smoothing.order, n_shards
                )
                yield counts.append_column(
                    "slice", pa.repeat(row["slice"], len(counts))
                )

        counts_schema = "shard long, gaps binary, tallies binary"
        shard_schema = (
            "shard long, ngrams long, distinct_tokens long, size long, words binary"
        )
        if precompute_lookups:
            partial_counts = corpus.slices.mapInArrow(
                count_slice_ngrams, f"{counts_schema}, slice long"
            )
            shard_schema += ", answers array<struct<slice long, levels binary>>"
        else:
            partial_counts = (
                corpus.rows.filter("in_training")
                .drop("doc")
                .mapInArrow(count_text_ngrams, counts_schema)
            )
        shards = partial_counts.groupBy("shard").applyInArrow(
            _build_filter_shard, shard_schema
        )
        with released_shuffles():
            stored = write_large_rows(shards, f"{model_dir}/filter")
        totals = stored.agg(F.sum("ngrams"), F.sum("distinct_tokens"), F.sum("size"))
        n_ngrams, distinct_tokens, n_filter_words = (
            total or 0 for total in totals.first()
        )
        metadata = {
            "smoothing": vars(smoothing),
            "shards": n_shards,
            "tokens": n_ngrams // smoothing.order,
            "distinct_tokens": distinct_tokens,
            "filter_bytes": 8 * n_filter_words,
            "text_bytes": training_bytes,
        }
        storage.write_text(
            stored.sparkSession, f"{model_dir}/model.json", json.dumps(metadata)
        )
        model = cls.open(stored.sparkSession, model_dir)
        if not precompute_lookups:
            return model
        return replace(
            model, answered=corpus, answers=stored.select("shard", inline("answers"))
        )

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        metadata = json.loads(storage.read_text(spark, f"{model_dir}/model.json"))
        smoothing = Smoothing(**metadata["smoothing"])
        scorer = _Scorer(
            smoothing,
            metadata["shards"],
            metadata["tokens"],
            metadata["distinct_tokens"],
        )
        shards = spark.read.parquet(f"{model_dir}/filter").drop("answers")
        return cls(shards, metadata["filter_bytes"], metadata["text_bytes"], scorer)

    def score(
        self,
        docs: DataFrame | Corpus,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        in_training: Column | bool = False,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each row's full ``text``.

        Rows where ``in_training`` is true use leave-one-out counts; null is treated as false.
        Null text becomes empty, and an existing ``score`` column is replaced. Without training rows
        every score is 0. If the filter exceeds ``max_broadcast_bytes``, lookups are shuffled to its
        shards instead of broadcasting it, with the same result. A :class:`Corpus` uses its own
        ``in_training``.
        """
        register_pickle_by_value()
        corpus = docs if isinstance(docs, Corpus) else Corpus(docs, in_training)
        schema = f"{corpus.rows.schema.toDDL()}, score double"
        if corpus is self.answered:
            scored = self._score_slices(corpus.slices, self.answers, schema)
        elif self.filter_bytes <= max_broadcast_bytes:
            scored = self._score_with_broadcast(corpus.rows, schema)
        else:
            scored = self._score_slices(corpus.slices, self._ask_shards(corpus), schema)
        return unnest_doc_columns(scored, text=col("text"), score=col("score"))

    def _score_with_broadcast(self, df: DataFrame, schema: str) -> DataFrame:
        scorer = self.scorer
        sizes = dict(self.filter.select("shard", "size").collect())
        offsets = sizes_to_offsets(
            [sizes.get(shard, 1) for shard in range(scorer.shards)]
        )
        bitset = np.zeros(offsets[-1], np.uint64)
        for shard, data in self.filter.select("shard", "words").toLocalIterator():
            bitset[offsets[shard] : offsets[shard + 1]] = np.frombuffer(data, np.uint64)
        broadcast = df.sparkSession.sparkContext.broadcast((bitset, offsets))

        def score_texts(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches, _SCORING_BATCH_BYTES):
                yield scorer.score(
                    batch, lambda keys: bloom.lookup_levels(*broadcast.value, keys)
                )

        return df.mapInArrow(score_texts, schema)

    def _ask_shards(self, corpus: Corpus) -> DataFrame:
        """Look up the levels of each slice's distinct n-grams in the shards, in key order."""
        scorer = self.scorer

        def build_lookups(batches: Batches) -> Batches:
            for row in iter_rows(batches):
                lookups = _encode_shard_rows(
                    scorer.keys(_deserialize_batch(row["rows"])["text"])
                )
                yield lookups.append_column(
                    "slice", pa.repeat(row["slice"], len(lookups))
                )

        # Replicate each shard by the ratio of scored text size to training text size.
        n_replicas = round(corpus.text_bytes[1] / self.text_bytes) or 1
        shards = self.filter.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        lookups = corpus.slices.mapInArrow(
            build_lookups, "shard long, gaps binary, slice long"
        )
        lookups = lookups.withColumn("copy", pmod(F.hash("slice"), n_replicas))
        results = lookups.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        results = results.applyInArrow(
            _resolve_shard_lookups, "slice long, shard long, levels binary"
        )
        with released_shuffles():
            return materialize(results)

    def _score_slices(
        self, slices: DataFrame, lookup_results: DataFrame, schema: str
    ) -> DataFrame:
        scorer = self.scorer

        def score_slice(serialized: pa.Table, lookup_results: pa.Table) -> pa.Table:
            levels = _concat_buffers(
                lookup_results.sort_by("shard")["levels"], np.uint8
            )
            return pa.table(
                scorer.score(
                    _deserialize_batch(serialized["rows"][0]), lambda keys: levels
                )
            )

        cogrouped = slices.groupBy("slice").cogroup(lookup_results.groupBy("slice"))
        return cogrouped.applyInArrow(score_slice, schema)


@dataclass(frozen=True)
class _Scorer:
    smoothing: Smoothing
    shards: int
    tokens: int
    distinct_tokens: int

    def keys(self, texts: pa.Array) -> np.ndarray:
        return distinct(
            _compute_ngram_keys(texts, self.smoothing.order, self.shards)[0].ravel()
        )

    def score(
        self, batch: pa.RecordBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        """Append scores to ``batch``, using ``lookup_levels`` to query the filter for its keys."""
        keys, starts = _compute_ngram_keys(
            batch["text"], self.smoothing.order, self.shards
        )
        unique_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
        estimates = bloom.expected_counts(lookup_levels(unique_keys)[inverse]).reshape(
            keys.shape
        )
        estimates -= _build_training_mask(batch, starts, keys.shape[1])
        counts, *higher_order_counts = np.maximum(estimates, 0, out=estimates)
        probs = np.minimum((counts + 1) / (self.tokens + self.distinct_tokens + 1), 1)
        # Every text has one start and one end, so the end token's count is also the start count.
        start_counts = counts[np.append(starts[1:], len(counts)) - 1]
        for raw_counts in higher_order_counts:
            context_counts = np.roll(counts, 1)
            context_counts[starts] = start_counts
            # Cap each count at its prefix and suffix counts, which corrects most filter errors.
            counts = np.minimum(raw_counts, np.minimum(counts, context_counts))
            weight = self.smoothing.max_trust / (
                context_counts + self.smoothing.half_trust_repeats
            )
            probs = weight * counts + (1 - weight * context_counts) * probs
        return batch.append_column(
            "score", pa.array(np.add.reduceat(np.log10(probs), starts))
        )


def _compute_ngram_keys(
    texts: pa.Array, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token, per length, and the text start offsets."""
    vocabulary, codes, sizes = tokenize(texts)
    starts = sizes_to_offsets(sizes)[:-1]
    hashes = [vocabulary[codes]]
    for length in range(2, order + 1):
        context = np.roll(hashes[-1], 1)
        context[starts] = length
        hashes.append(splitmix64(3 * context + hashes[0]))
    return np.stack([bloom.make_shard_keys(h, n_shards) for h in hashes]), starts


def _build_training_mask(
    batch: pa.RecordBatch, starts: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Return a mask of the tokens that belong to training texts."""
    text_mask = batch["in_training"].to_numpy(zero_copy_only=False)
    return np.repeat(text_mask, np.diff(starts, append=n_tokens))


def _count_ngrams(batch: pa.RecordBatch, order: int, n_shards: int) -> pa.RecordBatch:
    """Count each n-gram, encoded as twice its training count, plus 1 for a training unigram."""
    keys_by_length, text_starts = _compute_ngram_keys(batch["text"], order, n_shards)
    training_mask = _build_training_mask(batch, text_starts, keys_by_length.shape[1])
    entries = np.sort(keys_by_length << 1 | training_mask, axis=None)
    starts = find_run_starts(entries >> 1)
    keys = entries[starts] >> 1
    packed_counts = 2 * np.add.reduceat(entries & 1, starts)
    packed_counts[
        np.searchsorted(keys, distinct(keys_by_length[0][training_mask]))
    ] += 1
    return _encode_shard_rows(keys, tallies=packed_counts.astype(np.uint32))


def _encode_shard_rows(keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Encode sorted keys as one row per shard, holding delta-encoded fingerprints and values."""
    starts = find_run_starts(keys >> 32)
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    columns = {"gaps": deltas.astype(np.uint32)} | values
    offsets = np.append(starts, len(keys))
    encoded = {
        name: encode_byte_planes(column, offsets) for name, column in columns.items()
    }
    return pa.record_batch({"shard": (keys[starts] >> 32).view(np.int64)} | encoded)


def _decode_fingerprints(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one shard's rows into concatenated fingerprints and per-row offsets."""
    deltas, sizes = decode_byte_planes(rows["gaps"])
    prefix_sums = sizes_to_offsets(deltas).view(np.uint64)
    offsets = sizes_to_offsets(sizes)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes), offsets


def _build_filter_shard(partial: pa.Table) -> pa.Table:
    """Build one filter shard, adding lookup results as ``answers`` if the rows have slice ids."""
    fingerprints, offsets = _decode_fingerprints(partial)
    packed_counts, _ = decode_byte_planes(partial["tallies"])
    entries = np.sort(fingerprints << 32 | packed_counts >> 1)
    starts = find_run_starts(entries >> 32)
    keys = entries[starts] >> 32
    counts = np.add.reduceat(entries & 0xFFFFFFFF, starts)
    bitset = bloom.build_shard(keys, bloom.quantise(counts))
    tokens = distinct(fingerprints[packed_counts & 1 == 1])
    stats = {
        "ngrams": [int(counts.sum())],
        "distinct_tokens": [len(tokens)],
        "size": [len(bitset)],
    }
    shard = pa.table(
        {"shard": partial["shard"][:1], **stats, "words": [bitset.tobytes()]}
    )
    if "slice" not in partial.column_names:
        return shard
    levels = binary_array(
        _lookup_levels(bitset, keys)[np.searchsorted(keys, fingerprints)], offsets
    )
    fields = [partial["slice"].combine_chunks(), levels]
    lookup_results = pa.StructArray.from_arrays(fields, ["slice", "levels"])
    return shard.append_column(
        "answers", list_array(lookup_results, [len(lookup_results)])
    )


def _resolve_shard_lookups(asked: pa.Table, shard: pa.Table) -> pa.Table:
    bitset = (
        _concat_buffers(shard["words"], np.uint64)
        if len(shard)
        else np.zeros(1, np.uint64)
    )
    fingerprints, offsets = _decode_fingerprints(asked)
    levels = binary_array(_lookup_levels(bitset, fingerprints), offsets)
    return asked.select(["slice", "shard"]).append_column("levels", levels)


def _lookup_levels(bitset: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return bloom.lookup_levels(bitset, np.array([0, len(bitset)]), fingerprints)


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize to Arrow IPC with Zstandard, since the shuffle codec barely compresses text."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(serialized.as_py()).read_next_batch()
