"""Unigram language model with exact counts and add-one smoothing, a baseline for richer models.

Tokens are words split on ASCII whitespace, with A to Z lowercased, plus one end token per text.
Each token is identified by a 64-bit hash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from curbledger.llm.arrays import Batches, list_array, look_up, parent_indices
from curbledger.llm.corpus import (
    null_to_empty,
    released_shuffles,
    unnest_doc_columns,
    nest_doc_columns,
)
from curbledger.llm.words import Words, slice_text_batches
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import materialize, materialize_with_metrics

FREQUENT_TOKENS = 2_000_000

_END_TOKEN = np.uint64(0x9E3779B97F4A7C15)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text."""
    words = Words.split(texts)
    codes = np.insert(words.codes, np.cumsum(words.sizes), len(words.vocabulary))
    return np.append(words.vocabulary_hashes(), _END_TOKEN), codes, words.sizes + 1


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``token``, with the total token count and the vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in each ``text``. A null text counts as empty: just the end token."""
        register_pickle_by_value()

        def count_tokens(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                tokens, codes, _ = tokenize(batch["text"])
                yield pa.record_batch(
                    {"token": tokens.view(np.int64), "count": np.bincount(codes)}
                )

        partial_counts = docs.select(null_to_empty("text")).mapInArrow(
            count_tokens, "token long, count long"
        )
        counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        with released_shuffles():
            return cls(
                *materialize_with_metrics(
                    counts, zeroifnull(F.sum("count")), count("*")
                )
            )

    def score(
        self, docs: DataFrame, broadcast_limit: int = FREQUENT_TOKENS
    ) -> DataFrame:
        """Replace each row's ``text`` with ``n_tokens``, ``n_known`` and ``base_score``.

        The score sums log10((count + 1) / (tokens + distinct tokens + 1)) over a text's tokens.
        Existing columns with those names are overwritten. The most frequent tokens, fewer than
        ``broadcast_limit``, are broadcast, which keeps the join on the remaining tokens small.
        """
        scored = self._with_frequent_tokens(nest_doc_columns(docs), broadcast_limit)
        scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
        rare = scored.select("row", explode("rare").alias("token")).join(
            self.counts, "token"
        )
        rare = rare.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_sum"),
        )
        log_count_sum = col("log_sum") + zeroifnull("rare_sum")
        log_denominator = math.log10(self.tokens + self.distinct_tokens + 1)
        return unnest_doc_columns(
            scored.join(rare, "row", "left"),
            n_tokens=col("size"),
            n_known=col("known") + zeroifnull("rare_known"),
            base_score=log_count_sum - col("size") * log_denominator,
        ).drop("text")

    def _with_frequent_tokens(self, df: DataFrame, limit: int) -> DataFrame:
        """Score tokens with relative frequency above 1 / ``limit``; fewer than ``limit`` exist."""
        register_pickle_by_value()
        frequent = self.counts.filter(col("count") > self.tokens // limit).toArrow()
        arrays = [column.to_numpy() for column in frequent.sort_by("token").columns]
        broadcast_counts = df.sparkSession.sparkContext.broadcast(arrays)

        def score_frequent(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                tokens, codes, sizes = tokenize(batch["text"])
                tokens = tokens.view(np.int64)
                row_indices = parent_indices(sizes)
                counts = look_up(*broadcast_counts.value, tokens)
                rare_indices = np.flatnonzero((counts == 0)[codes])
                rare_sizes = np.bincount(
                    row_indices[rare_indices], minlength=len(sizes)
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"],
                        "size": sizes,
                        "known": sizes - rare_sizes,
                        "log_sum": np.bincount(
                            row_indices, np.log10(counts + 1)[codes]
                        ),
                        "rare": list_array(tokens[codes[rare_indices]], rare_sizes),
                    }
                )

        doc_ddl = df.select("doc").schema.toDDL()
        schema = f"{doc_ddl}, size long, known long, log_sum double, rare array<long>"
        return df.mapInArrow(score_frequent, schema)
