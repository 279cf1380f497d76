"""Approximate nearest neighbors by cosine in an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to 32 random-hyperplane bits and is stored as a sorted array of those
hashes. A query descends to its longest prefix match, then ascends all trees synchronously, one bit
at a time, scoring the new candidates. It stops once a vector as similar as its k-th best result
would have been found with the target probability (Aumüller et al., 2019). The recall guarantee
thus holds at any index size, and the search ends as early as the data allows.

Vectors are hash-partitioned by id into shards of bounded size, so duplicates spread across shards.
With many shards, most hold no near neighbor of a query and would scan many candidates if searched
independently. A first pass therefore scores only each shard's longest matches. The k-th best score
across all shards is the initial threshold for every shard in the second pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from curbledger.llm.arrays import Batches, distinct, iter_rows, concat_ranges
from curbledger.llm.corpus import write_large_rows
from curbledger.llm.query_blocks import search_in_blocks
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import materialize_with_count, temporary_tables

HASH_BITS = 32
SHARD_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 32 << 20

_SHARD_SCHEMA = "dimension long, ids binary, vectors binary, hashes binary, rows binary"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_NO_SCORE_THRESHOLD = -2.0


@dataclass(frozen=True)
class PrefixForest:
    """Persisted index shards, each holding its vectors and its partition of every tree."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str,
        trees: int = 64,
        shard_bytes: int = SHARD_BYTES,
    ) -> "PrefixForest":
        """Index every ``vec_id`` and ``embedding`` and write the shards to the new ``folder``.

        Rows with a null id are dropped, as are vectors that are null, empty, zero, or have a null
        or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
        vector. Other columns are ignored.
        """
        register_pickle_by_value()

        def build_shard(rows: pa.Table) -> pa.Table:
            unit_vectors = _normalize_embeddings(rows["embedding"].combine_chunks())
            hashes = _compute_lsh_hashes(unit_vectors, trees)
            order = hashes.argsort(axis=1).astype(np.int32)
            arrays = {"ids": rows["vec_id"].to_numpy(), "vectors": unit_vectors}
            arrays |= {
                "hashes": np.take_along_axis(hashes, order, axis=1),
                "rows": order,
            }
            serialized = {name: [array.tobytes()] for name, array in arrays.items()}
            return pa.table({"dimension": [unit_vectors.shape[1]]} | serialized)

        with temporary_tables(vectors.sparkSession):
            valid_vectors, count = materialize_with_count(_clean_vectors(vectors))
            valid_vectors = valid_vectors.withColumn("dimension", size("embedding"))
            num_shards = ceil(
                (valid_vectors.dimension + trees) * (8 * count / shard_bytes)
            )
            partitioned = valid_vectors.withColumn(
                "shard", pmod(xxhash64("vec_id"), num_shards)
            )
            shards = partitioned.groupBy("dimension", "shard").applyInArrow(
                build_shard, _SHARD_SCHEMA
            )
            return cls(write_large_rows(shards, folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PrefixForest":
        return cls(spark.read.parquet(folder))

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbors as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries are cleaned like the indexed rows. Each true neighbor is found with a probability of
        at least ``recall``; 1 makes the search exact. The score is the exact cosine similarity, and
        ties go to the smaller id. Results exclude the query's own id and vectors of a different
        dimension. If fewer than ``k`` vectors remain, all are returned.
        """
        register_pickle_by_value()

        def search_block(block: Broadcast) -> DataFrame:
            longest_matches = self._search_shards(block, k, recall=0)
            thresholds = longest_matches.filter(col("rank") == k).select(
                "query_id", "score"
            )
            return self._search_shards(block, k, recall, thresholds.toArrow())

        query_bytes = 8 * size("embedding")
        return search_in_blocks(
            _clean_vectors(queries), query_bytes, block_bytes, search_block
        )

    def measure_recall(self, queries: DataFrame, k: int, recall: float = 0.95) -> float:
        """Return the fraction of the exact nearest neighbors that ``search`` finds."""
        approximate = self.search(queries, k, recall).withColumn("found", lit(1))
        exact = self.search(queries, k, recall=1).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return exact.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _search_shards(
        self,
        block: Broadcast,
        k: int,
        recall: float,
        thresholds: pa.Table | None = None,
    ) -> DataFrame:
        """Run one pass over the index. ``thresholds`` has at most one row per query in ``block``."""

        def search_partition(batches: Batches) -> Batches:
            queries = _with_score_thresholds(block.value, thresholds)
            for row in iter_rows(batches):
                yield from _Shard(row).search(queries, k, recall)

        candidates = self.shards.mapInArrow(search_partition, _SEARCH_RESULT_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


class _Shard:
    """One shard's trees in a single sorted array, keyed by tree index followed by hash."""

    def __init__(self, row: pa.StructScalar) -> None:
        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(row[name].as_py(), dtype)

        self._ids = read_array("ids", np.int64)
        self._rows = read_array("rows", np.int32)
        self._vectors = read_array("vectors", np.float64).reshape(len(self._ids), -1)
        self._trees = len(self._rows) // len(self._ids)
        self._keys = self._with_tree(
            read_array("hashes", np.uint32).reshape(self._trees, -1)
        ).ravel()

    def search(self, queries: pa.Table, k: int, recall: float) -> Batches:
        for batch in queries.to_batches(max_chunksize=1024):
            dimensions = batch["embedding"].value_lengths().to_numpy()
            batch = batch.filter(dimensions == self._vectors.shape[1])
            if not len(batch):
                continue
            ids, unit_vectors = batch["vec_id"].to_numpy(), _normalize_embeddings(
                batch["embedding"]
            )
            keys = self._with_tree(_compute_lsh_hashes(unit_vectors, self._trees)).T
            thresholds = batch["bar"].to_numpy()
            results = [
                self._nearest(*query, k, recall)
                for query in zip(ids, unit_vectors, keys, thresholds)
            ]
            rows, scores = zip(*results)
            yield pa.record_batch(
                {
                    "query_id": np.repeat(ids, list(map(len, rows))),
                    "vec_id": self._ids[np.concatenate(rows)],
                    "score": np.concatenate(scores),
                }
            )

    def _nearest(
        self,
        query_id: int,
        unit_vector: np.ndarray,
        keys: np.ndarray,
        threshold: float,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of up to ``k`` rows that score at least ``threshold``.

        The ``k`` longest matches are always scored, so rows that set the threshold are found again.
        """
        low = high = self._keys.searchsorted(keys)
        adjacent_keys = self._keys.take([low - 1, low], mode="clip")
        unmatched_bits = int((adjacent_keys ^ keys).min()).bit_length()
        unvisited = self._ids != query_id
        top_rows = np.empty(0, np.int32)
        scores = np.empty(0)
        num_scored = 0
        for shift in range(unmatched_bits, HASH_BITS + 1):
            prefixes = keys >> shift
            bounds = self._keys.searchsorted([prefixes << shift, prefixes + 1 << shift])
            starts = np.concatenate([bounds[0], high])
            ends = np.concatenate([low, bounds[1]])
            candidates, (low, high) = (
                self._rows[concat_ranges(starts, ends - starts)],
                bounds,
            )
            candidates = distinct(candidates[unvisited[candidates]])
            unvisited[candidates] = False
            # Unlike a matrix product, einsum scores equal vectors equally regardless of position.
            cosines = np.einsum("ij,j->i", self._vectors[candidates], unit_vector)
            meets_threshold = cosines >= threshold
            num_scored = num_scored + len(candidates)
            top_rows = np.append(top_rows, candidates[meets_threshold])
            scores = np.append(scores, cosines[meets_threshold])
            order = np.lexsort((self._ids[top_rows], -scores))[:k]
            top_rows, scores = top_rows[order], scores[order]
            threshold = scores[-1] if len(top_rows) == k else threshold
            if (
                num_scored >= k
                and self._miss_chance(threshold, HASH_BITS - shift) < 1 - recall
            ):
                break
        return top_rows, scores

    def _miss_chance(self, cosine: float, depth: int) -> float:
        """Return the probability that a vector at this cosine similarity is missed.

        A vector is missed if it shares the query's first ``depth`` bits in none of the trees.
        """
        collision_prob = 1 - math.acos(min(1, max(-1, cosine))) / math.pi
        return (1 - collision_prob**depth) ** self._trees

    def _with_tree(self, hashes: np.ndarray) -> np.ndarray:
        return np.arange(self._trees)[:, None] << HASH_BITS | hashes


def _with_score_thresholds(queries: pa.Table, thresholds: pa.Table | None) -> pa.Table:
    """Add ``bar``: the query's ``score`` in ``thresholds``, or a default below any cosine."""
    if thresholds is None:
        return queries.append_column(
            "bar", pa.repeat(_NO_SCORE_THRESHOLD, len(queries))
        )
    indices = pc.index_in(queries["vec_id"], thresholds["query_id"].combine_chunks())
    return queries.append_column(
        "bar", thresholds["score"].take(indices).fill_null(_NO_SCORE_THRESHOLD)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.dropna().filter(is_finite & exists("embedding", lambda value: value != 0))
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize the embeddings.

    Scaling by a power of two first is exact, and avoids overflow and underflow in the norm.
    """
    vectors = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_lsh_hashes(unit_vectors: np.ndarray, trees: int) -> np.ndarray:
    """Compute random-hyperplane hashes, with one row per tree.

    Uses ``RandomState`` because its output is stable across NumPy versions.
    """
    planes = np.random.RandomState(0).standard_normal(
        (trees, unit_vectors.shape[1], HASH_BITS)
    )
    bits = [
        np.packbits(unit_vectors @ tree > 0, axis=1).view(">u4").ravel()
        for tree in planes
    ]
    return np.array(bits, np.uint32)
