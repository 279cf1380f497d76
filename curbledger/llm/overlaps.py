"""Count exact Jaccard matches among candidate sets without materializing the pairs.

Each neighborhood (a group of candidate sets) is split into blocks of bounded size, and a task
compares two blocks with one matrix product. Large clusters of near-duplicates skip most of these
comparisons: Jaccard distance satisfies the triangle inequality, so all sets within half the maximum
distance of the cluster's consensus set match each other. These sets form the cluster's core.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from curbledger.llm.arrays import (
    chunk_by_size,
    flatten_lists,
    parent_indices,
    concat_ranges,
    find_run_starts,
)
from curbledger.operators.components import find_component_roots
from curbledger.operators.joins import join_by_key
from curbledger.storage import materialize, materialize_with_count

BLOCK_SETS = 512

# A set takes one slot in its block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2048
_CONSENSUS_SAMPLE_SIZE = 31
_MAX_MATRIX_CELLS = 1 << 22


def link_similar_sets(
    members: DataFrame, percent: int, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return rows of ``set_id``, a ``root`` it is connected to, and a partial ``links`` count.

    ``members`` must be materialized and hold the ``set_id``, ``copies``, ``size``, ``shingles`` and
    sorted ``neighborhoods`` of each set. A link counts once for each copy of the other set.
    """
    members = _with_cores(members, percent, block_sets)

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare(block_pair.combine_chunks().to_batches()[0], percent)

    block_pairs = _assign_block_pairs(members, block_sets).groupBy(
        "neighborhood", "low", "high"
    )
    core_sets = members.filter(col("core").isNotNull()).select(
        "set_id", "copies", "core"
    )
    cores = core_sets.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("all")
    )
    core_links = join_by_key(core_sets, cores, ["core"]).selectExpr(
        "set_id", "root", "all - copies"
    )
    return block_pairs.applyInArrow(
        compare_block_pair, "set_id long, root long, links long"
    ).union(core_links)


def _with_cores(members: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Add ``core``: a set's first neighborhood, if oversized and the set is near its consensus."""
    with_primary = members.withColumn("home", col("neighborhoods")[0])
    oversized = (
        with_primary.groupBy("home")
        .count()
        .filter(col("count") > block_sets)
        .select("home")
    )
    oversized, num_oversized = materialize_with_count(oversized)
    if not num_oversized:
        return members.withColumn("core", lit(None).cast("long"))
    sample_size = min(_CONSENSUS_SAMPLE_SIZE, block_sets)
    sample_rank = row_number().over(
        Window.partitionBy("home").orderBy(xxhash64("set_id"))
    )
    consensus = (
        join_by_key(with_primary, oversized, ["home"], "semi")
        .withColumn("turn", sample_rank)
        .filter(col("turn") <= sample_size)
        .select("home", explode("shingles").alias("shingle"))
        .groupBy("home", "shingle")
        .count()
        .filter(2 * col("count") > sample_size)
        .groupBy("home")
        .agg(collect_list("shingle").alias("consensus"))
    )
    overlap = size(array_intersect("shingles", "consensus")).cast("long")
    is_core = (300 + percent) * overlap >= (100 + percent) * (
        with_primary.size + size("consensus")
    )
    core = when(col("consensus").isNotNull() & is_core, col("home")).alias("core")
    with_consensus = join_by_key(with_primary, consensus, ["home"], "left")
    return materialize(with_consensus.select(*members.columns, core))


def _assign_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each member once per block pair (``low``, ``high``) that it belongs to.

    The largest core of a neighborhood gets dedicated blocks, which are not paired with each other.
    """
    memberships = members.withColumn("neighborhood", explode("neighborhoods"))
    load = F.sum(ceil(col("size") / _SHINGLES_PER_SLOT)).alias("load")
    largest_core = F.max(when(col("core").isNotNull(), struct("load", "core")))
    core_load = zeroifnull(largest_core["load"])
    block_counts = (
        memberships.groupBy("neighborhood", "core").agg(load).groupBy("neighborhood")
    )
    block_counts = block_counts.agg(
        largest_core["core"].alias("largest_core"),
        ceil(core_load / block_sets).alias("core_blocks"),
        ceil((F.sum("load") - core_load) / block_sets).alias("open_blocks"),
    )
    open_blocks = col("open_blocks")
    core_blocks = col("core_blocks")
    in_largest_core = col("core") == col("largest_core")
    id_hash = xxhash64("set_id")
    block = when(in_largest_core, open_blocks + pmod(id_hash, core_blocks))
    num_pairs = when(in_largest_core, open_blocks).otherwise(open_blocks + core_blocks)
    return (
        join_by_key(memberships, block_counts.filter(open_blocks > 0), ["neighborhood"])
        .withColumn("block", block.otherwise(pmod(id_hash, open_blocks)))
        .withColumn("partner", explode(sequence(lit(0), num_pairs - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("neighborhood", "low", "high", "block", *members.columns)
    )


def _compare(batch: pa.RecordBatch, percent: int) -> pa.Table:
    """Return the link count and component root of each linked set in one block pair.

    A pair of sets counts only in its first shared neighborhood, and never within the same core.
    """
    shingles, sizes = flatten_lists(batch["shingles"])
    overlap = _count_shared_features(shingles, parent_indices(sizes), len(batch))
    is_link = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(is_link, False)
    if batch["low"][0] != batch["high"][0]:
        blocks = batch["block"].to_numpy()
        is_link &= blocks[:, None] != blocks
    neighborhoods, counts = flatten_lists(batch["neighborhoods"])
    is_earlier = neighborhoods < batch["neighborhood"][0].as_py()
    is_link &= (
        _count_shared_features(
            neighborhoods[is_earlier], parent_indices(counts)[is_earlier], len(batch)
        )
        == 0
    )
    core_rows = np.flatnonzero(batch["core"].is_valid())
    is_link &= (
        _count_shared_features(
            batch["core"].drop_null().to_numpy(), core_rows, len(batch)
        )
        == 0
    )

    links = is_link @ batch["copies"].to_numpy()
    roots = batch["set_id"].take(
        find_component_roots(*np.nonzero(np.triu(is_link)), len(batch))
    )
    return pa.table({"set_id": batch["set_id"], "root": roots, "links": links}).filter(
        links > 0
    )


def _count_shared_features(
    features: np.ndarray, set_indices: np.ndarray, count: int
) -> np.ndarray:
    """Compute pairwise intersection sizes from parallel arrays of features and set indices.

    Only the off-diagonal entries are meaningful.
    """
    order = np.argsort(features)
    starts = find_run_starts(features[order])
    frequencies = np.diff(starts, append=len(order))
    starts = starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    overlap = np.zeros((count, count), np.int64)
    for chunk in chunk_by_size(np.full(len(starts), count), _MAX_MATRIX_CELLS):
        incidence = np.zeros((chunk.stop - chunk.start, count), np.float32)
        incidence[
            parent_indices(frequencies[chunk]),
            set_indices[order[concat_ranges(starts[chunk], frequencies[chunk])]],
        ] = 1
        overlap += (incidence.T @ incidence).astype(np.int64)
    return overlap
