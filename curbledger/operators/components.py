"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    lit,
    row_number,
    xxhash64,
)

from curbledger.operators.joins import join_by_key
from curbledger.schemas import build_schema
from curbledger.shipping import register_pickle_by_value
from curbledger.storage import materialize_with_count, materialize_with_metrics

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in the ``src``-``dst`` edges to a ``component``, identified by a member.

    Each iteration runs union-find within chunks of edges. A node labeled differently across chunks
    links those labels, and the links form the much smaller graph for the next iteration. Labels
    are chosen by a hash that is reseeded each iteration, so even long chains converge quickly.
    """
    register_pickle_by_value()
    levels = []
    is_link = col("label") != col("component")
    for seed in count():
        labels_df = _label_chunks(edges, seed, edges_per_chunk)
        labels_df, num_links = materialize_with_metrics(labels_df, count_if(is_link))
        levels.append(labels_df.filter("is_chosen").select("node", "component"))
        if not num_links:
            break
        edges = (
            labels_df.filter(is_link)
            .select("label", "component")
            .toDF("src", "dst")
            .distinct()
        )

    components_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = join_by_key(
            level_df, components_df.toDF("component", "merged"), ["component"], "left"
        )
        components_df = joined_df.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components_df


def _label_chunks(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_chunk_nodes, _iter_chunks(batches, edges_per_chunk))

    node_type = edges.schema["src"].dataType
    edges, num_edges = materialize_with_count(edges)
    # Sorting keeps adjacent edges together and makes chunk boundaries deterministic on task retry.
    labels_df = (
        (
            edges.repartitionByRange("dst", "src")
            if num_edges > edges_per_chunk
            else edges.repartition(1)
        )
        .sortWithinPartitions("dst", "src")
        .select(
            "src",
            "dst",
            *(xxhash64(lit(seed), endpoint) for endpoint in ("src", "dst")),
        )
        .mapInArrow(label_partition, build_schema(node=node_type, label=node_type))
    )
    # A node has at most one label per chunk, so this window is small even for high-degree nodes.
    priority_window = Window.partitionBy("node").orderBy(
        xxhash64(lit(seed), "label"), "label"
    )
    return labels_df.withColumns(
        {
            "component": first("label").over(priority_window),
            "is_chosen": row_number().over(priority_window) == 1,
        }
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_chunk_nodes(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-priority node of its component within this chunk."""
    src, dst, src_priority, dst_priority = edges.columns
    endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate([src_priority, dst_priority])
    order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(order)
    roots = find_component_roots(*np.split(np.argsort(order)[codes], 2), len(nodes))
    return pa.record_batch([nodes, nodes.take(roots)], names=["node", "label"])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
