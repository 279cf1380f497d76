"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all the ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items, each smaller than ``limit`` without its last item."""
    cuts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(*bounds) for bounds in pairwise([*cuts, len(sizes)]))


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``, or 0."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``values`` between each two ``bounds``, without a copy."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def encode_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The unsigned 32-bit ``values`` between each two ``bounds``, with all lowest bytes first.

    The high bytes of small values then form runs of zeros, which any codec shrinks to nothing.
    """
    data = np.empty(4 * len(values), np.uint8)
    for shift, places in _iter_byte_planes(np.diff(bounds)):
        data[places] = values >> shift
    return binary_array(data, 4 * bounds)


def decode_byte_planes(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values of all items of :func:`byte_planes`, and the number of values in each item."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    sizes = pc.binary_length(packed).to_numpy() // 4
    values = np.zeros(len(data) // 4, np.uint32)
    for shift, places in _iter_byte_planes(sizes):
        values |= data[places].astype(np.uint32) << shift
    return values, sizes


def _iter_byte_planes(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the four bytes of a value: its shift, and where it lies for each value."""
    places = concat_ranges(4 * sizes_to_offsets(sizes)[:-1], sizes)
    steps = np.repeat(sizes, sizes)
    for shift in range(0, 32, 8):
        yield shift, places
        places += steps


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """For rows that each hold a whole block."""
    return (row for batch in batches for row in batch.to_struct_array())


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the size of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
