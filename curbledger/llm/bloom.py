"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a level, 1 + floor(log2(count)), and its key is inserted once for every
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of overestimating by d levels decays exponentially in d.

The filter is sharded, with each shard sized for its own keys. The upper 32 bits of a 64-bit key
are the shard ID, and the lower 32 bits are the fingerprint within that shard.
"""

import numpy as np

from curbledger.llm.arrays import splitmix64

MAX_LEVEL = 62

# All bits of an entry share one 64-bit word, so a probe needs a single memory read.
# The false positive rate is about 1%.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 4


def make_shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes >> 32) * num_shards & 0xFFFFFFFF00000000) | (hashes & 0xFFFFFFFF)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-frequency level of each count. Only a count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper bounds."""
    lower_bounds = 2.0 ** np.arange(-1, MAX_LEVEL)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def build_shard(fingerprints: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a shard's bit array, as 64-bit words, from fingerprints and their levels."""
    words = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        fingerprints = fingerprints[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_entries(fingerprints, level, len(words)))
    return words


def lookup_levels(
    words: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in ``words``, the concatenated shards at ``shard_offsets``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    shard_sizes = np.diff(shard_offsets).astype(np.uint64)
    for level in range(1, MAX_LEVEL + 1):
        shard_ids = (keys >> 32).view(np.int64)
        word_indices, masks = _locate_entries(
            keys & 0xFFFFFFFF, level, shard_sizes[shard_ids]
        )
        hits = np.flatnonzero(
            words[shard_offsets[shard_ids] + word_indices] & masks == masks
        )
        if not len(hits):
            break
        keys = keys[hits]
        active_indices = active_indices[hits]
        levels[active_indices] = level
    return levels


def _locate_entries(
    fingerprints: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's word index within its shard and its bitmask within that word."""
    hashes = splitmix64(fingerprints.astype(np.uint64) | level << 32)
    masks = np.zeros_like(hashes)
    for hash_index in range(_NUM_HASHES):
        masks |= 1 << (hashes >> 6 * hash_index & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks
