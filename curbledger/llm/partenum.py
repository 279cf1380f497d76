"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Sets are banded by size, in powers of two. For each band, the 64-bit feature space is partitioned
into groups and each group into ``parts``. A signature hashes a set's features in one subset of a
group's parts, and all subsets that omit ``spared`` parts are enumerated. It takes one differing
feature to change any signature of a group, and ``spared`` + 1 to change them all.

A band has more groups than two similar sets can fully differ in, which allows prefix filtering.
Each set emits signatures in a global order, until changing them all would take more differences
than the threshold allows. The first signature that two similar sets share is then emitted by both.
Empty and frequent subsets sort last, which keeps boilerplate from generating candidate pairs.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from curbledger.llm.arrays import look_up, splitmix64

_GROUP_COUNT_FACTOR = 1.25


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``."""

    percent: int
    parts: int = 3
    spared: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.spared < self.parts):
            raise ValueError(f"no signatures can be made with {self}")

    def all_signatures(self, features: np.ndarray) -> np.ndarray:
        """Return every signature of a set, given its sorted features."""
        per_band = [
            self._enumerate(features, band)[0].ravel()
            for band in self._bands(len(features))
        ]
        return np.concatenate([np.empty(0, np.int64), *per_band])

    def signatures(
        self, features: np.ndarray, frequent: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the prefix-filtered signatures of a set.

        ``frequent`` holds the sorted frequent signatures, and ``counts`` their frequencies.
        """
        prefixes = [np.empty(0, np.int64)]
        for band in self._bands(len(features)):
            matrix, sizes = self._enumerate(features, band)
            signatures, sizes = matrix.ravel(), sizes.ravel()
            order = np.lexsort(
                (-sizes, look_up(frequent, counts, signatures), sizes == 0)
            )
            ranks = order.argsort().reshape(matrix.shape)
            edit_costs = np.zeros(len(order), np.int64)
            edit_costs[ranks.min(axis=1)] = 1
            edit_costs[ranks.max(axis=1)] += self.spared
            cutoff = edit_costs.cumsum().searchsorted(
                self._max_differences(len(features)) + 1
            )
            prefixes.append(signatures[order[: cutoff + 1]])
        return np.concatenate(prefixes)

    def _max_differences(self, size: int) -> int:
        return size * (100 - self.percent) // self.percent

    def _bands(self, size: int) -> range:
        """Return the size bands of a set and of any larger set that it could match.

        Two sets are compared in the band of the larger one.
        """
        if not size:
            return range(0)
        return range(
            (size - 1).bit_length(), (size * 100 // self.percent - 1).bit_length() + 1
        )

    def _enumerate(
        self, features: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and feature count of each subset, with one row per group."""
        num_groups = (
            int(
                _GROUP_COUNT_FACTOR
                * (self._max_differences(1 << band) + 1)
                / (self.spared + 1)
            )
            + 1
        )
        part_ids = ((features >> 32) * (num_groups * self.parts) >> 32).view(np.int64)
        part_sums = np.zeros(num_groups * self.parts, np.uint64)
        np.add.at(part_sums, part_ids, features)
        sizes = (
            np.bincount(part_ids, minlength=len(part_sums)).reshape(num_groups, -1)
            @ self._subsets
        )
        subset_ids = np.arange(band << 48, (band << 48) + sizes.size, dtype=np.uint64)
        subset_sums = part_sums.reshape(num_groups, -1) @ self._subsets
        return (
            splitmix64(subset_sums + subset_ids.reshape(sizes.shape)).view(np.int64),
            sizes,
        )

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Boolean membership matrix with one row per part and one column per subset."""
        omissions = list(combinations(range(self.parts), self.spared))
        return np.array(
            [
                [part not in omitted for omitted in omissions]
                for part in range(self.parts)
            ]
        )
