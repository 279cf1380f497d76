"""Weighted k-means on a fixed-size summary. Spark then evaluates and refines on the full data."""

from functools import partial

import numpy as np

_RESTARTS = 4
_SWAPS = 48
_MIN_GAIN = 1e-4


def fit_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Return the lowest-cost centers from several restarts, refined by single-swap local search.

    If given, ``start`` holds the initial centers of one extra run. Fewer than ``k`` centers are
    returned only if there are fewer than ``k`` distinct points.
    """
    rng = np.random.default_rng(seed)
    initial_indices = rng.choice(len(points), _RESTARTS, p=weights / weights.sum())
    initial_centers = [points[[index]] for index in initial_indices] + (
        [] if start is None else [start]
    )
    candidates = (
        _run_lloyd(points, weights, centers, k, rng) for centers in initial_centers
    )
    cost_fn = partial(cost, points, weights)
    best_centers = min(candidates, key=cost_fn)
    for swap in range(_SWAPS if len(best_centers) > 1 else 0):
        other_centers = np.delete(best_centers, swap % len(best_centers), axis=0)
        best_centers = min(
            best_centers,
            _run_lloyd(points, weights, other_centers, k, rng),
            key=cost_fn,
        )
    return best_centers


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per center and one column per point."""
    offsets = (points - center for center in centers)
    return np.array([np.einsum("ij,ij->i", offset, offset) for offset in offsets])


def cost(points: np.ndarray, weights: np.ndarray, centers: np.ndarray) -> float:
    return float(weights @ squared_distances(points, centers).min(axis=0))


def _run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, sampling any missing centers as in k-means++."""
    previous_cost = np.inf
    while True:
        distances = squared_distances(points, centers)
        costs = weights * distances.min(axis=0)
        if len(centers) < k and costs.sum() > 0:
            sampled_index = rng.choice(len(points), p=costs / costs.sum())
            centers = np.vstack([centers, points[sampled_index]])
        elif 0 < costs.sum() < previous_cost * (1 - _MIN_GAIN):
            labels = distances.argmin(axis=0)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centers = (
                member_weights / member_weights.sum(axis=1, keepdims=True)
            ) @ points
            previous_cost = costs.sum()
        else:
            return centers
