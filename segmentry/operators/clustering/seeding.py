"""K-means initialization on a coreset, a small weighted sample of the points.

K-means is sensitive to its initial centres. Running many restarts on a coreset costs the same for
any table size, and the best result needs only a few passes over the full table to converge.
"""

from typing import NamedTuple

import numpy as np

_ITERATIONS_PER_INIT = 40


class Coreset(NamedTuple):
    """A small sample of points, each weighted by the number of rows it represents."""

    points: np.ndarray
    weights: np.ndarray


class Initialization(NamedTuple):
    """Initial centres and their inertia as estimated from the coreset."""

    centres: np.ndarray
    inertia: float


def best_start(coreset: Coreset, k: int, n_starts: int, seed: int) -> Initialization:
    """Return the lowest-inertia result of ``n_starts`` k-means runs on the coreset.

    Each run is seeded with k-means++ (Arthur and Vassilvitskii, 2007).
    """
    points, weights = coreset
    if len(points) <= k:
        return Initialization(points[np.arange(k) % len(points)], 0.0)
    origin = np.median(points, axis=0)
    centred = Coreset(points - origin, weights)
    rng = np.random.default_rng([seed % 2**64, k])
    inits = (
        _run_lloyd(centred, _kmeans_plus_plus(centred, k, rng)) for _ in range(n_starts)
    )
    best = min(inits, key=lambda init: init.inertia)
    return Initialization(best.centres + origin, best.inertia)


def _kmeans_plus_plus(coreset: Coreset, k: int, rng: np.random.Generator) -> np.ndarray:
    """Sample each centre in proportion to weighted squared distance to the nearest earlier one."""
    points, weights = coreset
    centres, sampling_weights = [], weights
    min_distances = np.full(len(points), np.inf)
    for _ in range(k):
        cumulative = np.cumsum(sampling_weights)
        centres.append(
            points[np.searchsorted(cumulative, rng.random() * cumulative[-1])]
        )
        offsets = points - centres[-1]
        min_distances = np.minimum(
            min_distances, np.einsum("ij,ij->i", offsets, offsets)
        )
        sampling_weights = weights * min_distances
    return np.array(centres)


def _run_lloyd(coreset: Coreset, centres: np.ndarray) -> Initialization:
    """Run Lloyd's algorithm until the labels stop changing or the iteration limit is reached."""
    points, weights = coreset
    k, labels = len(centres), None
    weighted_features = points.T * weights
    for _ in range(_ITERATIONS_PER_INIT):
        new_labels = np.argmax(
            points @ centres.T - np.sum(centres**2, axis=1) / 2, axis=1
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        sizes = np.bincount(labels, weights, k)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, feature, k) for feature in weighted_features]
        )
        centres = np.divide(sums, sizes, out=centres, where=sizes > 0)
    return Initialization(
        centres, float(weights @ np.sum((points - centres[labels]) ** 2, axis=1))
    )
