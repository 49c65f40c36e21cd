"""K-means fitting with Lloyd's algorithm, using one aggregation over all rows per iteration.

MLlib's estimator fits one model at a time, does not accept initial centres and gives results that
depend on partitioning. This implementation fits a whole elbow curve, or one model per group, in
shared passes, can warm-start from a saved model, and is deterministic given the rows and the seed.

Rows with a missing feature are excluded from fitting and get a null label.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame

from segmentry.functions.scalars import level_index
from segmentry.operators.clustering.assignment import Candidate
from segmentry.operators.clustering.model import Segmentation
from segmentry.operators.clustering.points import Points, GroupStats, ClusterStats
from segmentry.operators.clustering.seeding import best_start

MAX_ITERATIONS = 300

# A coreset is unrepresentative if the full-table inertia exceeds its estimate by this factor.
_INERTIA_TOLERANCE_RATIO = 1.1
_MAX_CORESETS = 4


@dataclass(frozen=True)
class KMeansSettings:
    """Initialization and convergence settings for k-means.

    A fit picks the best of ``n_starts`` initializations on about ``coreset_size`` points, then
    always updates those centres once on the full data. It has converged when every centre is within
    ``tolerance`` standard deviations of its cluster mean in each feature, and another update would
    reduce the inertia by a fraction of at most ``min_gain``.

    By default, duplicate points are first aggregated into weights. If duplicates are rare, set a
    unique ``row_key`` to sample rows by, which avoids that shuffle.
    """

    seed: int = 123
    n_starts: int = 16
    coreset_size: int = 4096
    tolerance: float = 0.01
    min_gain: float = 0.0005
    max_iterations: int = MAX_ITERATIONS
    row_key: str | None = None


DEFAULT_SETTINGS = KMeansSettings()


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> Segmentation:
    """Fit a single model. Cluster IDs follow the lexicographic order of the centres."""
    return fit_kmeans_range(df, features, [k], settings)[k]


def fit_kmeans_range(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> dict[int, Segmentation]:
    """Fit one model for each k."""
    k_values = list(k_values)
    models = _fit_models(df, features, k_values, None, settings)
    return {k: models.get((0, k), Segmentation(list(features), [])) for k in k_values}


def fit_kmeans_by_group(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    group_col: str,
    levels: Sequence[Any],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> dict[Any, Segmentation]:
    """Fit a separate model for each of the ``levels`` of ``group_col`` that has usable rows.

    Each group's rows stay distributed across executors, so heavily skewed groups are supported.
    """
    models = _fit_models(
        df, features, [k], level_index(df, group_col, levels), settings
    )
    return {levels[group_id]: models[group_id, k] for group_id, _ in sorted(models)}


def refine_kmeans(
    df: DataFrame,
    start: Segmentation,
    max_iterations: int = MAX_ITERATIONS,
    on_progress: Callable[[Segmentation], None] = lambda model: None,
) -> Segmentation:
    """Run Lloyd's algorithm from ``start`` until no centre moves, preserving cluster IDs.

    Empty clusters keep their centres. ``on_progress`` is called with the model after each iteration
    that moves a centre. Pass that model back as ``start`` to resume; the iteration count continues
    from ``start.n_iterations``.
    """
    centres = np.array(start.centres, float)
    n_iterations = start.n_iterations
    with Points.stored(df, start.features) as points:
        while True:
            [stats] = points.tally([Candidate(0, centres)])
            if n_iterations >= max_iterations:
                break
            n_iterations += 1
            if not _centre_shift(centres, stats.means).any():
                break
            centres = stats.means
            on_progress(
                Segmentation(
                    start.features, centres.tolist(), n_iterations=n_iterations
                )
            )
    converged = not _centre_shift(centres, stats.means).any()
    return _build_model(start.features, centres, stats, n_iterations, converged)


def _fit_models(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    group: Column | None,
    settings: KMeansSettings,
) -> dict[tuple[int, int], Segmentation]:
    """Fit a model for each non-empty group and each k, keyed by ``(group index, k)``."""
    if not k_values or min(k_values) < 1:
        raise ValueError(f"k must be at least 1, got {list(k_values)}")
    with Points.stored(df, features, group, settings.row_key) as points:
        stats_by_group = points.spreads()
        if not stats_by_group:
            return {}
        candidates, models = (
            _initialize_centres(points, stats_by_group, k_values, settings),
            {},
        )
        for n_iterations in count(1):
            unconverged = []
            for candidate, stats in zip(candidates, points.tally(candidates)):
                updated = _update_centres(
                    points, candidate, stats, stats_by_group[candidate.group], settings
                )
                if updated is None or n_iterations >= settings.max_iterations:
                    model = _build_model(
                        features,
                        candidate.centres,
                        stats,
                        n_iterations,
                        updated is None,
                    )
                    models[candidate.group, model.k] = model
                else:
                    unconverged.append(updated)
            if not unconverged:
                return models
            candidates = unconverged


def _initialize_centres(
    points: Points,
    stats_by_group: dict[int, GroupStats],
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> list[Candidate]:
    """Initialize centres for each group and k on a coreset, then update them once on all points.

    The first coreset is sampled relative to each group's mean, so one extreme outlier can dominate
    the sampling and mask smaller ones. If the full-data inertia reveals this, the coreset is
    resampled relative to the centres just found.
    """
    k_values = sorted(k_values)
    references = [
        Candidate(group, stats.mean[None]) for group, stats in stats_by_group.items()
    ]
    reference_stats = [
        ClusterStats(
            np.array([s.n_rows]), np.array([s.n_rows * s.std @ s.std]), s.mean[None]
        )
        for s in stats_by_group.values()
    ]
    for _ in range(_MAX_CORESETS):
        coresets = points.coresets(
            references, reference_stats, settings.coreset_size, settings.seed
        )
        inits = [
            (reference.group, best_start(coreset, k, settings.n_starts, settings.seed))
            for reference, coreset in zip(references, coresets)
            for k in k_values
        ]
        candidates = [_sorted_candidate(group, init.centres) for group, init in inits]
        cluster_stats = points.tally(candidates)
        if all(
            s.inertia <= _INERTIA_TOLERANCE_RATIO * init.inertia
            for s, (_, init) in zip(cluster_stats, inits)
        ):
            break
        largest_k = slice(len(k_values) - 1, None, len(k_values))
        references, reference_stats = candidates[largest_k], cluster_stats[largest_k]
    return [
        _sorted_candidate(
            group, np.where(_centre_shift(centres, stats.means), stats.means, centres)
        )
        for (group, centres), stats in zip(candidates, cluster_stats)
    ]


def _update_centres(
    points: Points,
    candidate: Candidate,
    stats: ClusterStats,
    group_stats: GroupStats,
    settings: KMeansSettings,
) -> Candidate | None:
    """Return the candidate with updated centres, or ``None`` if it has converged.

    An empty cluster is reseeded at the point farthest from its nearest centre, provided there are
    more points than non-empty clusters.
    """
    new_centres = stats.means.copy()
    empty_clusters = np.flatnonzero(stats.sizes == 0)
    if len(empty_clusters) > 0 and group_stats.n_points > np.count_nonzero(stats.sizes):
        farthest_point = points.farthest(Candidate(candidate.group, new_centres))
        if _centre_shift(new_centres, farthest_point).any(axis=1).all():
            new_centres[empty_clusters[0]] = farthest_point
            return _sorted_candidate(candidate.group, new_centres)
    shift = _centre_shift(candidate.centres, new_centres)
    gain = stats.sizes @ np.sum(shift**2, axis=1)
    within_tolerance = np.all(shift <= settings.tolerance * group_stats.std)
    if within_tolerance and gain <= settings.min_gain * stats.inertia:
        return None
    return _sorted_candidate(candidate.group, new_centres)


def _centre_shift(centres: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the absolute shift per coordinate, ignoring rounding error from summation order."""
    return np.where(
        np.isclose(means, centres, rtol=1e-13, atol=0), 0, np.abs(means - centres)
    )


def _sorted_candidate(group: int, centres: np.ndarray) -> Candidate:
    return Candidate(group, np.array(sorted(centres.tolist())))


def _build_model(
    features: Sequence[str],
    centres: np.ndarray,
    stats: ClusterStats,
    n_iterations: int,
    converged: bool,
) -> Segmentation:
    sizes = stats.sizes.tolist()
    inertias = stats.inertias.tolist()
    return Segmentation(
        list(features), centres.tolist(), sizes, inertias, n_iterations, converged
    )
