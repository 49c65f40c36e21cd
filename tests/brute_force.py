"""In-memory reference implementations and assertions for results that SQL cannot express."""

import math
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pandas as pd


def read_source(source: str, table: str) -> pd.DataFrame:
    """Read a source table into pandas."""
    return pd.read_parquet(f"{source}/{table}.parquet")


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centre."""
    return ((points[:, None, :] - np.array(list(centres))[None, :, :]) ** 2).sum(axis=2)


def lloyd(
    points: np.ndarray, centres, max_iterations: int = 300
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm to convergence and return the centres and iteration count."""
    centres = np.array(centres, float)
    for iteration in range(1, max_iterations + 1):
        labels = squared_distances(points, centres).argmin(axis=1)
        members = (points[labels == i] for i in range(len(centres)))
        new_centres = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centres)]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres, iteration


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten randomly initialized k-means runs."""
    rng = np.random.default_rng(0)
    starts = (
        rng.choice(np.unique(points, axis=0), k, replace=False) for _ in range(10)
    )
    return min(
        squared_distances(points, lloyd(points, s)[0]).min(axis=1).sum() for s in starts
    )


def assert_good_centres(points, centres) -> np.ndarray:
    """Assert that the centres are a converged, near-optimal k-means solution; return the labels."""
    points, centres = np.asarray(points, float), np.array(list(centres))
    distances = squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    assert set(labels) == set(range(len(centres)))
    means = np.array([points[labels == i].mean(axis=0) for i in range(len(centres))])
    assert np.all(np.abs(means - centres) <= 0.0101 * points.std(axis=0) + 1e-9)
    assert (
        distances.min(axis=1).sum() <= 1.05 * best_inertia(points, len(centres)) + 1e-9
    )
    return labels


def assert_good_labels(points, labels, k: int) -> None:
    """Assert that the labels form a converged, near-optimal k-means solution."""
    points, labels = np.asarray(points, float), np.asarray(labels, int)
    assert set(labels) == set(range(k))
    distances = squared_distances(
        points, [points[labels == i].mean(axis=0) for i in range(k)]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[np.arange(len(points)), labels].sum() <= 1.05 * best_inertia(
        points, k
    )


def assert_exact_split(labels: Iterable[str]) -> None:
    """Assert that 15% of rows are test and 20% of the remainder are validate, both rounded up."""
    counts = Counter(labels)
    n_test = math.ceil(Fraction(15, 100) * counts.total())
    n_validate = math.ceil(Fraction(20, 100) * (counts.total() - n_test))
    n_train = counts.total() - n_test - n_validate
    assert counts == Counter(train=n_train, validate=n_validate, test=n_test)


def assert_near_quantile(
    values, probability: float, estimate: float, rank_error: float
) -> None:
    """Assert that a quantile estimate's rank is within ``rank_error`` of ``probability``."""
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def gaussian_density(values, grid) -> np.ndarray:
    """Compute the exact Gaussian kernel density estimate on ``grid`` using Scott's bandwidth."""
    values = np.asarray(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = [
        np.exp(-(((point - values) / bandwidth) ** 2) / 2).mean() for point in grid
    ]
    return np.array(kernel_means) / (bandwidth * math.sqrt(2 * math.pi))


def min_max_scale(
    values: pd.DataFrame, reference: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Min-max scale ``values`` using the range of ``reference`` (default: ``values``)."""
    fit_data = values if reference is None else reference
    return (values - fit_data.min()) / (fit_data.max() - fit_data.min())


def grid_bins(values: pd.Series, reference: pd.Series | None = None) -> pd.Series:
    """Assign values to 50 equal-width bins over the ``reference`` range (default: ``values``)."""
    fit_data = values if reference is None else reference
    return np.minimum(
        (values - fit_data.min()) * 50 / (fit_data.max() - fit_data.min()) // 1, 49
    )


def count_cells(cells: pd.DataFrame, weights: Iterable[int] | None = None) -> Counter:
    """Return the count or total weight of each distinct row, treating missing values as equal."""
    counts = Counter()
    rows = (
        cells.astype(object)
        .where(cells.notna(), None)
        .itertuples(index=False, name=None)
    )
    for row, weight in zip(rows, [1] * len(cells) if weights is None else weights):
        counts[row] += weight
    return counts


def assert_cluster_grid(
    grid: pd.DataFrame, rows: pd.DataFrame, x: str, y: str, category: str, model
) -> None:
    """Verify every cell of a scatter grid. Plotted rows with a missing feature have no cluster."""
    plotted = rows.dropna(subset=[x, y])
    complete = plotted[model.features].dropna()
    labels = squared_distances(complete.to_numpy(), model.centres).argmin(axis=1)
    cells = plotted[[category]].assign(
        cluster=pd.Series(labels, complete.index),
        x_bin=grid_bins(plotted[x]),
        y_bin=grid_bins(plotted[y]),
    )
    assert cells.cluster.isna().any()
    assert count_cells(grid[cells.columns], grid.n_rows) == count_cells(cells)
    for axis, values in ("x", plotted[x]), ("y", plotted[y]):
        edges = values.min() + grid[f"{axis}_bin"] * (values.max() - values.min()) / 50
        np.testing.assert_allclose(grid[f"{axis}_lower"], edges)
