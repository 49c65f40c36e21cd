"""Distributed aggregation and sampling passes used to fit k-means.

Each pass is a single scan with partial aggregation that returns a few values per centre. Any number
of models, with different k or on different groups of rows, can share the same pass.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, get, lit, xxhash64

from segmentry.functions.columns import col, as_double, columns_except
from segmentry.functions.scalars import constant_array, uniform
from segmentry.operators.clustering.assignment import Candidate, assign
from segmentry.operators.clustering.seeding import Coreset
from segmentry.operators.filters import filter_not_null
from segmentry.operators.sizes import is_estimated_broadcastable
from segmentry.sources.scratch import cached, materialize


class GroupStats(NamedTuple):
    """A group's row and point counts, and each feature's mean and standard deviation."""

    n_rows: int
    n_points: int
    mean: np.ndarray
    std: np.ndarray


class ClusterStats(NamedTuple):
    """Each cluster's row count, sum of squared distances and mean.

    The mean of an empty cluster is its current centre.
    """

    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances over all clusters."""
        return float(self.inertias.sum())


class Points:
    """Non-null feature vectors in a DataFrame with ``grp``, ``x0``, ``x1``, ... and ``weight``."""

    def __init__(self, df: DataFrame, n_features: int) -> None:
        self.table = df
        self.axes = [f"x{j}" for j in range(n_features)]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        group: Column | None = None,
        row_key: str | None = None,
    ) -> "Points":
        """Create one point per row, dropping rows with a missing feature or null group index."""
        if not features:
            raise ValueError("Clustering needs at least one feature")
        points_df = filter_not_null(df, features).select(
            (lit(0) if group is None else group).alias("grp"),
            *(as_double(df, name).alias(f"x{j}") for j, name in enumerate(features)),
            F.expr("1L AS weight"),
            *([col(row_key).alias("key")] if row_key else []),
        )
        return cls(points_df.filter("grp IS NOT NULL"), len(features))

    @classmethod
    @contextmanager
    def stored(
        cls,
        df: DataFrame,
        features: Sequence[str],
        group: Column | None = None,
        row_key: str | None = None,
    ) -> Iterator["Points"]:
        """Yield the points, materialized and cached for repeated passes.

        Without a row key, duplicate points are aggregated into weights. For low-cardinality
        features such as age, this reduces a table of any size to a few distinct combinations. If
        an executor is lost, its cached partitions are reloaded from the materialized files.
        """
        points = cls.of(df, features, group, row_key)
        deduped_df = points.table.groupBy("grp", *points.axes).agg(
            F.expr("sum(weight) AS weight")
        )
        points_df = materialize(points.table if row_key else deduped_df)
        if is_estimated_broadcastable(points_df):
            n_partitions = points_df.sparkSession.sparkContext.defaultParallelism
            points_df = points_df.repartition(
                n_partitions, *_point_key_columns(points_df)
            )
        with cached(points_df):
            yield cls(points_df, len(features))

    def spreads(self) -> dict[int, GroupStats]:
        """Compute summary statistics for each non-empty group.

        The variance is computed in a second pass to avoid losing precision when the mean is large.
        """
        totals_df = self.table.groupBy("grp").agg(
            F.sum("weight"), F.count("*"), _weighted_sums(self.axes)
        )
        n_rows, n_points, means = {}, {}, {}
        for group, weight, count, sums in totals_df.collect():
            n_rows[group], n_points[group] = weight, count
            means[group] = [total / weight for total in sums]
        if not means:
            return {}
        means_by_group = constant_array(
            [means.get(i) for i in range(max(means) + 1)], "array<double>"
        )
        with_mean_df = self.table.withColumn("mean", get(means_by_group, "grp"))
        squared_deviations = [
            f"({x} - mean[{j}]) * ({x} - mean[{j}])" for j, x in enumerate(self.axes)
        ]
        return {
            g: GroupStats(
                n_rows[g],
                n_points[g],
                np.array(means[g]),
                np.sqrt(sums) / n_rows[g] ** 0.5,
            )
            for g, sums in with_mean_df.groupBy("grp")
            .agg(_weighted_sums(squared_deviations))
            .collect()
        }

    def coresets(
        self,
        references: Sequence[Candidate],
        reference_stats: Sequence[ClusterStats],
        size: int,
        seed: int,
    ) -> list[Coreset]:
        """Sample a weighted coreset of about ``size`` points for each reference candidate's group.

        Uses sensitivity sampling (Bachem, Lucic and Krause, 2017). Half of the sample is split
        evenly across the reference clusters and half is drawn in proportion to the squared distance
        to their centres, so that small or distant clusters are not missed.
        """
        rates = []
        for stats in reference_stats:
            cluster_rates = (
                size / 2 / np.count_nonzero(stats.sizes) / np.maximum(stats.sizes, 1)
            )
            distance_rate = size / 2 / (stats.inertia or 1)
            rates.append(
                {"by_cluster": cluster_rates.tolist(), "by_distance": distance_rate}
            )
        rate_lookup = constant_array(
            rates, "struct<by_cluster: array<double>, by_distance: double>"
        )
        probability_sql = "least(1D, weight * (rate.by_cluster[_cluster] + rate.by_distance * _distance))"
        sample_df = (
            self._assign(references)
            .withColumn("rate", rate_lookup[F.col("_candidate")])
            .selectExpr("*", f"{probability_sql} AS chance")
            .filter(
                uniform(xxhash64(lit(seed), *_point_key_columns(self.table)))
                < F.col("chance")
            )
            .selectExpr("_candidate", *self.axes, "weight / chance")
        )
        rows = np.array(sorted(sample_df.collect())).reshape(-1, len(self.axes) + 2)
        samples = (rows[rows[:, 0] == index] for index in range(len(references)))
        return [Coreset(sample[:, 1:-1], sample[:, -1]) for sample in samples]

    def tally(self, candidates: Sequence[Candidate]) -> list[ClusterStats]:
        """Assign points to their nearest centres and return each candidate's cluster statistics."""
        grouped = self._assign(candidates).groupBy("_candidate", "_cluster")
        sums_df = grouped.agg(
            F.sum("weight"), _weighted_sums(["_distance", *self.axes])
        )
        cluster_stats = [
            ClusterStats(
                np.zeros(len(centres), np.int64),
                np.zeros(len(centres)),
                centres.astype(float),
            )
            for _, centres in candidates
        ]
        for (
            candidate_index,
            cluster,
            size,
            (inertia, *feature_sums),
        ) in sums_df.collect():
            stats = cluster_stats[candidate_index]
            stats.sizes[cluster], stats.inertias[cluster] = size, inertia
            stats.means[cluster] = np.array(feature_sums) / size
        return cluster_stats

    def farthest(self, candidate: Candidate) -> np.ndarray:
        """Return the point farthest from its nearest centre in ``candidate``."""
        sorted_df = self._assign([candidate]).orderBy(desc("_distance"), *self.axes)
        return np.array(sorted_df.select(*self.axes).first())

    def _assign(self, candidates: Sequence[Candidate]) -> DataFrame:
        assigned_df = assign(self.table, self.axes, candidates, F.expr("grp"))
        return assigned_df.filter("_candidate IS NOT NULL")


def _point_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a point within its group: the features and any row key."""
    return columns_except(df, ["grp", "weight"])


def _weighted_sums(exprs: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum(weight * {expr})' for expr in exprs)})")
