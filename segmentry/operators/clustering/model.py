"""Fitted k-means models. Prediction needs no shuffle and also works on streaming DataFrames."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, get

from segmentry.functions.columns import col, double, as_double, quote_identifier
from segmentry.functions.scalars import constant_array
from segmentry.operators.clustering.assignment import (
    ASSIGNMENT_COLUMNS,
    Candidate,
    assign,
)
from segmentry.operators.scaling import MinMaxScaler
from segmentry.sources.literal import literal_table

CLUSTER, DISTANCE = "cluster", "squared_distance"


@dataclass(frozen=True)
class Segmentation:
    """A k-means model over named features. A cluster's ID is its index in ``centres``.

    ``sizes`` and ``inertias`` hold each cluster's row count and sum of squared distances on the
    training data, measured against exactly these centres. ``centres`` is empty if there were no
    usable rows, and ``converged`` is false if the fit hit the iteration limit before converging.
    """

    features: list[str]
    centres: list[list[float]]
    sizes: list[int] = field(default_factory=list)
    inertias: list[float] = field(default_factory=list)
    n_iterations: int = 0
    converged: bool = False

    def __post_init__(self) -> None:
        if not self.features or any(
            len(centre) != len(self.features) for centre in self.centres
        ):
            raise ValueError(
                f"Every centre needs one coordinate for each of {self.features}"
            )

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.sizes)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from the training rows to their centres."""
        return sum(self.inertias)

    def centre(self, label_col: str = CLUSTER) -> Column:
        """Return an array column with the centre of the cluster whose ID is in ``label_col``."""
        return get(constant_array(self.centres, "array<double>"), col(label_col))

    def transform(
        self, df: DataFrame, label_col: str = CLUSTER, distance: str | None = None
    ) -> DataFrame:
        """Add the nearest cluster's ID and, if ``distance`` names a column, the squared distance.

        Ties go to the lowest ID. Both columns are null for rows with a missing feature.
        """
        output_cols = {label_col: col("_cluster")} | (
            {distance: col("_distance")} if distance else {}
        )
        return (
            assign(df, self.features, [self.candidate()])
            .withColumns(output_cols)
            .drop(*ASSIGNMENT_COLUMNS)
        )

    def candidate(self, group: int = 0) -> Candidate:
        """Return the centres as a ``Candidate`` for use with ``assign``."""
        return Candidate(group, np.array(self.centres, float))

    def report(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Return each cluster's centre (one column per feature), ``n_rows`` and ``inertia``."""
        nulls = [None] * self.k
        clusters = zip(self.centres, self.sizes or nulls, self.inertias or nulls)
        rows = [
            (i, *centre, size, inertia)
            for i, (centre, size, inertia) in enumerate(clusters)
        ]
        feature_fields = ", ".join(
            f"{quote_identifier(prefix + name)} double" for name in self.features
        )
        schema = f"cluster int, {feature_fields}, n_rows bigint, inertia double"
        return literal_table(spark, rows, schema)


@dataclass(frozen=True)
class ScaledSegmentation:
    """A k-means model with min-max scaled centres and the ranges used for scaling."""

    lows: dict[str, float | None]
    highs: dict[str, float | None]
    centres: list[list[float]]

    def transform(
        self, df: DataFrame, label_col: str = CLUSTER, suffix: str = "_scaled"
    ) -> DataFrame:
        """Add the scaled features and the cluster ID to unscaled input rows."""
        scaled_df = MinMaxScaler(self.lows, self.highs).transform(df, suffix)
        features = [name + suffix for name in self.lows]
        return Segmentation(features, self.centres).transform(scaled_df, label_col)


@dataclass(frozen=True)
class FilledSegmentation:
    """A scaled k-means model that imputes missing features so incomplete rows get a cluster too."""

    fills: dict[str, float | None]
    lows: dict[str, float | None]
    highs: dict[str, float | None]
    centres: list[list[float]]

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        """Add the imputed and scaled features, ``cluster``, ``centre`` and ``squared_distance``.

        All added columns are null if the model has no centres.
        """
        lows, highs, imputed_cols = {}, {}, {}
        for name, fill_value in self.fills.items():
            lows[name + suffix], highs[name + suffix] = (
                self.lows[name],
                self.highs[name],
            )
            value = coalesce(as_double(df, name), double(fill_value))
            imputed_cols[name + suffix] = value if self.centres else double(None)
        model = Segmentation(list(imputed_cols), self.centres)
        scaled_df = MinMaxScaler(lows, highs).transform(df.withColumns(imputed_cols))
        labelled_df = model.transform(scaled_df, distance="_nearest")
        output_cols = {"centre": model.centre(), DISTANCE: col("_nearest")}
        return labelled_df.withColumns(output_cols).drop("_nearest")
