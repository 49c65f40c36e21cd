"""Binned scatter plot panels for comparing k-means results across values of k."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.operators.clustering.kmeans import fit_kmeans_range
from segmentry.operators.clustering.reports import sweep_grid
from segmentry.operators.filters import filter_not_null
from segmentry.operators.projection import union_tables
from segmentry.operators.scaling import fit_min_max
from segmentry.presets import SWEEP_KS, TWO_FLOWER_FEATURES
from segmentry.session import run_concurrently
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import FLOWERS, SHOPPERS
from segmentry.sources.store import Target

# Clustering features per dataset. The first two are the panels' x and y axes.
PANEL_FEATURES = {
    FLOWERS: TWO_FLOWER_FEATURES,
    SHOPPERS: ("annual_income", "spending_score", "age"),
}


def k_sweep_panels(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute 2D histograms of the flower and shopper clusters for k from 2 to 5.

    Writes ``axis_extremes``, the axis limits shared by each dataset's four panels.
    """
    tasks = (
        partial(_build_panels, spark, source, *entry)
        for entry in PANEL_FEATURES.items()
    )
    grids, axis_limits = zip(*run_concurrently(spark, *tasks))
    Target(spark, target).write("axis_extremes", union_tables(*axis_limits))
    return union_tables(*grids)


def _build_panels(
    spark: SparkSession, source: str, dataset: str, features: Sequence[str]
) -> list[DataFrame]:
    points_df = filter_not_null(load_table(spark, source, dataset), features)
    models, axis_scaler = run_concurrently(
        spark,
        lambda: fit_kmeans_range(points_df, features, SWEEP_KS),
        lambda: fit_min_max(points_df, features[:2]),
    )
    results = sweep_grid(points_df, models, axis_scaler), axis_scaler.report(spark)
    return [df.select(lit(dataset).alias("dataset"), "*") for df in results]
