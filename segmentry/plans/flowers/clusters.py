"""Cluster the flowers and compare the clusters with the known species."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from segmentry.operators.clustering.kmeans import fit_kmeans, fit_kmeans_range
from segmentry.operators.clustering.model import CLUSTER
from segmentry.operators.clustering.reports import (
    cluster_crosstab,
    cluster_overlay,
    cluster_profile,
    elbow_curve,
    fit_coverage,
    predict_for_each_k,
)
from segmentry.operators.histograms import scatter_grid
from segmentry.operators.projection import nan_to_null
from segmentry.operators.splitting import SPLIT, TRAIN, separate_splits, split_three_way
from segmentry.presets import (
    ELBOW_KS,
    FLOWER,
    N_CLUSTERS,
    SPECIES,
    SWEEP_KS,
    THREE_FLOWER_FEATURES,
    TWO_FLOWER_FEATURES,
)
from segmentry.session import run_concurrently
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import FLOWERS
from segmentry.sources.store import Target

FEATURES_BY_LABEL = {"cluster": TWO_FLOWER_FEATURES, "cluster_3": THREE_FLOWER_FEATURES}


def cluster_flowers(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Split the flowers and cluster the train split with a two- and a three-feature k-means model.

    Writes ``labelled_train``, the ``coverage`` report and, for each of the two label columns,
    ``<label>_centres`` and ``<label>_means``.
    """
    flowers_df = split_three_way(
        nan_to_null(load_table(spark, source, FLOWERS)), [FLOWER]
    )
    train_df = separate_splits(flowers_df).train
    fit_tasks = (
        partial(fit_kmeans, train_df, features, k)
        for features in FEATURES_BY_LABEL.values()
    )
    n_train, *fitted_models = run_concurrently(spark, train_df.count, *fit_tasks)
    models = dict(zip(FEATURES_BY_LABEL, fitted_models))
    clustered_df = flowers_df
    is_train = col(SPLIT) == TRAIN
    for label_col, model in models.items():
        predictions_df = model.transform(clustered_df, label_col)
        clustered_df = predictions_df.withColumn(
            label_col, when(is_train, col(label_col))
        )

    clustered_train_df = separate_splits(clustered_df).train
    reports = {"coverage": fit_coverage(spark, n_train, models)}
    for label_col, model in models.items():
        reports[f"{label_col}_centres"] = model.report(spark)
        reports[f"{label_col}_means"] = cluster_profile(
            clustered_train_df, model.features, label_col
        )
    Target(spark, target).write_all(labelled_train=clustered_train_df, **reports)
    return clustered_df.select(FLOWER, SPECIES, SPLIT, *models)


def flower_elbow(spark: SparkSession, source: str) -> DataFrame:
    """Compute the flowers' elbow curve: k-means inertia for k from 2 to 11."""
    flowers_df = load_table(spark, source, FLOWERS)
    return elbow_curve(
        spark, fit_kmeans_range(flowers_df, TWO_FLOWER_FEATURES, ELBOW_KS)
    )


def flower_k_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Predict each flower's cluster for k from 2 to 5, to compare the candidate models."""
    flowers_df = load_table(spark, source, FLOWERS)
    return predict_for_each_k(
        flowers_df,
        [FLOWER],
        fit_kmeans_range(flowers_df, TWO_FLOWER_FEATURES, SWEEP_KS),
    )


def flower_cluster_overlay(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Return a sample of each cluster along with its centroid, for plotting."""
    flowers_df = load_table(spark, source, FLOWERS)
    return cluster_overlay(
        flowers_df, fit_kmeans(flowers_df, TWO_FLOWER_FEATURES, k), FLOWER
    )


def flower_cluster_species_crosstab(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Cross-tabulate the known species against the clusters of the three-feature model."""
    flowers_df = load_table(spark, source, FLOWERS)
    model = fit_kmeans(flowers_df, THREE_FLOWER_FEATURES, k)
    return (
        cluster_crosstab(flowers_df, model, SPECIES)
        .withColumnsRenamed({"n_category": "n_species", "share": "species_share"})
        .withColumn("centre", model.centre())
    )


def flower_cluster_grid(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Compute a 2D histogram of petal width against sepal width, by species and cluster.

    Flowers with a missing petal length are included with a null cluster.
    """
    flowers_df = load_table(spark, source, FLOWERS)
    clustered_df = fit_kmeans(flowers_df, THREE_FLOWER_FEATURES, k).transform(
        flowers_df
    )
    grid_df = scatter_grid(
        clustered_df, ["sepal_width"], "petal_width", by=[SPECIES, CLUSTER]
    )
    return grid_df.drop("measure")
