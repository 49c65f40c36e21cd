"""Jobs for fitting shopper segments, selecting k and comparing the effect of feature scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from segmentry.functions.scalars import equals_flag
from segmentry.operators.clustering.kmeans import fit_kmeans, fit_kmeans_range
from segmentry.operators.clustering.model import (
    CLUSTER,
    ScaledSegmentation,
    Segmentation,
)
from segmentry.operators.clustering.reports import (
    find_elbow,
    cluster_profile,
    compare_labels,
    elbow_curve,
    fit_coverage,
    predict_for_each_k,
)
from segmentry.operators.filters import filter_not_null
from segmentry.operators.histograms import scatter_grid
from segmentry.operators.scaling import fit_min_max, fit_standard
from segmentry.presets import (
    CUSTOMER,
    ELBOW_KS,
    FEMALE,
    GENDER,
    N_CLUSTERS,
    SHOPPER_MEASURES,
    SWEEP_KS,
)
from segmentry.session import run_concurrently
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target

_GRID_BINS = 50


def segment_shoppers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    features: Sequence[str] = SHOPPER_MEASURES,
    k: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster shoppers on unscaled features and return each with its cluster and centroid.

    Writes ``labelled_shoppers``, ``centres``, the fit ``coverage`` and the ``segmentation``
    model.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    model = fit_kmeans(shoppers, features, k)
    output = Target(spark, target)
    output.save("segmentation", model)
    labelled_df, _ = run_concurrently(
        spark,
        lambda: _write_labelled(output, model.transform(shoppers), model),
        lambda: output.write("centres", model.report(spark)),
    )
    return labelled_df.withColumns(
        {f"centre_{name}": model.centre()[j] for j, name in enumerate(features)}
    )


def _write_labelled(
    output: Target, labelled_df: DataFrame, model: Segmentation
) -> DataFrame:
    """Write the labelled shoppers, then the fit coverage based on the observed row count."""
    observation = Observation()
    written_df = output.write(
        "labelled_shoppers",
        labelled_df.observe(observation, count("*").alias("n_rows")),
    )
    output.write(
        "coverage",
        fit_coverage(output.spark, observation.get["n_rows"], {CLUSTER: model}),
    )
    return written_df


def _fit_scaled(shoppers: DataFrame, k: int) -> tuple[ScaledSegmentation, Segmentation]:
    """Fit k-means on min-max scaled features and return the model with and without scaling."""
    scaler = fit_min_max(shoppers, SHOPPER_MEASURES)
    kmeans_model = fit_kmeans(scaler.transform(shoppers), SHOPPER_MEASURES, k)
    return (
        ScaledSegmentation(scaler.lows, scaler.highs, kmeans_model.centres),
        kmeans_model,
    )


def segment_shoppers_scaled(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Min-max scale the features over all shoppers to weight them equally, then cluster.

    Writes ``labelled_shoppers``, the fit ``coverage`` and the ``segmentation`` model, which
    contains both the scaling ranges and the centroids.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    model, kmeans_model = _fit_scaled(shoppers, k)
    output = Target(spark, target)
    output.save("segmentation", model)
    return _write_labelled(
        output, model.transform(shoppers).drop(GENDER, *SHOPPER_MEASURES), kmeans_model
    )


def segment_scaling_effect(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Cross-tabulate shoppers by raw and scaled cluster to show the effect of scaling.

    Writes each shopper's two labels to ``both_labels``.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    raw_model, (scaled_model, kmeans_model) = run_concurrently(
        spark,
        lambda: fit_kmeans(shoppers, SHOPPER_MEASURES, k),
        lambda: _fit_scaled(shoppers, k),
    )
    labelled_df = scaled_model.transform(
        raw_model.transform(shoppers, "raw_cluster"), "scaled_cluster"
    )
    k_by_column = {"raw_cluster": k, "scaled_cluster": k}
    written_df = Target(spark, target).write(
        "both_labels", labelled_df.select(CUSTOMER, *k_by_column)
    )
    return compare_labels(written_df, k_by_column).withColumns(
        {
            "n_total": lit(raw_model.n_rows).cast("bigint"),
            "raw_centre": raw_model.centre("raw_cluster"),
            "scaled_centre": kmeans_model.centre("scaled_cluster"),
        }
    )


def standardized_segment_profiles(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Cluster shoppers on z-scores and profile each segment in the original units."""
    shoppers = load_table(spark, source, SHOPPERS)
    standardized_df = fit_standard(shoppers, SHOPPER_MEASURES).transform(shoppers, "_z")
    model = fit_kmeans(standardized_df, [f"{name}_z" for name in SHOPPER_MEASURES], k)
    is_female = equals_flag(col(GENDER), FEMALE).cast("int")
    labelled_df = model.transform(standardized_df).withColumn("female", is_female)
    return cluster_profile(labelled_df, [*SHOPPER_MEASURES, "female"]).select(
        CLUSTER,
        model.centre().alias("centre"),
        "n_rows",
        lit(model.n_rows).cast("bigint").alias("n_total"),
        *(f"mean_{name}" for name in SHOPPER_MEASURES),
        col("mean_female").alias("female_share"),
    )


def shopper_segment_grid(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Compute a 2D histogram of spending score against income, by gender and segment.

    Shoppers with a missing age are included with a null cluster.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    labelled_df = fit_kmeans(shoppers, SHOPPER_MEASURES, k).transform(shoppers)
    grid_df = scatter_grid(
        labelled_df, ["annual_income"], "spending_score", by=[GENDER, CLUSTER]
    )
    return grid_df.drop("measure")


def scaled_segment_grid(
    spark: SparkSession, source: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Compute a 2D histogram of scaled spending score against income, by gender and segment.

    Each axis spans the full range of its column. Shoppers with a missing feature are excluded.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    model, kmeans_model = _fit_scaled(shoppers, k)

    def bin_index(name: str) -> Column:
        """Compute the bin with integer arithmetic, avoiding rounding errors at bin edges."""
        low = int(model.lows[name] or 0)
        high = int(model.highs[name] or 0)
        index_sql = f"{_GRID_BINS} * ({name} - {low}L) div {high - low or 1}"
        return expr(f"int(least({index_sql}, {_GRID_BINS - 1}))")

    grouped = model.transform(filter_not_null(shoppers, SHOPPER_MEASURES)).groupBy(
        GENDER,
        CLUSTER,
        bin_index("annual_income").alias("x_bin"),
        bin_index("spending_score").alias("y_bin"),
    )
    return grouped.agg(count("*").alias("n_rows")).withColumns(
        {
            "n_total": lit(kmeans_model.n_rows).cast("bigint"),
            "centre": kmeans_model.centre(),
        }
    )


def shopper_elbow(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shoppers' elbow curve: k-means inertia for k from 2 to 11."""
    shoppers = load_table(spark, source, SHOPPERS)
    return elbow_curve(spark, fit_kmeans_range(shoppers, SHOPPER_MEASURES, ELBOW_KS))


def shopper_k_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Label every shopper for each k from 2 to 5, to compare the candidate models."""
    shoppers = load_table(spark, source, SHOPPERS)
    return predict_for_each_k(
        shoppers, [CUSTOMER], fit_kmeans_range(shoppers, SHOPPER_MEASURES, SWEEP_KS)
    )


def choose_cluster_count(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Select k with the elbow method and label all shoppers with the selected model.

    Writes ``labelled_shoppers``, the ``elbow_curve`` with the selected k flagged, and the selected
    model as ``segmentation``.
    """
    shoppers = load_table(spark, source, SHOPPERS)
    # Include k=1 so that an elbow at k=2 can be detected.
    models = fit_kmeans_range(shoppers, SHOPPER_MEASURES, [1, *ELBOW_KS])
    best_k = find_elbow({k: model.inertia for k, model in models.items()})
    labelled_df = (
        models[best_k]
        .transform(shoppers, distance="squared_distance")
        .select(CUSTOMER, lit(best_k).alias("k"), CLUSTER, "squared_distance")
    )
    curve_df = elbow_curve(spark, models).withColumn("is_chosen", col("k") == best_k)
    output = Target(spark, target)
    output.save("segmentation", models[best_k])
    return output.write_all(labelled_shoppers=labelled_df, elbow_curve=curve_df)[
        "labelled_shoppers"
    ]
