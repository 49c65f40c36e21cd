"""Compare the estimate error across counties, zip codes and home sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from segmentry.operators.boxes import add_quartile_bands
from segmentry.operators.clustering.kmeans import fit_kmeans
from segmentry.operators.clustering.model import CLUSTER, ScaledSegmentation
from segmentry.operators.encoding import add_bands
from segmentry.operators.filters import filter_not_null
from segmentry.operators.missing import drop_incomplete_rows
from segmentry.operators.outliers import group_outlier_rows
from segmentry.operators.scaling import fit_min_max
from segmentry.operators.significance import (
    group_moments,
    group_vs_overall_ttest,
    group_moments_with_overall_mean,
    one_way_anova,
    one_way_anova_within,
    welch_pair_tests,
)
from segmentry.plans.errors.inputs import load_parcel_errors
from segmentry.presets import (
    AREA,
    COORDINATES,
    COUNTIES,
    ERROR,
    HOME_SIZES,
    LOT,
    LOT_QUARTILE_LABELS,
    N_CLUSTERS,
    PARCEL,
    YEAR_BUILT,
)
from segmentry.sources.scratch import materialize
from segmentry.sources.store import Target

_PER_PARCEL_NAMES = {
    "n_values": "n_parcels",
    "mean": "mean_logerror",
    "std": "std_logerror",
}


def error_by_county_and_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute the error's mean and standard deviation by county and floor area band."""
    group_keys = ["county", "home_sizes"]
    parcels_df = add_bands(
        load_parcel_errors(spark, source, [AREA]), AREA, HOME_SIZES, "home_sizes"
    )
    stats_df = group_moments(
        filter_not_null(parcels_df, [*group_keys, ERROR]), ERROR, group_keys
    )
    return stats_df.drop("n_rows").withColumnsRenamed(_PER_PARCEL_NAMES)


def error_by_county_and_lot_size(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean error by lot size quartile within each county."""
    parcels_df = drop_incomplete_rows(
        load_parcel_errors(spark, source, [LOT]).select("county", LOT, ERROR)
    )
    binned_df = add_quartile_bands(
        materialize(parcels_df), LOT, ["county"], LOT_QUARTILE_LABELS, "lot_band"
    )
    return binned_df.groupBy("county", "lot_band").agg(
        count("*").alias("n_parcels"),
        F.min(LOT).alias("min_lot"),
        F.max(LOT).alias("max_lot"),
        avg(ERROR).alias("mean_logerror"),
    )


def zip_mean_error(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute the mean error per zip code and the overall mean, which includes null-zip parcels.

    Writes the number of null-zip parcels to ``parcels_without_zip``.
    """
    zip_stats_df = group_moments_with_overall_mean(
        load_parcel_errors(spark, source), ERROR, ["zip"]
    )
    null_zip_df = zip_stats_df.filter("zip IS NULL").selectExpr(
        "coalesce(sum(n_rows), 0) AS n_parcels"
    )
    Target(spark, target).write("parcels_without_zip", null_zip_df)
    return zip_stats_df.filter("zip IS NOT NULL").selectExpr(
        "zip",
        "n_rows AS n_parcels",
        "n_values AS n_errors",
        "mean AS mean_logerror",
        "overall_mean",
    )


def error_anova(spark: SparkSession, source: str) -> DataFrame:
    """Run one-way ANOVAs of the error by county and by zip code."""
    anova_df = one_way_anova(
        load_parcel_errors(spark, source), ERROR, ["county", "zip"]
    )
    return anova_df.withColumnsRenamed(_PER_PARCEL_NAMES)


def county_pair_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run pairwise Welch's t-tests of the error by county, corrected for three comparisons."""
    return welch_pair_tests(
        load_parcel_errors(spark, source), ERROR, "county", COUNTIES.labels
    )


def size_band_error_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run one-way ANOVAs of the error by home size and by lot size within each county."""
    parcels_df = filter_not_null(
        load_parcel_errors(spark, source, [AREA, LOT]), ["county", ERROR]
    )
    home_sizes_df = add_bands(parcels_df, AREA, HOME_SIZES, "home_sizes").drop(
        PARCEL, "zip", AREA
    )
    binned_df = add_quartile_bands(
        materialize(home_sizes_df), LOT, ["county"], LOT_QUARTILE_LABELS, "lot_band"
    )
    factors = ["home_sizes", "lot_band"]
    anova_df = one_way_anova_within(
        binned_df, ERROR, factors, "county", COUNTIES.labels
    )
    return anova_df.withColumnsRenamed(_PER_PARCEL_NAMES)


def zip_error_ttests(spark: SparkSession, source: str) -> DataFrame:
    """Run a t-test of each zip code's mean error against the overall mean."""
    ttest_df = group_vs_overall_ttest(load_parcel_errors(spark, source), ERROR, "zip")
    return ttest_df.withColumnsRenamed(_PER_PARCEL_NAMES)


def zip_error_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the parcels whose error is an upper outlier within their zip code."""
    parcels_df = drop_incomplete_rows(
        load_parcel_errors(spark, source).select(PARCEL, "zip", ERROR)
    )
    return group_outlier_rows(materialize(parcels_df), ERROR, ["zip"])


def property_cluster_error_tests(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Cluster parcels by location and year built, and t-test each cluster's mean error.

    Writes ``parcel_clusters`` and the ``segmentation`` model.
    """
    features = [*COORDINATES, YEAR_BUILT]
    parcels_df = load_parcel_errors(spark, source, features).select(
        PARCEL, ERROR, *features
    )
    complete_df = materialize(drop_incomplete_rows(parcels_df))
    scaler = fit_min_max(complete_df, features)
    scaled_df = scaler.transform(complete_df)
    model = fit_kmeans(scaled_df, features, k)

    output = Target(spark, target)
    output.save(
        "segmentation", ScaledSegmentation(scaler.lows, scaler.highs, model.centres)
    )
    clustered_df = output.write(
        "parcel_clusters", model.transform(scaled_df).select(PARCEL, ERROR, CLUSTER)
    )
    ttest_df = group_vs_overall_ttest(clustered_df, ERROR, CLUSTER).withColumnsRenamed(
        _PER_PARCEL_NAMES
    )
    return ttest_df.select(
        CLUSTER,
        model.centre().alias("centre"),
        "n_parcels",
        lit(model.n_rows).cast("bigint").alias("n_total"),
        *("mean_logerror", "overall_mean", "t_stat", "p_value"),
    )
