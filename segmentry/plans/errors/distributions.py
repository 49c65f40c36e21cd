"""Aggregates for plotting the estimate error, each computed over all rows."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.boxes import box_stats
from segmentry.operators.density import kernel_density
from segmentry.operators.filters import filter_not_null
from segmentry.operators.histograms import (
    histograms,
    log_histogram,
    log10_positive_values,
    scatter_grid,
)
from segmentry.operators.joins import join_lookup
from segmentry.operators.sketches import approx_group_quantiles
from segmentry.plans.errors.inputs import load_parcel_errors, parcel_zips
from segmentry.presets import AREA, BEDROOMS, ERROR, HISTOGRAM_BINS, LOT, PARCEL, VALUE
from segmentry.sources.catalog import load_table, load_tables
from segmentry.sources.schemas import ROLL, TRANSACTIONS
from segmentry.sources.scratch import materialize


def property_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of bedrooms, floor area, error and assessed value for sold parcels."""
    parcels_df = load_parcel_errors(spark, source, [BEDROOMS, AREA, VALUE])
    return histograms(materialize(parcels_df.select(*HISTOGRAM_BINS)), HISTOGRAM_BINS)


def log_error_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Bin all transaction errors on a log scale, and count the values that have no logarithm."""
    return log_histogram(load_table(spark, source, TRANSACTIONS), ERROR)


def log_error_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute a kernel density estimate of the positive transaction errors on a log scale."""
    log_errors_df = log10_positive_values(
        load_table(spark, source, TRANSACTIONS), ERROR
    )
    return kernel_density(log_errors_df, "log_value").withColumnRenamed(
        "grid_value", "log_value"
    )


def approx_error_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute an approximate kernel density of all errors, positive or negative, for plotting."""
    return kernel_density(load_table(spark, source, TRANSACTIONS), ERROR, exact=False)


def county_error_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of sold parcel errors per county."""
    return _error_boxplot_stats(load_parcel_errors(spark, source), "county")


def zip_error_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of sold parcel errors per zip code, regardless of group size."""
    return _error_boxplot_stats(load_parcel_errors(spark, source), "zip")


def _error_boxplot_stats(parcels_df: DataFrame, group_col: str) -> DataFrame:
    stats_df = box_stats(
        materialize(parcels_df.select(group_col, ERROR)), ERROR, [group_col]
    )
    return stats_df.withColumnRenamed("n_values", "n_parcels")


def error_scatter_grid(spark: SparkSession, source: str) -> DataFrame:
    """Compute 2D histograms of error against floor area and against lot size, per county."""
    parcels_df = load_parcel_errors(spark, source, [AREA, LOT]).select(
        "county", AREA, LOT, ERROR
    )
    grid_df = scatter_grid(materialize(parcels_df), [AREA, LOT], ERROR, by=["county"])
    return grid_df.withColumnRenamed("n_rows", "n_parcels")


def approx_zip_error_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate the error quartiles per zip code over all transactions, without deduplication."""
    roll_df, transactions_df = load_tables(spark, source, [ROLL, TRANSACTIONS])
    errors_df = filter_not_null(transactions_df, [ERROR]).select(PARCEL, ERROR)
    with_zip_df = join_lookup(
        errors_df, materialize(parcel_zips(roll_df)), [PARCEL], "inner"
    )
    return approx_group_quantiles(with_zip_df, ERROR, ["zip"]).selectExpr(
        "zip",
        "n_values AS n_transactions",
        "min_value AS min_logerror",
        *("q1", "q2", "q3"),
        "max_value AS max_logerror",
    )
