"""Profile the shoppers: summary statistics, distributions and outliers."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.histograms import faceted_histogram, scaling_histograms
from segmentry.operators.outliers import (
    DEFAULT_IQR_MULTIPLIER,
    add_outlier_columns,
    outlier_rows,
    outlier_summary,
)
from segmentry.operators.profile import summarize
from segmentry.operators.projection import melt
from segmentry.presets import CUSTOMER, SHOPPER_MEASURES
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target


def summarize_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Report the shopper table's shape, column types and per-column descriptive statistics."""
    return summarize(load_table(spark, source, SHOPPERS))


def melt_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot age, income and spending score from wide to long format."""
    return melt(load_table(spark, source, SHOPPERS), SHOPPER_MEASURES, ids=[CUSTOMER])


def shopper_faceted_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute one histogram per measure, using the same automatically chosen bins."""
    return faceted_histogram(load_table(spark, source, SHOPPERS), SHOPPER_MEASURES)


def scaler_effect_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compare the measures' distributions on one shared axis, before and after min-max scaling."""
    return scaling_histograms(load_table(spark, source, SHOPPERS), SHOPPER_MEASURES)


def income_outlier_rows(
    spark: SparkSession, source: str, *, multiplier: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return the shoppers whose income exceeds the upper IQR fence."""
    return outlier_rows(
        load_table(spark, source, SHOPPERS), "annual_income", multiplier
    )


def shopper_outlier_columns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Add an outlier score for each numeric column: the distance above its upper IQR fence.

    Writes ``scored_shoppers``.
    """
    scored_df = add_outlier_columns(
        load_table(spark, source, SHOPPERS), multiplier, exempt=[CUSTOMER]
    )
    return Target(spark, target).write("scored_shoppers", scored_df)


def shopper_outlier_summary(
    spark: SparkSession, source: str, *, multiplier: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Summarize how far each measure's outliers exceed the upper IQR fence."""
    shoppers_df = load_table(spark, source, SHOPPERS)
    return outlier_summary(
        add_outlier_columns(shoppers_df, multiplier, exempt=[CUSTOMER])
    )
