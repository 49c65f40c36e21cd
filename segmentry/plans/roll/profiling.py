"""Profile the property roll: missing values, lookup codes and numeric distributions."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import profile
from segmentry.operators.aggregates import row_value_counts
from segmentry.operators.ordering import (
    head_transposed,
    add_sort_position,
    add_sort_position_from_files,
    sort_by_keys,
    sort_by_value,
)
from segmentry.operators.projection import nan_to_null
from segmentry.operators.quantiles import percentile_table
from segmentry.operators.sketches import approx_summary, approx_top_values
from segmentry.presets import (
    BATHROOMS,
    BEDROOMS,
    COUNTY_CODE,
    ERROR,
    PARCEL,
    PROPERTY_MEASURES,
    ROW_ID,
    VALUE,
    ZONING,
)
from segmentry.session import run_concurrently
from segmentry.sources.catalog import load_table, load_tables
from segmentry.sources.schemas import LOOKUPS, ROLL, TRANSACTIONS
from segmentry.sources.store import Target

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def preview_properties(spark: SparkSession, source: str) -> DataFrame:
    """Return the five listings with the lowest IDs, transposed to one row per column."""
    return head_transposed(load_table(spark, source, ROLL), ROW_ID)


def missing_by_column(spark: SparkSession, source: str) -> DataFrame:
    """Rank the roll's columns by their number of missing values."""
    return profile.missing_by_column(load_table(spark, source, ROLL).drop(ROW_ID))


def missing_by_row(spark: SparkSession, source: str) -> DataFrame:
    """Count listings grouped by their number of missing values."""
    return profile.missing_by_row(load_table(spark, source, ROLL).drop(ROW_ID))


def lookup_coverage(spark: SparkSession, source: str) -> DataFrame:
    """For each lookup table, count the listings whose code is matched, unmatched or missing."""
    roll_df, *lookup_dfs = load_tables(spark, source, [ROLL, *LOOKUPS])
    return profile.lookup_code_coverage(roll_df, dict(zip(LOOKUPS, lookup_dfs)))


def room_combination_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count listings by county code, bedrooms and bathrooms, sorted and numbered by those keys."""
    keys = [COUNTY_CODE, BEDROOMS, BATHROOMS]
    return add_sort_position(
        sort_by_keys(row_value_counts(load_table(spark, source, ROLL), keys), keys)
    )


def property_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles, including tails, of the roll's measures and the estimate error."""
    roll_df, transactions_df = load_tables(spark, source, [ROLL, TRANSACTIONS])
    measure_percentiles_df, error_percentiles_df = run_concurrently(
        spark,
        lambda: percentile_table(roll_df, PROPERTY_MEASURES, REPORTED_PERCENTILES),
        lambda: percentile_table(transactions_df, [ERROR], REPORTED_PERCENTILES),
    )
    return measure_percentiles_df.union(error_percentiles_df)


def sort_properties_by_value(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank all listings by descending assessed value, breaking ties by ID.

    Writes the full roll as ``sorted_roll``, with file order matching the sort order.
    """
    sorted_df = sort_by_value(
        nan_to_null(load_table(spark, source, ROLL)), VALUE, ties=[ROW_ID]
    )
    written_df = Target(spark, target).write("sorted_roll", sorted_df)
    return add_sort_position_from_files(written_df).select(
        ROW_ID, PARCEL, VALUE, "sort_position"
    )


def approx_property_summary(spark: SparkSession, source: str) -> DataFrame:
    """Profile the roll's measures in one pass, with approximate quartiles and distinct counts."""
    roll_df = load_table(spark, source, ROLL)
    return approx_summary(
        roll_df, [name for name, data_type in roll_df.dtypes if data_type == "double"]
    )


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 most frequent zoning descriptions, with approximate, error-bounded counts."""
    return approx_top_values(load_table(spark, source, ROLL), ZONING)
