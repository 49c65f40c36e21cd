"""Correlations of the estimate error with floor area, lot size and home age."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.operators.filters import filter_not_null
from segmentry.operators.projection import melt, union_tables
from segmentry.operators.significance import partial_correlation, pearson_test
from segmentry.plans.errors.inputs import load_parcel_errors
from segmentry.presets import AREA, COUNTIES, ERROR, LOT, STUDY_YEAR, YEAR_BUILT
from segmentry.sources.literal import literal_table


def area_error_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Test the Pearson correlation between floor area and error."""
    return pearson_test(load_parcel_errors(spark, source, [AREA]), AREA, ERROR)


def county_error_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Test the error's Pearson correlation with floor area and with lot size in each county."""
    measures = [AREA, LOT]
    parcels_df = filter_not_null(
        load_parcel_errors(spark, source, measures), ["county"]
    )
    long_df = melt(parcels_df, measures, ids=["county", ERROR]).withColumnRenamed(
        "variable", "measure"
    )
    expected_groups = product(COUNTIES.labels, measures)
    padded_df = union_tables(
        long_df, literal_table(spark, expected_groups, "county string, measure string")
    )
    return pearson_test(padded_df, "value", ERROR, by=["county", "measure"]).drop(
        "t_stat"
    )


def age_error_partial_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Test the partial correlation between home age and error, controlling for floor area."""
    parcels_df = load_parcel_errors(spark, source, [YEAR_BUILT, AREA])
    with_age_df = parcels_df.withColumn("age", STUDY_YEAR - col(YEAR_BUILT))
    return partial_correlation(with_age_df, "age", ERROR, control=AREA).selectExpr(
        "n_rows AS n_parcels",
        "r_xy AS r_age_error",
        "r_x_control AS r_age_area",
        "r_y_control AS r_area_error",
        "partial_r",
        "p_value",
        "reject",
    )
