"""Filter rules for single-unit homes and the jobs that use them.

The unit count is missing too often to be the only criterion. A home qualifies by its land use,
room counts and floor area, and is excluded by its unit count only when that value is present.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, when

from segmentry.functions.columns import col, is_present
from segmentry.operators.aggregates import value_counts
from segmentry.operators.imputation import fit_imputer
from segmentry.operators.joins import join_lookups
from segmentry.operators.ordering import add_sort_position
from segmentry.operators.outliers import fit_fences
from segmentry.operators.projection import nan_to_null
from segmentry.operators.scaling import fit_standard
from segmentry.presets import (
    AREA,
    BATHROOMS,
    BEDROOMS,
    LAND_USE,
    LAND_USE_CODE,
    LOT,
    PARCEL,
    ROW_ID,
    SINGLE_UNIT_LAND_USES,
    TINY_HOME_AREA,
    UNITS,
    VALUE,
)
from segmentry.session import run_concurrently
from segmentry.sources.catalog import load_table, load_tables
from segmentry.sources.literal import literal_table
from segmentry.sources.schemas import LAND_USES, ROLL
from segmentry.sources.scratch import materialize
from segmentry.sources.store import Target

Z_SCORE_NAMES = {AREA: "area_z", LOT: "lot_z", VALUE: "value_z"}


def single_unit_rules(df: DataFrame) -> dict[str, Column]:
    """Map each rule name to a predicate that is true for properties that pass the rule."""

    def exceeds(name: str, threshold: float) -> Column:
        return is_present(df, name) & (col(name) > threshold)

    return {
        "land_use": is_present(df, LAND_USE_CODE)
        & col(LAND_USE_CODE).isin(*SINGLE_UNIT_LAND_USES),
        "bedrooms": exceeds(BEDROOMS, 0),
        "bathrooms": exceeds(BATHROOMS, 0),
        "units": ~exceeds(UNITS, 1),
        "area": exceeds(AREA, TINY_HOME_AREA),
    }


def filter_single_unit(df: DataFrame) -> DataFrame:
    """Return the properties that pass every single-unit rule."""
    return df.filter(reduce(and_, single_unit_rules(df).values()))


def single_unit_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count listings by land use and the first single-unit rule they fail, if any."""
    roll_df = load_table(spark, source, ROLL)
    failures = (
        when(~predicate, rule) for rule, predicate in single_unit_rules(roll_df).items()
    )
    return roll_df.groupBy(
        LAND_USE_CODE, coalesce(*failures, lit("kept")).alias("verdict")
    ).agg(
        count("*").alias("n_rows"),
        count_if(~is_present(roll_df, UNITS)).alias("n_units_unknown"),
    )


def land_use_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count single-unit homes by land-use description, in descending order of count."""
    roll_df, land_uses_df = load_tables(spark, source, [ROLL, LAND_USES])
    homes_df = join_lookups(
        filter_single_unit(roll_df).select(LAND_USE_CODE), [land_uses_df]
    )
    ranked_df = add_sort_position(value_counts(homes_df, LAND_USE))
    return ranked_df.withColumn("sort_position", F.col("sort_position").cast("int"))


def single_unit_feature_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Prepare single-unit homes for clustering: drop upper outliers, impute and standardize.

    Each step is fitted on the output of the previous step. Writes ``features``, the fitted
    ``statistics`` and the ``row_counts`` after each step.
    """
    features = list(Z_SCORE_NAMES)
    roll_df = load_table(spark, source, ROLL)
    homes_df = materialize(
        nan_to_null(filter_single_unit(roll_df), [ROW_ID, PARCEL, *features])
    )
    fences = fit_fences(homes_df, features)
    inliers_df = homes_df.filter(fences.is_within(homes_df))
    imputer = fit_imputer(inliers_df, median=features)
    imputed_df = imputer.transform(inliers_df)
    scaler, n_listings, (n_homes, n_inliers) = run_concurrently(
        spark,
        lambda: fit_standard(imputed_df, features),
        roll_df.count,
        homes_df.agg(count("*"), count_if(fences.is_within(homes_df))).first,
    )

    statistics = [
        (
            name,
            fences.bound(name),
            imputer.fills[name],
            scaler.means[name],
            scaler.stds[name],
        )
        for name in features
    ]
    row_counts = [
        (1, "listed", n_listings),
        (2, "single_unit", n_homes),
        (3, "within_fences", n_inliers),
        (4, "filled", n_inliers),
        (5, "standardized", n_inliers),
    ]
    return Target(spark, target).write_all(
        features=scaler.transform(imputed_df).withColumnsRenamed(Z_SCORE_NAMES),
        statistics=literal_table(
            spark,
            statistics,
            "feature string, fence double, median double, mean double, std double",
        ),
        row_counts=literal_table(
            spark, row_counts, "step_no int, step string, n_rows bigint"
        ),
    )["features"]
