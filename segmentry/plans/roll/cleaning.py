"""Handle missing values and outliers in the property roll, and split it for modelling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.functions.columns import double, missing_count, missing_column_names
from segmentry.operators.imputation import fit_imputer
from segmentry.operators.missing import fit_sparsity_filter
from segmentry.operators.outliers import fence_report, fit_fences
from segmentry.operators.projection import nan_to_null, union_tables
from segmentry.operators.splitting import SPLIT, stable_split
from segmentry.plans.outputs import write_splits
from segmentry.presets import (
    AREA,
    LOT,
    PARCEL,
    PROPERTY_MEASURES,
    ROW_ID,
    UNITS,
    VALUE,
    ZIP_CODE,
    ZONING,
)
from segmentry.sources.catalog import load_table
from segmentry.sources.literal import literal_table
from segmentry.sources.schemas import ROLL
from segmentry.sources.store import Target

COMPARED_FILL_PERCENTS = (50, 60)
COMPARED_MULTIPLIERS = (1.5, 3)


def sparse_column_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Report which columns would be retained at completeness thresholds of 50% and 60%."""
    sparsity_filter = fit_sparsity_filter(
        load_table(spark, source, ROLL), exempt=[ROW_ID]
    )
    decision_dfs = (
        replace(sparsity_filter, column_proportion=percent / 100)
        .report(spark)
        .withColumn("required_percent", lit(percent))
        for percent in COMPARED_FILL_PERCENTS
    )
    return union_tables(*decision_dfs).select(
        "column_name", "required_percent", "n_values", "threshold", "is_kept"
    )


def prune_raw_properties(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    column_proportion: float = 0.6,
    row_proportion: float = 0.75,
) -> DataFrame:
    """Drop sparse columns and then sparse rows, and list each remaining row's missing columns.

    Writes ``pruned_roll``, ``column_decisions`` and ``dropped``, which holds the names of the
    dropped columns and the number of dropped rows.
    """
    roll_df = load_table(spark, source, ROLL)
    sparsity_filter = fit_sparsity_filter(
        roll_df, column_proportion, row_proportion, exempt=[ROW_ID]
    )
    output = Target(spark, target)
    pruned_df = output.write_all(
        pruned_roll=nan_to_null(sparsity_filter.transform(roll_df)),
        column_decisions=sparsity_filter.report(spark),
    )["pruned_roll"]
    drop_summary = [
        (sparsity_filter.dropped, sparsity_filter.n_rows - pruned_df.count())
    ]
    output.write(
        "dropped",
        literal_table(spark, drop_summary, "columns array<string>, n_rows bigint"),
    )
    return pruned_df.select(
        ROW_ID,
        PARCEL,
        lit(len(sparsity_filter.kept)).alias("n_kept_columns"),
        missing_column_names(pruned_df, sparsity_filter.kept).alias("missing_columns"),
    )


def impute_properties(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Impute six columns with per-column strategies and count the imputed values in each row.

    Writes ``filled_roll``, the ``fills`` report and the ``imputer`` model.
    """
    roll_df = nan_to_null(load_table(spark, source, ROLL))
    imputer = fit_imputer(
        roll_df,
        constant={UNITS: 1.0},
        mean=[VALUE],
        median=[AREA, LOT],
        mode=[ZIP_CODE, ZONING],
    )
    imputable_columns = [
        name for name, value in imputer.fills.items() if value is not None
    ]
    imputed_df = imputer.transform(
        roll_df.withColumn("n_filled", missing_count(roll_df, imputable_columns))
    )
    output = Target(spark, target)
    output.save("imputer", imputer)
    written_tables = output.write_all(
        filled_roll=imputed_df, fills=imputer.report(spark)
    )
    return written_tables["filled_roll"].select(ROW_ID, *imputer.fills, "n_filled")


def property_iqr_fences(spark: SparkSession, source: str) -> DataFrame:
    """Compute each measure's upper IQR fence and outlier count at multipliers 1.5 and 3."""
    return fence_report(
        load_table(spark, source, ROLL), PROPERTY_MEASURES, COMPARED_MULTIPLIERS
    )


def approx_outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Score lot size and assessed value against IQR fences from one-pass approximate quartiles."""
    listings_df = nan_to_null(load_table(spark, source, ROLL), [ROW_ID, LOT, VALUE])
    fences = fit_fences(listings_df, [LOT, VALUE], exact=False)
    bounds = {
        "lot_fence": double(fences.bound(LOT)),
        "value_fence": double(fences.bound(VALUE)),
    }
    return fences.transform(listings_df.withColumns(bounds))


def stable_parcel_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the roll about 68/17/15 by parcel, keeping assignments stable as the roll grows.

    Writes ``splits`` and ``split_shapes``.
    """
    split_df = stable_split(nan_to_null(load_table(spark, source, ROLL)), [PARCEL])
    return write_splits(Target(spark, target), split_df).select(ROW_ID, PARCEL, SPLIT)
