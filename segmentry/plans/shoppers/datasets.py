"""Split, impute, encode and scale shopper data for analysis and modelling.

All jobs that split the data use the same holdout sets, except for the stratified split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.functions.columns import missing_count
from segmentry.operators.encoding import binary_flag, indicator_levels, one_hot_array
from segmentry.operators.imputation import fit_imputer
from segmentry.operators.scaling import fit_min_max, fit_standard
from segmentry.operators.splitting import (
    SPLIT,
    TRAIN,
    separate_splits,
    split_three_way,
    stratified_split,
)
from segmentry.plans.outputs import write_splits, write_train_only
from segmentry.presets import CUSTOMER, FEMALE, GENDER, SHOPPER_MEASURES
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target


def load_split_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Load the shoppers with the ``split`` assignment shared across shopper analyses."""
    return split_three_way(load_table(spark, source, SHOPPERS), [CUSTOMER])


def shopper_exploration_data(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write only the training split for exploratory analysis, holding out the other rows.

    Writes ``train`` and ``split_shapes``, and returns all shoppers with an ``in_train`` flag.
    """
    split_df = load_split_shoppers(spark, source)
    write_train_only(Target(spark, target), split_df)
    return split_df.withColumn("in_train", col(SPLIT) == TRAIN).drop(SPLIT)


def shopper_modeling_data(
    spark: SparkSession, source: str, target: str | None = None, *, scale: bool = True
) -> DataFrame:
    """Encode gender, split three ways and min-max scale the measures using training statistics.

    Writes ``splits``, ``split_shapes`` and, if ``scale`` is true, the ``scaler`` model.
    """
    split_df = binary_flag(
        load_split_shoppers(spark, source), GENDER, FEMALE, "is_female"
    )
    output = Target(spark, target)
    if scale:
        scaler = fit_min_max(separate_splits(split_df).train, SHOPPER_MEASURES)
        output.save("scaler", scaler)
        split_df = scaler.transform(split_df, "_scaled")
    return write_splits(output, split_df)


def impute_shoppers_from_train(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the shoppers and impute missing values with the training medians and gender mode.

    Writes ``splits``, ``split_shapes``, the ``fills`` report and the ``imputer`` model.
    """
    split_df = load_split_shoppers(spark, source)
    imputer = fit_imputer(
        separate_splits(split_df).train, median=SHOPPER_MEASURES, mode=[GENDER]
    )
    n_missing = missing_count(split_df, imputer.fills).alias("n_gaps")
    imputed_df = imputer.transform(
        split_df.select(CUSTOMER, SPLIT, GENDER, *SHOPPER_MEASURES, n_missing)
    )
    output = Target(spark, target)
    output.save("imputer", imputer)
    output.write("fills", imputer.report(spark))
    return write_splits(output, imputed_df)


def stratified_split_shoppers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    stratify_by: str = "spending_score",
) -> DataFrame:
    """Split the shoppers, preserving the distribution of ``stratify_by`` in each split.

    Writes ``splits`` and ``split_shapes``.
    """
    split_df = stratified_split(
        load_table(spark, source, SHOPPERS), [CUSTOMER], stratify_by
    )
    written_df = write_splits(Target(spark, target), split_df)
    return written_df.select(CUSTOMER, stratify_by, "n_stratum", SPLIT)


def one_hot_shoppers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """One-hot encode gender, inferring its levels from the data and dropping the first.

    The indicators are stored in one array column, because levels that differ only in case would
    collide as column names. Writes ``encoded_shoppers`` and ``indicator_names``, which can be
    reused to encode new data.
    """
    shoppers_df = load_table(spark, source, SHOPPERS).select(CUSTOMER, GENDER)
    output = Target(spark, target)
    levels_df = output.write("indicator_names", indicator_levels(shoppers_df, GENDER))
    return output.write("encoded_shoppers", one_hot_array(shoppers_df, levels_df))


def standard_scale_shoppers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Standardize age, income and spending score to z-scores.

    Writes the means and standard deviations as the ``statistics`` report and the ``scaler`` model.
    """
    shoppers_df = load_table(spark, source, SHOPPERS)
    scaler = fit_standard(shoppers_df, SHOPPER_MEASURES)
    output = Target(spark, target)
    output.save("scaler", scaler)
    output.write("statistics", scaler.report(spark))
    return scaler.transform(shoppers_df, "_z").drop(GENDER, *SHOPPER_MEASURES)
