"""Sold parcel datasets for exploration and modeling. Both jobs hold out the same parcels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.operators.encoding import OneHotEncoding, add_bands
from segmentry.operators.scaling import fit_min_max
from segmentry.operators.splitting import SPLIT, TRAIN, separate_splits, split_three_way
from segmentry.plans.outputs import write_splits, write_train_only
from segmentry.plans.parcels.acquisition import load_acquired, load_sold_parcels
from segmentry.presets import (
    COUNTIES,
    COUNTY_CODE,
    ERROR,
    PARCEL,
    PROPERTY_MEASURES,
    SALE_DATE,
)
from segmentry.sources.scratch import materialize
from segmentry.sources.store import Target

COUNTY_FLAGS = ("is_orange", "is_ventura")


def property_exploration_data(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the working table's train split for analysis, holding out validation and test rows.

    Writes ``train`` and ``split_shapes``, and returns every parcel with an ``in_train`` flag.
    """
    split_df = split_three_way(materialize(load_acquired(spark, source)), [PARCEL])
    write_train_only(Target(spark, target), split_df)
    return split_df.select(
        PARCEL, ERROR, SALE_DATE, (col(SPLIT) == TRAIN).alias("in_train")
    )


def property_modeling_data(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    features: Sequence[str] = PROPERTY_MEASURES,
    scale: bool = True,
) -> DataFrame:
    """One-hot encode the county, split the data and min-max scale features with train statistics.

    Writes ``splits``, ``split_shapes`` and, if ``scale`` is set, the ``scaler`` model.
    """
    parcels_df = load_sold_parcels(
        spark, source, list(dict.fromkeys([*features, COUNTY_CODE]))
    )
    encoded_df = (
        parcels_df.transform(add_bands, COUNTY_CODE, COUNTIES, "county")
        .transform(
            OneHotEncoding("county", list(COUNTIES.labels)).transform, COUNTY_FLAGS
        )
        .select(PARCEL, ERROR, *features, *COUNTY_FLAGS)
    )
    split_df = split_three_way(materialize(encoded_df), [PARCEL])
    output = Target(spark, target)
    if scale:
        scaler = fit_min_max(separate_splits(split_df).train, features)
        output.save("scaler", scaler)
        split_df = scaler.transform(split_df, "_scaled")
    return write_splits(output, split_df)
