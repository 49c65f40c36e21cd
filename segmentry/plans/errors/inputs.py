"""Shared inputs for the error jobs: sold parcels and the geographic keys used for grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.functions.scalars import truncate_to_integer
from segmentry.operators.filters import filter_not_null
from segmentry.plans.parcels.acquisition import (
    load_sold_parcels,
    first_geocoded_listings,
)
from segmentry.presets import COUNTIES, COUNTY_CODE, ERROR, PARCEL, ZIP_CODE


def load_parcel_errors(
    spark: SparkSession, source: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Load one row per sold parcel with ``county``, ``zip``, the error and the given measures."""
    return load_sold_parcels(spark, source, [COUNTY_CODE, ZIP_CODE, *measures]).select(
        PARCEL,
        COUNTIES.label(col(COUNTY_CODE)).alias("county"),
        truncate_to_integer(col(ZIP_CODE)).alias("zip"),
        ERROR,
        *measures,
    )


def parcel_zips(roll_df: DataFrame) -> DataFrame:
    """Return the ``zip`` of each geocoded parcel, dropping parcels where it is null."""
    listings_df = first_geocoded_listings(roll_df, [ZIP_CODE])
    zips_df = listings_df.select(
        PARCEL, truncate_to_integer(col(ZIP_CODE)).alias("zip")
    )
    return filter_not_null(zips_df, ["zip"])
