"""Cluster listings by geographic coordinates."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.clustering.kmeans import KMeansSettings, fit_kmeans_by_group
from segmentry.operators.clustering.model import CLUSTER
from segmentry.operators.clustering.reports import predict_by_group
from segmentry.operators.encoding import add_bands
from segmentry.presets import (
    COORDINATES,
    COUNTIES,
    COUNTY_CODE,
    N_CLUSTERS,
    PARCEL,
    ROW_ID,
)
from segmentry.sources.catalog import load_table
from segmentry.sources.literal import literal_table
from segmentry.sources.schemas import ROLL
from segmentry.sources.store import Target

_CENTRES_SCHEMA = (
    "county string, cluster int, centre_latitude double, centre_longitude double, "
    "n_rows bigint, n_county bigint"
)


def county_location_clusters(
    spark: SparkSession, source: str, target: str | None = None, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Find neighbourhood centres by fitting a separate k-means model for each county.

    Writes ``centres`` and ``listing_clusters`` (each listing's county and cluster).
    """
    listings_df = add_bands(
        load_table(spark, source, ROLL), COUNTY_CODE, COUNTIES, "county"
    )
    settings = KMeansSettings(row_key=ROW_ID)
    models = fit_kmeans_by_group(
        listings_df, COORDINATES, k, "county", COUNTIES.labels, settings
    )
    centre_rows = [
        (county, cluster, *centre, size, model.n_rows)
        for county, model in models.items()
        for cluster, (centre, size) in enumerate(zip(model.centres, model.sizes))
        if size
    ]
    clustered_df = predict_by_group(listings_df, "county", models)
    return Target(spark, target).write_all(
        listing_clusters=clustered_df.select(ROW_ID, PARCEL, "county", CLUSTER),
        centres=literal_table(spark, centre_rows, _CENTRES_SCHEMA),
    )["centres"]
