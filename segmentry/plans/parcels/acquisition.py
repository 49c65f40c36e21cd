"""Build the working table: one row per geocoded, sold parcel with its latest estimate error.

Listings and transactions are each deduplicated to one row per parcel before the join. Skewed
parcel keys are therefore reduced by map-side aggregation, and the join reuses the partitioning of
those aggregations.

This is still the most expensive step of every job on sold parcels. To compute it only once, run
``acquire_properties`` and pass ``acquired:<its target>`` as the source of the other jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, desc
from pyspark.sql.types import StructType

from segmentry.operators.aggregates import dedup_by_key, group_max
from segmentry.operators.filters import filter_dates, filter_not_null
from segmentry.operators.joins import join_aggregated, join_lookups
from segmentry.operators.profile import value_and_missing_counts, summarize
from segmentry.operators.projection import nan_to_null
from segmentry.presets import (
    AREA_CODES,
    COORDINATES,
    ERROR,
    LAST_DAY,
    PARCEL,
    ROW_ID,
    SALE_DATE,
)
from segmentry.sources.catalog import load_tables
from segmentry.sources.schemas import (
    LOOKUPS,
    ROLL,
    SCHEMAS,
    TRANSACTIONS,
    conform_to_schema,
)
from segmentry.sources.scratch import ensure_materialized
from segmentry.sources.snapshot import cached_table
from segmentry.sources.store import Target

ACQUIRED_SOURCE = "acquired:"

LISTING_COLUMNS = [name for name in SCHEMAS[ROLL].names if name not in (ROW_ID, PARCEL)]

ACQUIRED_SCHEMA = StructType(
    [
        *(SCHEMAS[ROLL][name] for name in (PARCEL, *LISTING_COLUMNS)),
        *(SCHEMAS[TRANSACTIONS][name] for name in (ERROR, SALE_DATE)),
        *(SCHEMAS[lookup][description] for lookup, (_, description) in LOOKUPS.items()),
    ]
)


def first_geocoded_listings(roll_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from each parcel's first listing that has both coordinates."""
    geocoded_df = nan_to_null(
        filter_not_null(roll_df, COORDINATES), [ROW_ID, PARCEL, *columns]
    )
    return dedup_by_key(geocoded_df, [PARCEL], [asc(ROW_ID)]).drop(ROW_ID)


def distinct_sales(transactions: DataFrame) -> DataFrame:
    """Deduplicate transactions by parcel and error, keeping the latest sale date.

    Transactions have no ID, so rows with the same parcel and error are treated as one sale.
    """
    return group_max(transactions, [PARCEL, ERROR], SALE_DATE)


def latest_sales_by_cutoff(sales_df: DataFrame) -> DataFrame:
    """Return each parcel's latest distinct sale as of the end of the study year.

    Ties are broken by the lowest error. The cutoff applies to a sale's latest date, so a sale that
    is recorded again after the cutoff is excluded.
    """
    eligible_df = filter_dates(sales_df, SALE_DATE, until=LAST_DAY)
    return dedup_by_key(eligible_df, [PARCEL], [desc(SALE_DATE), asc_nulls_last(ERROR)])


def sold_parcels(
    roll_df: DataFrame, transactions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per geocoded, sold parcel with the given columns, error and sale date."""
    latest_sales_df = latest_sales_by_cutoff(distinct_sales(transactions))
    return join_aggregated(
        first_geocoded_listings(roll_df, columns), latest_sales_df, [PARCEL]
    )


def load_sold_parcels(
    spark: SparkSession, source: str, columns: Sequence[str]
) -> DataFrame:
    """Load ``sold_parcels`` from the source tables or from a persisted working table."""
    if source.startswith(ACQUIRED_SOURCE):
        return load_acquired(spark, source).select(PARCEL, *columns, ERROR, SALE_DATE)
    return sold_parcels(*load_tables(spark, source, [ROLL, TRANSACTIONS]), columns)


def load_acquired(spark: SparkSession, source: str) -> DataFrame:
    """Load sold parcels with all listing columns and descriptions from the seven lookup tables."""
    if source.startswith(ACQUIRED_SOURCE):
        stored_df = Target(spark, source.removeprefix(ACQUIRED_SOURCE)).read(
            "properties"
        )
        return conform_to_schema(stored_df, ACQUIRED_SCHEMA, "The stored working table")
    roll_df, transactions, *lookup_dfs = load_tables(
        spark, source, [ROLL, TRANSACTIONS, *LOOKUPS]
    )
    return join_lookups(
        sold_parcels(roll_df, transactions, LISTING_COLUMNS), lookup_dfs
    )


def acquire_properties(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the working table of sold parcels, with last estimate error and code descriptions.

    Stores it as ``properties``.
    """
    return Target(spark, target).write("properties", load_acquired(spark, source))


def property_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    refresh: bool = False
) -> DataFrame:
    """Read the working table from a CSV snapshot, creating the snapshot if it does not exist.

    Writes ``property_snapshot``. Once it exists, the sources are read only if ``refresh`` is set.
    CSV does not distinguish empty strings from nulls, so both are read back as null.
    """
    return cached_table(
        spark,
        Target(spark, target).location("property_snapshot"),
        lambda: load_acquired(spark, source),
        ACQUIRED_SCHEMA,
        refresh=refresh,
        file_format="csv",
    )


def summarize_properties(spark: SparkSession, source: str) -> DataFrame:
    """Report shape, types and descriptive statistics for every column of the working table."""
    return summarize(ensure_materialized(load_acquired(spark, source))).drop(
        "column_no"
    )


def acquired_counts_and_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Profile the uncleaned working table: code and description frequencies, and missing values."""
    categorical_cols = [
        name for name in ACQUIRED_SCHEMA.names if name.endswith(("typeid", "desc"))
    ]
    return value_and_missing_counts(
        load_acquired(spark, source), [*AREA_CODES, *categorical_cols]
    )
