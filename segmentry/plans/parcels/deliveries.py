"""Incrementally update the sold parcels table from deliveries (batches) of transactions.

A delivery can insert a parcel, update its latest sale, or delete it by recording its only sale
again after the cutoff. Any earlier sale may become the latest as a result, so the distinct sales of
every delivery are persisted alongside the table, as are the roll's listings. All three tables are
bucketed by parcel: a merge reads only the affected buckets and never shuffles stored data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct
from pyspark.sql.types import StructType

from segmentry.operators.joins import full_outer_join, join_aggregated
from segmentry.plans.parcels.acquisition import ACQUIRED_SCHEMA, first_geocoded_listings
from segmentry.plans.parcels.sales_history import SalesHistory
from segmentry.presets import (
    COORDINATES,
    COUNTY_CODE,
    ERROR,
    PARCEL,
    SALE_DATE,
    ZIP_CODE,
)
from segmentry.session import run_concurrently
from segmentry.sources.batches import BatchTable
from segmentry.sources.buckets import BucketedTable, KeyedTable
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import ROLL, SCHEMAS, TRANSACTIONS, conform_to_schema
from segmentry.sources.scratch import cached
from segmentry.sources.store import Target

_LISTING_ATTRIBUTES = (*COORDINATES, COUNTY_CODE, ZIP_CODE)
_ATTRIBUTES = (ERROR, SALE_DATE, *_LISTING_ATTRIBUTES)
_REPORT_SCHEMA = (
    "delivery_no bigint, n_added bigint, n_changed bigint, n_removed bigint"
)


class SoldParcelStore:
    """The ``parcels`` table, its upstream ``listings`` and ``sales``, and the merge ``reports``."""

    def __init__(self, spark: SparkSession, target: str | None = None) -> None:
        self.spark = spark
        table_path = Target(spark, target).location
        parcel_schema, listing_schema = (
            StructType([ACQUIRED_SCHEMA[name] for name in (PARCEL, *columns)])
            for columns in (_ATTRIBUTES, _LISTING_ATTRIBUTES)
        )
        self.parcels = KeyedTable(spark, table_path("parcels"), parcel_schema, [PARCEL])
        self.listings = BucketedTable(
            spark, table_path("listings"), listing_schema, [PARCEL]
        )
        self.sales = SalesHistory(spark, table_path("sales"))
        self.reports = BatchTable(spark, table_path("reports"), _REPORT_SCHEMA)

    def merge(self, delivery: DataFrame, roll_df: DataFrame | None = None) -> None:
        """Merge one delivery, writing only the parcels that it inserts, updates or deletes.

        ``roll_df`` is required for the first delivery. If given, it replaces the stored listings
        and every parcel is recomputed. Otherwise only the parcels in the delivery are recomputed.

        The upsert runs last and commits the batch ID. If the merge fails before then, the table is
        unchanged and the next call overwrites any partial output written under that ID.
        """
        batch_id = self.parcels.last_number() + 1
        write_tasks = [partial(self.sales.add, batch_id, delivery)]
        if roll_df is not None:
            geocoded_df = first_geocoded_listings(roll_df, _LISTING_ATTRIBUTES)
            write_tasks.append(
                partial(self.listings.add, batch_id, geocoded_df, replace_all=True)
            )
        elif self.listings.last_number() < 0:
            raise ValueError("The first delivery needs a roll")
        run_concurrently(self.spark, *write_tasks)

        has_new_roll = self.listings.last_number() == batch_id
        key_filter_df = None if has_new_roll else delivery
        readers = self.listings.matching, self.sales.last_sales, self.parcels.matching
        listings_df, sales_df, stored_df = run_concurrently(
            self.spark, *(partial(f, key_filter_df) for f in readers)
        )
        updated_df = join_aggregated(listings_df, sales_df, [PARCEL])
        with cached(_diff_parcels(stored_df, updated_df)) as changes_df:
            report_df = changes_df.selectExpr(
                f"{batch_id}L AS delivery_no",
                "count_if(old IS NULL) AS n_added",
                "count_if(old IS NOT NULL AND new IS NOT NULL) AS n_changed",
                "count_if(new IS NULL) AS n_removed",
            )
            self.reports.put(batch_id, report_df)
            self.parcels.upsert(
                batch_id, changes_df.select(PARCEL, "new", "new.*"), isnull("new")
            )


def _diff_parcels(stored_df: DataFrame, updated_df: DataFrame) -> DataFrame:
    """Return changed parcels, with ``old`` null for inserts and ``new`` null for deletes."""
    old_df = stored_df.select(PARCEL, struct(*_ATTRIBUTES).alias("old"))
    new_df = updated_df.select(PARCEL, struct(*_ATTRIBUTES).alias("new"))
    return full_outer_join(old_df, new_df, [PARCEL]).filter("old IS DISTINCT FROM new")


def merge_new_transactions(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    delivery: str,
    refresh: bool = False,
) -> DataFrame:
    """Merge a Parquet delivery of transactions into the sold parcels table and return the table.

    Writes ``parcels``, ``listings``, ``sales`` and ``reports``. The merge is idempotent with
    respect to ``parcels``. The roll is read only for the first delivery or when ``refresh`` is set.
    """
    transactions_df = conform_to_schema(
        spark.read.parquet(delivery), SCHEMAS[TRANSACTIONS], "The delivery"
    )
    store = SoldParcelStore(spark, target)
    needs_roll = refresh or store.listings.last_number() < 0
    store.merge(
        transactions_df, load_table(spark, source, ROLL) if needs_roll else None
    )
    return store.parcels.read()
