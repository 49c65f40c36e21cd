"""Deduplicated sales history, bucketed for efficient lookup of a batch's latest sales.

Most parcels have only a few sales, which are bucketed by parcel. A timeshare parcel can account
for a large share of all sales and skew its bucket. Once a batch identifies a parcel as a hot key,
its sales are distributed across all buckets by a hash of parcel and error instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from segmentry.operators.joins import join_lookup
from segmentry.operators.projection import nan_to_null
from segmentry.plans.parcels.acquisition import distinct_sales, latest_sales_by_cutoff
from segmentry.presets import ERROR, PARCEL, SALE_DATE
from segmentry.session import run_concurrently
from segmentry.sources.buckets import BucketedTable
from segmentry.sources.schemas import SCHEMAS, TRANSACTIONS

# A parcel with more transactions than this in a single batch is treated as a hot key.
HOT_KEY_TRANSACTION_THRESHOLD = 1000


class SalesHistory:
    """Incremental store of the latest sale date per parcel and error, built in numbered batches."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sale_schema = SCHEMAS[TRANSACTIONS]
        key_schema = StructType([sale_schema[PARCEL]])
        hashed_schema = StructType([*sale_schema, StructField("sale_hash", LongType())])
        self.spark = spark
        self._busy = BucketedTable(
            spark, f"{location}/busy", key_schema, [PARCEL], _deduplicate_parcels
        )
        self._few = BucketedTable(
            spark, f"{location}/few", sale_schema, [PARCEL], distinct_sales
        )
        self._many = BucketedTable(
            spark, f"{location}/many", hashed_schema, ["sale_hash"], _deduplicate_sales
        )

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write one batch. Reusing the latest batch ID overwrites that batch."""
        counts_df = batch_df.groupBy(PARCEL).count()
        batch_hot_keys_df = self._busy.add(
            batch_id, counts_df.filter(col("count") > HOT_KEY_TRANSACTION_THRESHOLD)
        )
        hot_keys_df = self._busy.read().withColumn("is_busy", lit(True))
        flagged_df = join_lookup(nan_to_null(batch_df), hot_keys_df, [PARCEL])
        self._few.add(batch_id, flagged_df.filter("is_busy IS NULL"))
        hot_key_sales_df = self._few.matching(batch_hot_keys_df).unionByName(
            flagged_df.filter("is_busy").drop("is_busy")
        )
        self._many.add(
            batch_id, hot_key_sales_df.withColumn("sale_hash", xxhash64(PARCEL, ERROR))
        )

    def last_sales(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return each parcel's latest sale as of the cutoff.

        If ``keys_df`` is given, the result covers at least its parcels and may include others.
        """
        sales_df, hot_keys_df = run_concurrently(
            self.spark,
            lambda: self._few.matching(keys_df),
            lambda: self._busy.matching(keys_df),
        )
        if hot_keys_df.isEmpty():
            return latest_sales_by_cutoff(sales_df)
        non_skewed_df = latest_sales_by_cutoff(
            sales_df.join(hot_keys_df, PARCEL, "left_anti")
        )
        return non_skewed_df.unionByName(
            latest_sales_by_cutoff(self._many.read().drop("sale_hash"))
        )


def _deduplicate_parcels(parcels: DataFrame) -> DataFrame:
    return parcels.distinct()


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_hash", PARCEL, ERROR).agg(
        F.max(SALE_DATE).alias(SALE_DATE)
    )
