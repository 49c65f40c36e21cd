"""Streaming jobs for property sale transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnull,
    lit,
    trunc,
    when,
)

from segmentry.operators.encoding import add_bands
from segmentry.operators.filters import filter_dates, filter_not_null
from segmentry.operators.joins import join_lookup, join_lookups
from segmentry.operators.outliers import TukeyFences, fit_fences
from segmentry.operators.projection import nan_to_null, union_tables
from segmentry.plans.errors.inputs import parcel_zips
from segmentry.plans.parcels.acquisition import first_geocoded_listings
from segmentry.plans.parcels.transactions import in_study_year
from segmentry.presets import (
    AREA,
    COUNTIES,
    COUNTY_CODE,
    ERROR,
    LAND_USE,
    LAND_USE_CODE,
    LAST_DAY,
    PARCEL,
    SALE_DATE,
    ZIP_CODE,
)
from segmentry.session import run_concurrently
from segmentry.sources.batches import BatchTable
from segmentry.sources.buckets import KeyedTable, bucketed_copy
from segmentry.sources.catalog import load_table, load_tables
from segmentry.sources.schemas import LAND_USES, ROLL, SCHEMAS, TRANSACTIONS
from segmentry.sources.scratch import cached
from segmentry.sources.store import Target
from segmentry.streaming.runner import AppendOnlyTable, run_queries

_ENRICHED_SCHEMA = (
    f"{PARCEL} bigint, {ERROR} double, {SALE_DATE} date, status string, county string, "
    f"{ZIP_CODE} double, {AREA} double, {LAND_USE} string"
)
_ZIP_MONTH_SCHEMA = "zip bigint, month_start date, n_transactions bigint, error_sum double, mean_logerror double"


def stream_latest_transactions(
    transactions: DataFrame, target: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Maintain the latest transaction in the study year for each parcel.

    Each micro-batch is upserted into ``latest_transactions``. A late-arriving row with an older
    date never overwrites a newer one.
    """
    out = Target(transactions.sparkSession, target)
    latest = KeyedTable(
        out.spark,
        out.location("latest_transactions"),
        SCHEMAS[TRANSACTIONS],
        keys=[PARCEL],
        precedence=[desc(SALE_DATE), asc_nulls_last(ERROR)],
    )
    updates = nan_to_null(in_study_year(transactions))
    upserts = updates.writeStream.foreachBatch(
        lambda df, batch_id: latest.upsert(batch_id, df)
    )
    run_queries(out, every, latest_transactions=upserts)
    return latest.read()


def stream_enrich_transactions(
    transactions: DataFrame,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Enrich each transaction with county, zip, floor area, land use and a validation status.

    Rows with status ``ok`` are appended to ``enriched`` and the rest to ``quarantine``. Returns
    their union. The properties table is read and bucketed once, so only micro-batches are shuffled.
    """
    spark = transactions.sparkSession
    out = Target(spark, target)
    enriched = BatchTable(spark, out.location("enriched"), _ENRICHED_SCHEMA)
    quarantine = BatchTable(spark, out.location("quarantine"), _ENRICHED_SCHEMA)
    attributes = _property_attributes(*load_tables(spark, source, [ROLL, LAND_USES]))
    properties = bucketed_copy(attributes, [PARCEL])
    status = (
        when(isnull("is_listed"), "no_property")
        .when(isnull(SALE_DATE), "no_date")
        .when(col(SALE_DATE) > LAST_DAY, "after_cutoff")
        .otherwise("ok")
    )

    def route_rows(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(properties.matching(batch)) as lookup,
            cached(
                join_lookup(batch, lookup, [PARCEL]).withColumn("status", status)
            ) as joined,
        ):
            run_concurrently(
                spark,
                lambda: enriched.put(batch_id, joined.filter("status = 'ok'")),
                lambda: quarantine.put(batch_id, joined.filter("status != 'ok'")),
            )

    run_queries(
        out,
        every,
        enriched=nan_to_null(transactions).writeStream.foreachBatch(route_rows),
    )
    return enriched.read().union(quarantine.read())


def _property_attributes(properties: DataFrame, land_uses: DataFrame) -> DataFrame:
    listings = first_geocoded_listings(
        properties, [COUNTY_CODE, ZIP_CODE, AREA, LAND_USE_CODE]
    )
    enriched = join_lookups(
        add_bands(listings, COUNTY_CODE, COUNTIES, "county"), [land_uses]
    )
    return enriched.drop(COUNTY_CODE, LAND_USE_CODE).withColumn("is_listed", lit(True))


def stream_zip_mean_error(
    transactions: DataFrame,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track the mean error by zip code and sale month.

    Each micro-batch is pre-aggregated by parcel and month before the join to the properties table,
    so parcels with many sales do not skew the join. Its sums are then merged with the previous
    totals, so each batch of ``zip_month_errors`` contains the full cumulative result.
    """
    spark = transactions.sparkSession
    out = Target(spark, target)
    totals = BatchTable(spark, out.location("zip_month_errors"), _ZIP_MONTH_SCHEMA)
    zips = bucketed_copy(parcel_zips(load_table(spark, source, ROLL)), [PARCEL])

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        per_parcel = batch.groupBy(
            PARCEL, trunc(SALE_DATE, "month").alias("month_start")
        ).agg(count("*").alias("n_transactions"), F.sum(ERROR).alias("error_sum"))
        with_zip = per_parcel.join(zips.matching(batch).hint("shuffle_hash"), PARCEL)
        previous_totals = totals.batch(totals.last_number(before=batch_id))
        merged = (
            union_tables(with_zip, previous_totals)
            .groupBy("zip", "month_start")
            .agg(*(F.sum(name).alias(name) for name in ("n_transactions", "error_sum")))
        )
        totals.put(
            batch_id,
            merged.selectExpr("*", "error_sum / n_transactions AS mean_logerror"),
        )

    valid_df = filter_not_null(transactions, [SALE_DATE, ERROR])
    run_queries(
        out, every, zip_month_errors=valid_df.writeStream.foreachBatch(update_totals)
    )
    return totals.batch(totals.last_number()).drop("error_sum")


def stream_error_outliers(
    transactions: DataFrame,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Flag incoming transactions whose error exceeds the upper Tukey fence.

    The ``fence`` is fitted on the source's transactions up to the end of the study year, saved on
    the first run and reused on later runs. Flagged rows are appended to ``outliers``.
    """
    out = Target(transactions.sparkSession, target)
    if not out.has("fence"):
        source_transactions = load_table(out.spark, source, TRANSACTIONS)
        history = filter_dates(source_transactions, SALE_DATE, until=LAST_DAY)
        out.save("fence", fit_fences(history, [ERROR]))
    flagged = out.load("fence", TukeyFences).rows_above(transactions, ERROR)
    outliers = AppendOnlyTable(flagged, out.location("outliers"))
    run_queries(out, every, outliers=outliers.writer())
    return outliers.read()
