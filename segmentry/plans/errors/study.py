"""End-to-end error analysis, with statistics computed on the train split only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from segmentry.functions.columns import double
from segmentry.functions.scalars import truncate_to_integer
from segmentry.operators.aggregates import global_mean, group_mean, row_value_counts
from segmentry.operators.boxes import box_stats_by_each
from segmentry.operators.joins import join_lookup
from segmentry.operators.significance import pearson_test
from segmentry.operators.splitting import SPLIT, separate_splits, split_three_way
from segmentry.plans.outputs import write_splits
from segmentry.plans.parcels.acquisition import load_acquired
from segmentry.plans.parcels.preparation import COUNTY, PreparedParcels, prepare_parcels
from segmentry.presets import AREA, COUNTY_CODE, ERROR, PARCEL, ZIP_CODE
from segmentry.session import run_concurrently
from segmentry.sources.store import Target

_STUDY_COLUMNS = (PARCEL, COUNTY, AREA, ERROR, ZIP_CODE)


def explore_properties(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Prepare the parcels, drop incomplete rows, split the rest and analyze the train split.

    Returns the parcels of all splits, enriched with the relevant train statistics. Writes
    ``splits`` and ``split_shapes`` and, for the train split, ``fips_counts``, ``county_boxes``,
    ``zip_boxes``, ``zip_means`` and the ``area_correlation`` test.
    """
    output = Target(spark, target)
    parcels_df = _complete_parcels(prepare_parcels(load_acquired(spark, source)))
    split_df = write_splits(
        output, split_three_way(parcels_df, [PARCEL], store_draws=True)
    )
    train_df = separate_splits(split_df).train

    def write_zip_means() -> tuple[Column, DataFrame]:
        overall_mean = double(global_mean(train_df, ERROR))
        by_zip_df = group_mean(train_df, [ZIP_CODE], [ERROR]).withColumn(
            "overall_mean", overall_mean
        )
        return overall_mean, output.write("zip_means", by_zip_df)

    def write_boxplot_stats() -> None:
        by_county_df, by_zip_df = box_stats_by_each(train_df, ERROR, [COUNTY, ZIP_CODE])
        output.write_all(county_boxes=by_county_df, zip_boxes=by_zip_df)

    (train_mean, zip_means_df), correlation, *_ = run_concurrently(
        spark,
        write_zip_means,
        lambda: output.write(
            "area_correlation", pearson_test(train_df, AREA, ERROR)
        ).first(),
        lambda: output.write("fips_counts", row_value_counts(train_df, [COUNTY_CODE])),
        write_boxplot_stats,
    )
    study_df = split_df.select(*_STUDY_COLUMNS, SPLIT, train_mean.alias("train_mean"))
    zip_lookup_df = zip_means_df.select(
        ZIP_CODE, col(f"mean_{ERROR}").alias("zip_train_mean")
    )
    return join_lookup(study_df, zip_lookup_df, [ZIP_CODE]).withColumns(
        {"train_r": double(correlation.r), "train_p": double(correlation.p_value)}
    )


def _complete_parcels(prepared: PreparedParcels) -> DataFrame:
    """Return complete rows with integer zip codes, retaining the study columns even if pruned."""
    complete_df = prepared.rows.filter(prepared.is_complete)
    return complete_df.select(
        *dict.fromkeys([*prepared.columns, *_STUDY_COLUMNS])
    ).withColumn(ZIP_CODE, truncate_to_integer(col(ZIP_CODE)))
