"""Clean the acquired parcel table and derive the grouping columns for the error analysis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from segmentry.functions.columns import SchemaError, missing_count, require_columns
from segmentry.operators.encoding import OneHotEncoding, add_bands
from segmentry.operators.filters import filter_not_null
from segmentry.operators.missing import (
    SparsityFilter,
    validate_proportions,
    drop_incomplete_rows,
    fit_sparsity_filter,
)
from segmentry.operators.profile import (
    missing_patterns,
    missing_by_column,
    missing_by_row,
    null_counts,
)
from segmentry.operators.projection import drop_columns, union_tables
from segmentry.operators.splitting import DEFAULT_SPLIT_RULE
from segmentry.plans.parcels.acquisition import ACQUIRED_SCHEMA, load_acquired
from segmentry.plans.roll.single_unit import filter_single_unit
from segmentry.presets import (
    AREA,
    BATHROOM_BINS,
    BATHROOMS,
    BEDROOM_BINS,
    BEDROOMS,
    COUNTIES,
    COUNTY_CODE,
    ERROR,
    HOME_SIZES,
    LAND_USE,
    PARCEL,
    UNITS,
    UNUSED_COLUMNS,
    ZIP_CODE,
)
from segmentry.session import run_concurrently
from segmentry.sources.catalog import open_table
from segmentry.sources.literal import literal_table
from segmentry.sources.schemas import ROLL
from segmentry.sources.scratch import ensure_materialized, materialize
from segmentry.sources.store import Target

COUNTY = "county_code_bin"
COUNTY_INDICATORS = ("county_code_bin_orange_county", "county_code_bin_ventura_county")
DERIVED_COLUMNS = (
    COUNTY,
    *COUNTY_INDICATORS,
    "home_sizes",
    "total_rooms",
    "bedroom_bins",
    "bathroom_bins",
)
_DERIVATION_INPUT_COLUMNS = (COUNTY_CODE, AREA, BEDROOMS, BATHROOMS)
_REPORT_COLUMNS = (PARCEL, ERROR, ZIP_CODE)


@dataclass(frozen=True)
class PreparedParcels:
    """Prepared parcel rows and the sparsity filter fitted to them.

    ``rows`` still includes the pruned columns, so reports can use the error or zip code even if
    it was too sparse to keep. ``table`` contains only the output columns.
    """

    rows: DataFrame
    pruning: SparsityFilter

    @property
    def columns(self) -> list[str]:
        """Output column names: the retained columns followed by the derived columns."""
        return [*self.pruning.kept, *DERIVED_COLUMNS]

    @property
    def table(self) -> DataFrame:
        """The rows projected to the output columns."""
        return self.rows.select(*self.columns)

    @property
    def is_complete(self) -> Column:
        """Predicate that is true for rows with no missing values in the output columns."""
        return missing_count(self.rows, self.columns) == 0


def prepare_parcels(
    acquired_df: DataFrame,
    remove: Sequence[str] = UNUSED_COLUMNS,
    column_proportion: float = 0.5,
    row_proportion: float = 0.5,
) -> PreparedParcels:
    """Drop the ``remove`` columns, sparse columns and then sparse rows, and add derived columns."""
    require_columns(acquired_df, remove)
    validate_proportions(column_proportion, row_proportion)
    exempt_columns = [name for name in remove if name in _REPORT_COLUMNS]
    parcels_df = ensure_materialized(
        acquired_df.drop(*(name for name in remove if name not in exempt_columns))
    )
    sparsity_filter = fit_sparsity_filter(
        parcels_df, column_proportion, row_proportion, exempt=exempt_columns
    )
    _require_bin_source_columns(sparsity_filter)
    return PreparedParcels(
        derive_columns(sparsity_filter.keep_rows(parcels_df)), sparsity_filter
    )


def preview_preparation(acquired_df: DataFrame) -> PreparedParcels:
    """Summarize the default ``prepare_parcels`` output as missing-value patterns per county.

    Each pattern has its row count in ``n_rows``. Reports that only count rows and missing values
    can then use a single pass, without materializing the full table.
    """
    derived_df = derive_columns(drop_columns(acquired_df, UNUSED_COLUMNS))
    patterns_df = materialize(missing_patterns(derived_df, by=[COUNTY]))
    sparsity_filter = fit_sparsity_filter(
        patterns_df, exempt=DERIVED_COLUMNS, weight="n_rows"
    )
    _require_bin_source_columns(sparsity_filter)
    return PreparedParcels(sparsity_filter.keep_rows(patterns_df), sparsity_filter)


def _require_bin_source_columns(sparsity_filter: SparsityFilter) -> None:
    if missing_columns := [
        name for name in _DERIVATION_INPUT_COLUMNS if name not in sparsity_filter.kept
    ]:
        raise SchemaError(
            f"The bands need {missing_columns}, which were removed or too sparse to keep"
        )


def derive_columns(parcels_df: DataFrame) -> DataFrame:
    """Add the county, its one-hot indicators, the size bins and the total room count."""
    return (
        parcels_df.transform(add_bands, COUNTY_CODE, COUNTIES, COUNTY)
        .transform(
            OneHotEncoding(COUNTY, list(COUNTIES.labels)).transform, COUNTY_INDICATORS
        )
        .transform(add_bands, AREA, HOME_SIZES, "home_sizes")
        .withColumn("total_rooms", col(BEDROOMS) + col(BATHROOMS))
        .transform(add_bands, BEDROOMS, BEDROOM_BINS, "bedroom_bins")
        .transform(add_bands, BATHROOMS, BATHROOM_BINS, "bathroom_bins")
    )


def prepare_properties(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    remove: Sequence[str] = UNUSED_COLUMNS,
    column_proportion: float = 0.5,
    row_proportion: float = 0.5,
) -> DataFrame:
    """Prune the acquired table and add county, county indicators, size bins and total rooms.

    Writes ``prepared`` (the retained and derived columns) and ``column_decisions``.
    """
    prepared = prepare_parcels(
        load_acquired(spark, source), remove, column_proportion, row_proportion
    )
    Target(spark, target).write_all(
        prepared=prepared.table, column_decisions=prepared.pruning.report(spark)
    )
    return prepared.rows.select(PARCEL, ERROR, *DERIVED_COLUMNS)


def prepared_null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count nulls in each prepared column to show the impact of dropping incomplete rows."""
    prepared = preview_preparation(load_acquired(spark, source))
    return null_counts(
        prepared.rows.select(*prepared.columns, "n_rows"), weight="n_rows"
    )


def county_counts_before_after(spark: SparkSession, source: str) -> DataFrame:
    """Count prepared and complete parcels per county to reveal uneven row loss."""
    prepared = preview_preparation(load_acquired(spark, source))
    counties_df = literal_table(
        spark, [[name] for name in COUNTIES.labels], f"{COUNTY} string"
    )
    return (
        union_tables(filter_not_null(prepared.rows, [COUNTY]), counties_df)
        .groupBy(COUNTY)
        .agg(*_row_count_aggregates(prepared))
        .withColumn("kept_share", try_divide("n_complete", "n_prepared"))
    )


def _row_count_aggregates(patterns: PreparedParcels) -> list[Column]:
    """Build aggregates that sum the pattern weights into total and complete parcel counts."""
    n_rows = col("n_rows")
    return [
        zeroifnull(F.sum(n_rows)).alias("n_prepared"),
        zeroifnull(F.sum(when(patterns.is_complete, n_rows))).alias("n_complete"),
    ]


def preparation_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report row and column counts at each stage, from the property roll to the three splits."""
    roll_df = open_table(spark, source, ROLL)
    n_listings, prepared = run_concurrently(
        spark, roll_df.count, lambda: preview_preparation(load_acquired(spark, source))
    )
    n_prepared, n_complete = prepared.rows.agg(*_row_count_aggregates(prepared)).first()
    sparsity_filter = prepared.pruning
    n_columns = len(prepared.columns)
    stages = [
        ("source", n_listings, len(roll_df.columns)),
        ("acquired", sparsity_filter.n_rows, len(ACQUIRED_SCHEMA)),
        ("columns_removed", sparsity_filter.n_rows, len(sparsity_filter.n_values)),
        ("columns_pruned", sparsity_filter.n_rows, len(sparsity_filter.kept)),
        ("rows_pruned", n_prepared, len(sparsity_filter.kept)),
        ("derived", n_prepared, n_columns),
        ("complete", n_complete, n_columns),
        *(
            (split, size, n_columns)
            for split, size in DEFAULT_SPLIT_RULE.sizes(n_complete).items()
        ),
    ]
    rows = [(stage_no, *stage) for stage_no, stage in enumerate(stages, start=1)]
    return literal_table(
        spark, rows, "stage_no int, stage string, n_rows bigint, n_columns int"
    )


def clean_single_unit_homes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    remove: Sequence[str] = (),
    column_proportion: float = 0.5,
    row_proportion: float = 0.5,
) -> DataFrame:
    """Filter the acquired table to single-unit homes, then drop sparse columns and sparse rows.

    Writes ``homes``, ``complete_homes`` (those with no missing values), and missing-value reports
    by column and by row, before and after pruning.
    """
    acquired_df = load_acquired(spark, source)
    require_columns(acquired_df, remove)
    validate_proportions(column_proportion, row_proportion)
    homes_df = materialize(filter_single_unit(acquired_df))
    patterns_df = materialize(missing_patterns(homes_df))
    sparsity_filter = fit_sparsity_filter(
        patterns_df, column_proportion, row_proportion, remove, weight="n_rows"
    )
    filtered_df = sparsity_filter.keep_rows(homes_df)
    cleaned_df = filtered_df.select(*sparsity_filter.kept)
    pruned_patterns_df = sparsity_filter.keep_rows(patterns_df).select(
        *sparsity_filter.kept, "n_rows"
    )
    Target(spark, target).write_all(
        homes=cleaned_df,
        complete_homes=drop_incomplete_rows(cleaned_df),
        missing_by_column_before=missing_by_column(patterns_df, weight="n_rows"),
        missing_by_row_before=missing_by_row(patterns_df, weight="n_rows"),
        missing_by_column_after=missing_by_column(pruned_patterns_df, weight="n_rows"),
        missing_by_row_after=missing_by_row(pruned_patterns_df, weight="n_rows"),
    )
    n_missing = missing_count(filtered_df, sparsity_filter.kept)
    return filtered_df.select(
        *(PARCEL, LAND_USE, BEDROOMS, BATHROOMS, AREA, UNITS, ERROR),
        lit(len(sparsity_filter.kept)).alias("n_kept_columns"),
        n_missing.alias("n_missing"),
        (n_missing == 0).alias("is_complete"),
    )
