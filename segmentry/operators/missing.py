"""Filters that drop columns and rows with too many missing values."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.columns import (
    columns_except,
    quote_identifiers,
    require_columns,
)
from segmentry.operators.profile import count_non_null
from segmentry.operators.projection import drop_columns
from segmentry.sources.literal import literal_table


def validate_proportions(*proportions: float) -> None:
    """Raise ``ValueError`` unless each lies between 0 and 1."""
    for proportion in proportions:
        if not 0 <= proportion <= 1:
            raise ValueError(f"A proportion must lie between 0 and 1, got {proportion}")


def required_count(proportion: float, total: int) -> int:
    """Return ``proportion * total`` as an integer, rounding half to even."""
    validate_proportions(proportion)
    return round(Fraction(str(proportion)) * total)


@dataclass(frozen=True)
class SparsityFilter:
    """A fitted filter that drops columns and rows below their completeness thresholds."""

    n_rows: int
    n_values: dict[str, int]
    column_proportion: float
    row_proportion: float

    @property
    def threshold(self) -> int:
        """The minimum non-null count required to keep a column."""
        return required_count(self.column_proportion, self.n_rows)

    @property
    def kept(self) -> list[str]:
        """The evaluated columns that meet the threshold."""
        return [
            name for name, count in self.n_values.items() if count >= self.threshold
        ]

    @property
    def dropped(self) -> list[str]:
        """The evaluated columns that are below the threshold."""
        return [name for name, count in self.n_values.items() if count < self.threshold]

    def keep_rows(self, df: DataFrame) -> DataFrame:
        """Keep rows with enough non-null values in the kept columns. No columns are dropped."""
        return drop_sparse_rows(df, self.row_proportion, self.kept)

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the sparse columns and rows."""
        return drop_columns(self.keep_rows(df), self.dropped)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each column's non-null count, the threshold, and whether the column is kept."""
        rows = [
            (name, n, self.threshold, n >= self.threshold)
            for name, n in self.n_values.items()
        ]
        schema = (
            "column_name string, n_values bigint, threshold bigint, is_kept boolean"
        )
        return literal_table(spark, rows, schema)


def fit_sparsity_filter(
    df: DataFrame,
    column_proportion: float = 0.5,
    row_proportion: float = 0.5,
    exempt: Sequence[str] = (),
    weight: str | None = None,
) -> SparsityFilter:
    """Fit a sparsity filter by counting each column's non-null values in a single pass.

    ``exempt`` columns, such as a row index, are always kept and do not count towards row
    completeness. ``weight`` optionally names a column of row counts for pre-aggregated input, such
    as a table of missingness patterns.
    """
    validate_proportions(column_proportion, row_proportion)
    require_columns(df, exempt)
    n_rows, n_values = count_non_null(df, columns_except(df, [*exempt, weight]), weight)
    return SparsityFilter(n_rows, n_values, column_proportion, row_proportion)


def drop_sparse_columns(df: DataFrame, proportion: float = 0.5) -> DataFrame:
    """Keep columns that are non-null in at least ``proportion`` of the rows."""
    return drop_columns(df, fit_sparsity_filter(df, proportion).dropped)


def drop_sparse_rows(
    df: DataFrame, proportion: float = 0.5, names: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows that are non-null in at least ``proportion`` of the given columns (default: all)."""
    names = df.columns if names is None else names
    require_columns(df, names)
    return df.dropna(
        thresh=required_count(proportion, len(names)), subset=quote_identifiers(names)
    )


def drop_incomplete_rows(
    df: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of the given columns (default: all)."""
    return drop_sparse_rows(df, 1, names)


def handle_missing(
    df: DataFrame, column_proportion: float = 0.5, row_proportion: float = 0.5
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return fit_sparsity_filter(df, column_proportion, row_proportion).transform(df)


def clean_table(
    df: DataFrame,
    columns_to_drop: Sequence[str] = (),
    column_proportion: float = 0.5,
    row_proportion: float = 0.5,
) -> DataFrame:
    """Drop the given columns, then apply ``handle_missing`` to the rest."""
    return handle_missing(
        drop_columns(df, columns_to_drop), column_proportion, row_proportion
    )
