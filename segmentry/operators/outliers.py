"""Upper outlier detection using the IQR rule: values strictly above ``Q3 + k * (Q3 - Q1)``.

No lower fence is applied. Typical multipliers are 1.5, or 3 to flag only extreme outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from segmentry.functions.columns import double, double_sql, as_double, quote_identifiers
from segmentry.functions.scalars import clamp_negative_to_zero
from segmentry.operators.joins import join_lookup
from segmentry.operators.profile import describe_numeric
from segmentry.operators.projection import (
    drop_columns,
    select_by_suffix,
    select_numeric,
)
from segmentry.operators.quantiles import group_quantiles, quantiles
from segmentry.operators.sketches import approx_quantiles
from segmentry.sources.literal import literal_table

OUTLIER_SUFFIX = "_outliers"
DEFAULT_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class TukeyFences:
    """Upper Tukey fences, defined by each column's Q1 and Q3 and the IQR multiplier ``k``."""

    quartiles: dict[str, list[float | None]]
    k: float = DEFAULT_IQR_MULTIPLIER

    def bound(self, name: str) -> float | None:
        """Return the column's upper fence, or ``None`` if it had no values at fit time."""
        q1, q3 = self.quartiles[name]
        return None if q3 is None else q3 + self.k * (q3 - q1)

    def is_outlier(self, df: DataFrame, name: str) -> Column:
        """Return whether the value exceeds the fence, or null if either is missing."""
        return as_double(df, name) > double(self.bound(name))

    def excess(self, df: DataFrame, name: str) -> Column:
        """Return the amount above the fence: 0 for non-outliers, null for missing values."""
        return clamp_negative_to_zero(as_double(df, name) - double(self.bound(name)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each column's excess over its fence as ``<column>_outliers``."""
        return df.withColumns(
            {name + OUTLIER_SUFFIX: self.excess(df, name) for name in self.quartiles}
        )

    def rows_above(self, df: DataFrame, name: str) -> DataFrame:
        """Return the rows above the column's fence, adding ``upper_bound`` and ``excess``."""
        new_columns = {
            "upper_bound": double(self.bound(name)),
            "excess": self.excess(df, name),
        }
        return df.filter(self.is_outlier(df, name)).withColumns(new_columns)

    def is_within(self, df: DataFrame) -> Column:
        """Return whether the row has no outlier in any fitted column. Nulls are not outliers."""
        conditions = (
            ~self.is_outlier(df, name).eqNullSafe(True) for name in self.quartiles
        )
        return reduce(and_, conditions, lit(True))


def fit_fences(
    df: DataFrame,
    names: Sequence[str],
    k: float = DEFAULT_IQR_MULTIPLIER,
    *,
    exact: bool = True,
) -> TukeyFences:
    """Fit each column's upper fence. ``exact=False`` approximates the quartiles in one pass."""
    _validate_multiplier(k)
    quartiles = (quantiles if exact else approx_quantiles)(df, names, [0.25, 0.75])
    return TukeyFences({name: quartiles[name].values for name in names}, k)


def _validate_multiplier(k: float) -> None:
    if not k >= 0:
        raise ValueError(f"The fence multiplier must not be negative, got {k}")


def outlier_rows(
    df: DataFrame, name: str, k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows above the column's fence, adding ``upper_bound`` and ``excess``."""
    return fit_fences(df, [name], k).rows_above(df, name)


def add_outlier_columns(
    df: DataFrame, k: float = DEFAULT_IQR_MULTIPLIER, exempt: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_outliers`` for every numeric column except those in ``exempt``, such as keys.

    Columns that already have the suffix are skipped, so this function is idempotent.
    """
    numeric_columns = select_numeric(drop_columns(df, exempt)).columns
    names = [name for name in numeric_columns if not name.endswith(OUTLIER_SUFFIX)]
    return fit_fences(df, names, k).transform(df)


def outlier_summary(scored_df: DataFrame) -> DataFrame:
    """Summarize the positive values of each ``_outliers`` column, including columns with none."""
    excess_df = select_by_suffix(scored_df, OUTLIER_SUFFIX)
    excess_columns = {name: as_double(excess_df, name) for name in excess_df.columns}
    positive_df = excess_df.withColumns(
        {name: when(x > 0, x) for name, x in excess_columns.items()}
    )
    return describe_numeric(positive_df).withColumnRenamed("n_values", "n_outliers")


def fence_report(
    df: DataFrame, names: Sequence[str], multipliers: Sequence[float]
) -> DataFrame:
    """Report the quartiles, upper fence and outlier count for each column and multiplier."""
    base_fences = fit_fences(df, names, min(multipliers))
    column_fences = [
        (name, replace(base_fences, k=float(k))) for name in names for k in multipliers
    ]
    count_exprs = [
        struct(count(as_double(df, name)), count_if(fences.is_outlier(df, name)))
        for name, fences in column_fences
    ]
    rows = []
    for (name, fences), (n_values, n_outliers) in zip(
        column_fences, df.agg(*count_exprs).first()
    ):
        q1, q3 = fences.quartiles[name]
        iqr = None if q3 is None else q3 - q1
        rows.append(
            (name, fences.k, n_values, q1, q3, iqr, fences.bound(name), n_outliers)
        )
    schema = (
        "column_name string, k double, n_values bigint, q1 double, q3 double, iqr double, "
        "upper_bound double, n_outliers bigint"
    )
    return literal_table(df.sparkSession, rows, schema)


def group_outlier_rows(
    df: DataFrame, name: str, by: Sequence[str], k: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows above their group's fence, adding ``upper_bound`` and ``excess``."""
    _validate_multiplier(k)
    fences_df = group_quantiles(df, name, by, {"_q1": 0.25, "_q3": 0.75}).selectExpr(
        *quote_identifiers(by), f"_q3 + {double_sql(k)} * (_q3 - _q1) AS upper_bound"
    )
    value = as_double(df, name)
    upper_bound = col("upper_bound")
    joined_df = join_lookup(df, fences_df, by, "inner")
    return joined_df.filter(value > upper_bound).withColumn(
        "excess", value - upper_bound
    )
