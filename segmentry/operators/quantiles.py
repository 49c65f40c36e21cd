"""Exact quantiles, using linear interpolation at zero-based rank ``level * (n - 1)``.

For example, the first quartile of 1, 2, 3, 4 is 1.75. Missing values are ignored.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, floor

from segmentry.functions.columns import (
    double_sql,
    number_sql,
    quote_identifier,
    value_sql,
)
from segmentry.operators.order_statistics import (
    RankSelector,
    column_order_statistics,
    group_order_statistics,
)
from segmentry.operators.projection import unpivot_numeric
from segmentry.sources.literal import literal_table

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


class Quantiles(NamedTuple):
    """A column's non-null count and its quantiles, which are ``None`` if the count is zero."""

    n_values: int
    values: list[float | None]


def quantiles(
    df: DataFrame, names: Sequence[str], levels: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles for multiple columns, sharing the same scans across all of them."""
    order_stats = column_order_statistics(
        unpivot_numeric(df, names), _neighbouring_ranks(levels)
    )
    result = {name: Quantiles(0, [None] * len(levels)) for name in names}
    for column_no, (n, bounds) in order_stats.items():
        values = []
        for i, level in enumerate(levels):
            lower, upper = bounds[2 * i], bounds[2 * i + 1]
            weight = level * (n - 1) % 1
            values.append(lower if lower == upper else lower + weight * (upper - lower))
        result[names[column_no]] = Quantiles(n, values)
    return result


def percentile_table(
    df: DataFrame, names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return exact percentiles, with one row per column and integer percentile."""
    column_quantiles = quantiles(
        df, names, [percentile / 100 for percentile in percentiles]
    )
    rows = [
        (name, percentile, n_values, value)
        for name, (n_values, values) in column_quantiles.items()
        for percentile, value in zip(percentiles, values)
    ]
    schema = (
        "column_name string, percentile_no int, n_values bigint, quantile_value double"
    )
    return literal_table(df.sparkSession, rows, schema)


def group_quantiles(
    df: DataFrame, name: str, by: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n_values`` and one quantile column per named level for each group.

    Groups with no non-null values are omitted. A missing key forms its own group.
    """
    key_aliases = [f"group{i}" for i in range(len(by))]
    values_df = df.selectExpr(
        *(f"{value_sql(df, key)} AS {alias}" for key, alias in zip(by, key_aliases)),
        f"{number_sql(df, name)} AS value",
    ).filter("value IS NOT NULL")
    order_stats_df = group_order_statistics(
        values_df, key_aliases, _neighbouring_ranks(list(levels.values()))
    )
    quantile_exprs = []
    for i, (label, level) in enumerate(levels.items()):
        lower = f"found_{2 * i}"
        upper = f"found_{2 * i + 1}"
        weight = f"mod({double_sql(level)} * (n - 1), 1)"
        interpolated = f"{lower} + {weight} * ({upper} - {lower})"
        quantile_exprs.append(
            f"IF({lower} = {upper}, {lower}, {interpolated}) AS {quote_identifier(label)}"
        )
    key_exprs = [
        f"{alias} AS {quote_identifier(key)}" for key, alias in zip(by, key_aliases)
    ]
    return order_stats_df.selectExpr(*key_exprs, "n AS n_values", *quantile_exprs)


def _neighbouring_ranks(levels: Sequence[float]) -> RankSelector:
    if not all(0 <= level <= 1 for level in levels):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, got {list(levels)}"
        )
    return lambda n: [
        round_fn(level * (n - 1)) for level in levels for round_fn in (floor, ceil)
    ]
