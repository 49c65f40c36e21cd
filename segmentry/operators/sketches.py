"""Single-pass approximations using Spark's mergeable sketches, for when exact results are costly.

Quantiles use KLL sketches (Karnin, Lang and Liberty, 2016), distinct counts use HyperLogLog and
frequent values use a Misra-Gries summary. Each has a fixed size regardless of the row count. KLL is
randomised, so its estimates vary between runs within the stated error bound.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from segmentry.functions.columns import (
    col,
    double_sql,
    number_sql,
    quote_identifier,
    quote_identifiers,
    nan_to_null,
)
from segmentry.functions.scalars import constant_array
from segmentry.operators.filters import filter_not_null
from segmentry.operators.quantiles import QUARTILES, Quantiles
from segmentry.operators.shards import approx_frequent_values, shard_key
from segmentry.sources.literal import literal_table

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def approx_group_quantiles(
    df: DataFrame,
    name: str,
    by: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute approximate quantiles and the exact ``n_values``, min and max for each group.

    Each quantile's rank error is at most ``rank_error`` times the group's non-null count.
    """
    quantile_exprs = (
        f"{_quantile_sql(0, level)} AS {quote_identifier(label)}"
        for label, level in levels.items()
    )
    return _sketch_columns(df, [name], by, rank_error).selectExpr(
        *quote_identifiers(by),
        "_n0 AS n_values",
        "_low0 AS min_value",
        *quantile_exprs,
        "_high0 AS max_value",
    )


def approx_quantiles(
    df: DataFrame,
    names: Sequence[str],
    levels: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, Quantiles]:
    """Compute approximate quantiles for multiple columns, in the same format as ``quantiles``."""
    column_exprs = (
        f"struct(_n{i}, array({', '.join(_quantile_sql(i, level) for level in levels)}))"
        for i in range(len(names))
    )
    estimates = (
        _sketch_columns(df, names, (), rank_error).selectExpr(*column_exprs).first()
    )
    return {name: Quantiles(*estimate) for name, estimate in zip(names, estimates)}


def approx_summary(
    df: DataFrame, names: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact count, min and max, and estimated distinct count and quartiles."""

    def summary_sql(i: int) -> str:
        quartiles = ", ".join(
            f"{_quantile_sql(i, level)} AS {q}" for q, level in QUARTILES.items()
        )
        return (
            f"struct(_n{i} AS n_values, least(hll_sketch_estimate(_seen{i}), _n{i}) AS n_unique, "
            f"_low{i} AS min_value, {quartiles}, _high{i} AS max_value)"
        )

    name = get(constant_array(names, "string"), "column_no")
    summaries_sql = (
        f"array({', '.join(map(summary_sql, range(len(names))))}) AS summaries"
    )
    return (
        _sketch_columns(df, names, (), rank_error)
        .selectExpr(summaries_sql)
        .selectExpr("posexplode(summaries) AS (column_no, summary)")
        .select(name.alias("column_name"), "summary.*")
    )


def _sketch_columns(
    df: DataFrame, names: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Aggregate each column's count, min, max and sketches per group, suffixed by column index.

    Spark's column pruning skips any sketch that the caller does not use.
    """
    if not 0.0002 <= rank_error <= 0.5:
        raise ValueError(
            f"The rank error must lie between 0.0002 and 0.5, got {rank_error}"
        )
    # At this size, 99% of KLL sketches stay within a third of the allowed error.
    kll_size = math.ceil(9 / rank_error)
    partial_aggs, merge_aggs = [], []
    for i, name in enumerate(names):
        x = number_sql(df, name)
        partial_aggs += [
            f"count({x}) AS _n{i}",
            f"min({x}) AS _low{i}",
            f"max({x}) AS _high{i}",
            f"kll_sketch_agg_double({x}, {kll_size}) AS _ranks{i}",
            f"hll_sketch_agg(IF({x} IS NULL, NULL, xxhash64({x})), {_HLL_BITS}) AS _seen{i}",
        ]
        merge_aggs += [
            f"coalesce(sum(_n{i}), 0) AS _n{i}",
            f"min(_low{i}) AS _low{i}",
            f"max(_high{i}) AS _high{i}",
            f"kll_merge_agg_double(_ranks{i}, {kll_size}) AS _ranks{i}",
            f"hll_union_agg(_seen{i}) AS _seen{i}",
        ]
    keys = [nan_to_null(df, key).alias(key) for key in by]
    per_shard_df = (
        df.select("*", shard_key())
        .groupBy(*keys, "_shard")
        .agg(*map(expr, partial_aggs))
    )
    return per_shard_df.groupBy(*quote_identifiers(by)).agg(*map(expr, merge_aggs))


def _quantile_sql(i: int, level: float) -> str:
    return f"IF(_n{i} > 0, kll_sketch_get_quantile_double(_ranks{i}, {double_sql(level)}), NULL)"


def approx_top_values(
    df: DataFrame, name: str, n: int = 20, count_error: float = 0.001
) -> DataFrame:
    """Return the ``n`` most frequent values with their approximate counts.

    Each count's error is at most ``count_error`` times the column's non-null count.
    """
    non_null_df = filter_not_null(df, [name])
    n_tracked = max(2 * n, math.ceil(4 / count_error))
    n_values, top_values = approx_frequent_values(non_null_df, col(name), n, n_tracked)
    # Values evicted from the sketch have counts below the error bound, so any can pad the result.
    while len(top_values) < n and sum(count for _, count in top_values) < n_values:
        remaining_df = non_null_df.select(col(name)).filter(
            ~col(name).isin([value for value, _ in top_values])
        )
        if not (
            extra_values := dict.fromkeys(
                value for (value,) in remaining_df.take(n - len(top_values))
            )
        ):
            break
        top_values += [(value, 1) for value in extra_values]
    schema = StructType(
        [
            StructField("sort_position", IntegerType()),
            df.schema[name],
            StructField("approx_count", LongType()),
            StructField("n_values", LongType()),
        ]
    )
    rows = [
        (rank, value, count, n_values)
        for rank, (value, count) in enumerate(top_values, start=1)
    ]
    return literal_table(df.sparkSession, rows, schema)
