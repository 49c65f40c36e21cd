"""Grouped aggregations and deduplication by key.

Each operator pre-aggregates on the map side, so a hot key shuffles at most one row per task.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, row_number, struct

from segmentry.functions.columns import (
    as_double,
    quote_identifier,
    quote_identifiers,
    nan_to_null,
    value_sql,
)
from segmentry.operators.filters import filter_not_null
from segmentry.operators.projection import select_columns
from segmentry.session import run_concurrently
from segmentry.sources.literal import literal_table


class FrequencyStats(NamedTuple):
    """A column's non-null count, distinct count, mode and mode frequency."""

    n_values: int = 0
    n_unique: int = 0
    top_value: Any = None
    top_freq: int | None = None


def group_max(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the maximum of a column for each key. Missing keys form their own group."""
    group_cols = [nan_to_null(df, key).alias(key) for key in keys]
    return df.groupBy(*group_cols).agg(F.max(nan_to_null(df, name)).alias(name))


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``, which should have no ties.

    Spark plans this as a window group limit, so each task keeps only its top row per key.
    """
    window = Window.partitionBy(*(nan_to_null(df, key) for key in keys)).orderBy(
        *order_by
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreaker: str
) -> DataFrame:
    """Return each key's latest ``time_col``, lowest ``tiebreaker`` at that time, and ``n_rows``.

    The ``tiebreaker`` is null only if it is missing in all of the key's rows at that time.
    """
    tiebreaker_value = nan_to_null(df, tiebreaker)
    latest = F.max(
        struct(
            nan_to_null(df, time_col).alias("at"), (-tiebreaker_value).alias("negated")
        )
    )
    return (
        df.groupBy(*(nan_to_null(df, key).alias(key) for key in keys))
        .agg(latest.alias("_best"), count("*").alias("n_rows"))
        .selectExpr(
            *quote_identifiers(keys),
            f"-_best.negated AS {quote_identifier(tiebreaker)}",
            f"_best.at AS {quote_identifier(time_col)}",
            "n_rows",
        )
    )


def row_value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each combination of values, excluding rows with a missing value."""
    return (
        filter_not_null(df, names)
        .groupBy(*quote_identifiers(names))
        .agg(count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, name: str, levels: Sequence[Any] = ()) -> DataFrame:
    """Return ``n_rows`` for each value, most frequent first, with 0 for unobserved ``levels``."""
    values_df = select_columns(filter_not_null(df, [name]), [name])
    levels_df = literal_table(
        df.sparkSession, [[level] for level in levels], values_df.schema
    )
    return count_with_zero_fill(values_df, levels_df).orderBy(
        desc("n_rows"), quote_identifier(name)
    )


def count_with_zero_fill(df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each distinct row, with 0 for rows found only in ``expected_df``.

    The expected rows are unioned in with zero weight, which avoids an outer join.
    """
    weighted_df = df.selectExpr("*", "1L AS _n").unionByName(
        expected_df.selectExpr("*", "0L AS _n")
    )
    return weighted_df.groupBy(*quote_identifiers(df.columns)).agg(
        F.sum("_n").alias("n_rows")
    )


def group_mean(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``mean_<column>`` per group, excluding rows with a missing key."""
    means = [avg(as_double(df, name)).alias(f"mean_{name}") for name in names]
    grouped = filter_not_null(df, keys).groupBy(*quote_identifiers(keys))
    return grouped.agg(count("*").alias("n_rows"), *means)


def global_mean(df: DataFrame, name: str) -> float | None:
    """Return the mean of a column, or ``None`` if it has no values."""
    return df.agg(avg(as_double(df, name))).first()[0]


def frequencies(df: DataFrame, names: Sequence[str]) -> dict[str, FrequencyStats]:
    """Compute each column's exact distinct count and mode, breaking ties by smallest value.

    Columns of the same data type are processed in a single scan.
    """
    names_by_type = defaultdict(list)
    for field in select_columns(df, names).schema:
        names_by_type[field.dataType].append(field.name)
    scans = [
        partial(_frequencies_for_same_type, df, columns)
        for columns in names_by_type.values()
    ]
    stats = {name: FrequencyStats() for name in names}
    for result in run_concurrently(df.sparkSession, *scans):
        stats |= result
    return stats


def _frequencies_for_same_type(
    df: DataFrame, names: list[str]
) -> dict[str, FrequencyStats]:
    values_sql = ", ".join(value_sql(df, name) for name in names)
    most_frequent = expr("min(struct(-count, value)).value")
    stats_df = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (column_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(F.sum("count"), count("*"), most_frequent, F.max("count"))
    )
    return {
        names[col_index]: FrequencyStats(*stats)
        for col_index, *stats in stats_df.collect()
    }
