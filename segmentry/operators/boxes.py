"""Box-plot statistics and quartile bands that scale to any number and size of groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from segmentry.functions.columns import (
    as_double,
    number_sql,
    quote_identifier,
    quote_identifiers,
    value_sql,
)
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_lookup
from segmentry.operators.quantiles import QUARTILES, group_quantiles
from segmentry.sources.scratch import materialize

WHISKER_IQR_MULTIPLIER = 1.5


def box_stats(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group that has values.

    Each whisker ends at the most extreme observed value within 1.5 IQR of the box. Rows with a
    missing key are excluded.
    """
    values_df = filter_not_null(df, [*by, name]).selectExpr(
        *quote_identifiers(by), f"{number_sql(df, name)} AS _value"
    )
    joined_df = join_lookup(
        values_df, group_quantiles(values_df, "_value", by), by, "inner"
    )
    lower_fence = f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    upper_fence = f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    inlier_sql = f"IF(_value BETWEEN {lower_fence} AND {upper_fence}, _value, NULL)"
    return joined_df.groupBy(*quote_identifiers(by), "n_values", *QUARTILES).agg(
        expr(f"min({inlier_sql}) AS whisker_low"),
        expr(f"max({inlier_sql}) AS whisker_high"),
        expr(f"count_if(_value < {lower_fence}) AS n_below"),
        expr(f"count_if(_value > {upper_fence}) AS n_above"),
    )


def box_stats_by_each(
    df: DataFrame, name: str, factors: Sequence[str]
) -> list[DataFrame]:
    """Compute ``box_stats`` grouped by each factor separately, sharing the scans across factors."""
    levels_sql = ", ".join(f"string({value_sql(df, factor)})" for factor in factors)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({levels_sql})) AS (_factor, _level)", quote_identifier(name)
    )
    stats_df = materialize(box_stats(unpivoted_df, name, ["_factor", "_level"]))
    return [
        stats_df.filter(col("_factor") == index).select(
            col("_level").cast(df.schema[factor].dataType).alias(factor),
            *stats_df.columns[2:],
        )
        for index, factor in enumerate(factors)
    ]


def add_quartile_bands(
    df: DataFrame, name: str, by: Sequence[str], labels: Sequence[str], output_col: str
) -> DataFrame:
    """Bucket each value by its group's quartiles, using the four ``labels`` as band names.

    Upper bounds are inclusive, so equal values share a band. The band is null if the value or key
    is missing.
    """
    first, second, third, fourth = labels
    quantile_levels = {f"_{label}": level for label, level in QUARTILES.items()}
    quartiles_df = group_quantiles(df, name, by, quantile_levels).drop("n_values")
    value = as_double(df, name)
    band = (
        when(value <= col("_q1"), first)
        .when(value <= col("_q2"), second)
        .when(value <= col("_q3"), third)
        .when(value > col("_q3"), fourth)
    )
    return (
        join_lookup(df, quartiles_df, by)
        .withColumn(output_col, band)
        .drop(*quantile_levels)
    )
