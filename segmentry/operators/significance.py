"""Significance tests for correlations and differences between group means.

Each test first aggregates the rows to a few moments per group, then derives the test statistics and
p-values as column expressions. Results that are undefined (too few rows or zero variance) are null.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, when

from segmentry.functions.columns import (
    double,
    number_sql,
    quote_identifier,
    quote_identifiers,
    value_sql,
)
from segmentry.functions.scalars import constant_array, level_index
from segmentry.functions.tails import f_test_p_value, t_two_sided_p_value
from segmentry.operators.filters import filter_in_list
from segmentry.operators.projection import union_tables
from segmentry.sources.literal import literal_table, range_table
from segmentry.sources.scratch import materialize

ALPHA = 0.05

# Correlations this close to +/-1 are treated as perfect; the difference is floating-point error.
_PERFECT_CORRELATION = 1 - 1e-14

_POOLED_MEAN = "try_divide(sum(n_values * mean), sum(n_values))"


def pearson_test(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Compute Pearson's ``r`` and its two-sided test over complete pairs, optionally per group."""
    grouped = _complete_cases(df, {"_x": x, "_y": y}, by).groupBy(
        *quote_identifiers(by)
    )
    corr_df = grouped.agg(
        F.expr("count(_x) AS n_pairs"),
        F.expr(f"{_correlation('_x', '_y', min_rows=3)} AS r"),
    )
    return _test_correlation(corr_df, "r", "n_pairs - 2", alpha)


def partial_correlation(
    df: DataFrame, x: str, y: str, control: str, alpha: float = ALPHA
) -> DataFrame:
    """Compute the correlation of ``x`` and ``y`` given ``control``, and its two-sided test."""
    pairs = {
        "r_xy": ("_x", "_y"),
        "r_x_control": ("_x", "_z"),
        "r_y_control": ("_y", "_z"),
    }
    corr_df = _complete_cases(df, {"_x": x, "_y": y, "_z": control}).selectExpr(
        "count(_x) AS n_rows",
        *(
            f"{_correlation(*pair, min_rows=4)} AS {name}"
            for name, pair in pairs.items()
        ),
    )
    unexplained_variance = (
        "(1 - r_x_control * r_x_control) * (1 - r_y_control * r_y_control)"
    )
    partial_r = (
        f"try_divide(r_xy - r_x_control * r_y_control, sqrt({unexplained_variance}))"
    )
    partial_corr_df = corr_df.selectExpr(
        "*", f"{_clamp_correlation(partial_r)} AS partial_r"
    )
    return _test_correlation(partial_corr_df, "partial_r", "n_rows - 3", alpha)


def _complete_cases(
    df: DataFrame, measures: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Alias the measures and null them all if any is missing. Keeps rows so no group is lost."""
    exprs = {alias: number_sql(df, name) for alias, name in measures.items()}
    is_complete = " AND ".join(f"{expr} IS NOT NULL" for expr in exprs.values())
    return df.selectExpr(
        *(f"{value_sql(df, key)} AS {quote_identifier(key)}" for key in by),
        *(
            f"IF({is_complete}, {expr}, NULL) AS {alias}"
            for alias, expr in exprs.items()
        ),
    )


def _correlation(x: str, y: str, min_rows: int) -> str:
    """Build SQL for Pearson's r: null for a constant column, where ``corr`` fails in ANSI mode."""
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    is_defined = (
        f"count({x}) >= {min_rows} AND min({x}) < max({x}) AND min({y}) < max({y})"
    )
    return f"IF({is_defined}, {_clamp_correlation(r)}, NULL)"


def _clamp_correlation(r: str) -> str:
    return f"IF(abs({r}) > {_PERFECT_CORRELATION!r}D, sign({r}), {r})"


def _test_correlation(df: DataFrame, r: str, dof: str, alpha: float) -> DataFrame:
    t_stat = F.expr(f"{r} * sqrt(try_divide({dof}, 1 - {r} * {r}))")
    p_value = when(F.abs(r) == 1, 0.0).otherwise(t_two_sided_p_value("t_stat", dof))
    return _with_test_result(df.withColumn("t_stat", t_stat), p_value, alpha)


def _with_test_result(df: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return df.withColumn("p_value", p_value).withColumn(
        "reject", col("p_value") < alpha
    )


def group_moments(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``mean`` and sample standard deviation ``std`` per group.

    A missing key forms its own group. Identical values give a standard deviation of exactly zero.
    """
    x = number_sql(df, name)
    grouped = df.groupBy(
        *(F.expr(f"{value_sql(df, key)} AS {quote_identifier(key)}") for key in by)
    )
    return grouped.agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count({x}) AS n_values"),
        F.expr(f"avg({x}) AS mean"),
        F.expr(f"stddev_samp({x}) * int(min({x}) < max({x})) AS std"),
    )


def group_moments_with_overall_mean(
    df: DataFrame, name: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``group_moments`` plus the ``overall_mean`` of all rows in a single pass."""
    moments_df = materialize(group_moments(df, name, by))
    overall_mean = moments_df.selectExpr(_POOLED_MEAN).first()[0]
    return moments_df.withColumn("overall_mean", double(overall_mean))


def group_vs_overall_ttest(
    df: DataFrame, name: str, group: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a one-sample t-test of each group's mean against the overall mean.

    The overall mean includes rows with a missing group key. ``verdict`` is higher, lower, same, or
    untested if the group has a single value or zero variance. The p-values are not corrected for
    multiple comparisons.
    """
    moments_df = group_moments_with_overall_mean(df, name, [group])
    t_stat = F.expr("try_divide(mean - overall_mean, std / sqrt(n_values))")
    return (
        moments_df.filter(f"{quote_identifier(group)} IS NOT NULL AND n_values > 0")
        .select(
            quote_identifier(group),
            "n_values",
            "mean",
            "overall_mean",
            t_stat.alias("t_stat"),
        )
        .withColumn("p_value", t_two_sided_p_value("t_stat", "n_values - 1"))
        .withColumn("verdict", _direction_verdict("p_value", alpha))
    )


def welch_pair_tests(
    df: DataFrame, name: str, group: str, levels: Sequence[Any], alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test for a difference in means on each pair of ``levels`` of ``group``.

    ``p_adjusted`` is Bonferroni-corrected. ``verdict`` compares the first level with the second:
    higher, lower, same, or untested if either has fewer than two values or both have zero variance.
    """
    moment_rows = group_moments(
        filter_in_list(df, group, levels), name, [group]
    ).collect()
    moments_by_level = {
        row[group]: (row.n_values, row.mean, row.std) for row in moment_rows
    }
    level_stats = [
        (level, *moments_by_level.get(level, (0, None, None))) for level in levels
    ]
    stats_type = (
        f"struct<level: {dict(df.dtypes)[group]}, n: bigint, mean: double, std: double>"
    )
    pairs = list(combinations(level_stats, 2))
    se2_a, se2_b = (f"try_divide({side}.std * {side}.std, {side}.n)" for side in "ab")
    dof_denominator = f"try_divide({se2_a} * {se2_a}, a.n - 1) + try_divide({se2_b} * {se2_b}, b.n - 1)"
    p_adjusted = len(pairs) * col("p_value")
    return (
        literal_table(df.sparkSession, pairs, f"a {stats_type}, b {stats_type}")
        .selectExpr(
            *(
                f"{side}.level AS {quote_identifier(f'{group}_{side}')}"
                for side in "ab"
            ),
            *(f"{side}.n AS n_{side}" for side in "ab"),
            "a.mean - b.mean AS mean_difference",
            f"try_divide(a.mean - b.mean, sqrt({se2_a} + {se2_b})) AS t_stat",
            f"try_divide(pow({se2_a} + {se2_b}, 2), {dof_denominator}) AS degrees_of_freedom",
        )
        .withColumn("p_value", t_two_sided_p_value("t_stat", "degrees_of_freedom"))
        .withColumn("p_adjusted", when(p_adjusted > 1, 1.0).otherwise(p_adjusted))
        .withColumn("verdict", _direction_verdict("p_adjusted", alpha))
    )


def _direction_verdict(p_value: str, alpha: float) -> Column:
    return (
        when(isnull(p_value), "untested")
        .when(col(p_value) >= alpha, "same")
        .when(col("t_stat") > 0, "higher")
        .otherwise("lower")
    )


def one_way_anova(
    df: DataFrame, name: str, factors: Sequence[str], alpha: float = ALPHA
) -> DataFrame:
    """Run a one-way ANOVA of column ``name`` against each factor.

    All factors share one pass. Each test uses the rows where both factor and value are non-null.
    """
    return _anova_per_stratum(df, name, factors, lit(0), 1, alpha).drop("stratum_no")


def one_way_anova_within(
    df: DataFrame,
    name: str,
    factors: Sequence[str],
    stratum: str,
    levels: Sequence[Any],
    alpha: float = ALPHA,
) -> DataFrame:
    """Run ``one_way_anova`` within each given level of the ``stratum`` column, in a single pass."""
    stratum_no = level_index(df, stratum, levels)
    anova_df = _anova_per_stratum(df, name, factors, stratum_no, len(levels), alpha)
    level = get(constant_array(levels, dict(df.dtypes)[stratum]), "stratum_no")
    return anova_df.select(level.alias(stratum), "*").drop("stratum_no")


def _anova_per_stratum(
    df: DataFrame,
    name: str,
    factors: Sequence[str],
    stratum_no: Column,
    n_strata: int,
    alpha: float,
) -> DataFrame:
    n_tests = n_strata * len(factors)
    moments_df = materialize(_moments_per_test(df, name, factors, stratum_no))
    grand_means = dict(
        moments_df.groupBy("test_no").agg(F.expr(_POOLED_MEAN)).collect()
    )
    grand_mean_array = constant_array(
        [grand_means.get(i) for i in range(n_tests)], "double"
    )
    deviations_df = moments_df.withColumn(
        "gap", col("mean") - get(grand_mean_array, "test_no")
    )
    sum_of_squares_df = (
        union_tables(deviations_df, range_table(df.sparkSession, n_tests, "test_no"))
        .groupBy("test_no")
        .agg(
            F.expr("coalesce(sum(n_values), 0) AS n_values"),
            F.expr("count(mean) AS n_groups"),
            F.expr("sum(n_values * gap * gap) AS explained"),
            F.expr("sum((n_values - 1) * std * std) AS residual"),
        )
    )
    dof_between = "(n_groups - 1)"
    dof_within = "(n_values - n_groups)"
    anova_df = sum_of_squares_df.select(
        F.expr(f"int(test_no div {len(factors)}) AS stratum_no"),
        get(constant_array(factors, "string"), col("test_no") % len(factors)).alias(
            "factor"
        ),
        "n_values",
        "n_groups",
        F.expr(
            f"try_divide(explained * {dof_within}, residual * {dof_between}) AS f_stat"
        ),
    )
    return _with_test_result(
        anova_df, f_test_p_value("f_stat", dof_between, dof_within), alpha
    )


def _moments_per_test(
    df: DataFrame, name: str, factors: Sequence[str], stratum_no: Column
) -> DataFrame:
    """Compute ``group_moments`` per stratum and factor, with one typed key column per factor."""
    keys = [f"level{i}" for i in range(len(factors))]
    key_exprs = (
        f"IF(_factor = {i}, {value_sql(df, factor)}, NULL) AS {keys[i]}"
        for i, factor in enumerate(factors)
    )
    observations_df = (
        df.selectExpr("*", f"explode(sequence(0, {len(factors) - 1})) AS _factor")
        .withColumn("_test", stratum_no * len(factors) + col("_factor"))
        .selectExpr("_test AS test_no", *key_exprs, f"{number_sql(df, name)} AS value")
        .filter("test_no IS NOT NULL AND value IS NOT NULL")
        .dropna("all", subset=keys)
    )
    return group_moments(observations_df, "value", ["test_no", *keys])
