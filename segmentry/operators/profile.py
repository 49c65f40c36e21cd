"""Data profiling reports: shape, data types, summary statistics and missing values.

The number of table scans is independent of the number of columns. Where a report accepts
``weight``, it names a frequency weight column giving the number of rows each row represents, such
as ``n_rows`` in the output of ``missing_patterns``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    get,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
)
from pyspark.sql.types import FractionalType

from segmentry.functions.columns import (
    double,
    missing_count,
    numeric_columns,
    columns_except,
    quote_identifier,
    quote_identifiers,
    nan_to_null,
    value_sql,
)
from segmentry.functions.scalars import constant_array, truncate_to_integer
from segmentry.operators.aggregates import count_with_zero_fill, frequencies
from segmentry.operators.projection import unpivot_numeric, union_tables
from segmentry.operators.quantiles import QUARTILES, quantiles
from segmentry.session import run_concurrently
from segmentry.sources.literal import literal_table, range_table
from segmentry.sources.scratch import materialize

_NUMERIC_STATS_SCHEMA = "mean double, std double, min_value double, q1 double, q2 double, q3 double, max_value double"


class Moments(NamedTuple):
    """Single-pass statistics of a numeric column; a statistic is ``None`` given too few values."""

    n_values: int = 0
    mean: float | None = None
    sample_std: float | None = None
    population_std: float | None = None
    low: float | None = None
    high: float | None = None


def compute_moments(df: DataFrame, names: Sequence[str]) -> dict[str, Moments]:
    """Compute the count, mean, standard deviations, min and max of numeric columns."""
    column_stats = (
        unpivot_numeric(df, names)
        .groupBy("column_no")
        .agg(
            count("*"),
            # Clamp to [min, max] so floating-point error cannot shift the mean of a constant column.
            F.expr("greatest(min(value), least(max(value), avg(value)))"),
            stddev_samp("value"),
            stddev_pop("value"),
            F.min("value"),
            F.max("value"),
        )
    )
    moments = {
        names[column_no]: Moments(*stats)
        for column_no, *stats in column_stats.collect()
    }
    return {name: moments.get(name, Moments()) for name in names}


def count_non_null(
    df: DataFrame, names: Sequence[str], weight: str | None = None
) -> tuple[int, dict[str, int]]:
    """Return the total row count and the non-null count of each named column."""
    n_rows, counts = _non_null_count_row(df, names, weight=weight).first()
    return n_rows, dict(zip(names, counts))


def _non_null_count_row(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    counts_sql = ", ".join(_count_sql(value_sql(df, name), weight) for name in names)
    n_rows_sql = _count_sql("1", weight)
    grouped = df.groupBy(*(nan_to_null(df, key).alias(key) for key in by))
    return grouped.agg(
        F.expr(f"{n_rows_sql} AS n_rows"), F.expr(f"array({counts_sql}) AS counts")
    )


def _count_sql(expr: str, weight: str | None) -> str:
    if weight is None:
        return f"count({expr})"
    return f"coalesce(sum({quote_identifier(weight)}) FILTER (WHERE {expr} IS NOT NULL), 0)"


def missing_patterns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows (``n_rows``) for each observed missing-value pattern, optionally per group.

    Non-key columns keep their names and nulls, with every other value replaced by true. Rules that
    depend only on missingness can therefore run on this aggregate instead of the full table.
    """
    names = columns_except(df, by)
    flags = (
        F.expr(f"IF({value_sql(df, n)} IS NULL, NULL, true) AS {quote_identifier(n)}")
        for n in names
    )
    return df.groupBy(*quote_identifiers(by), *flags).agg(count("*").alias("n_rows"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and non-null count."""
    names, types = (constant_array(values, "string") for values in zip(*df.dtypes))
    counts_df = _non_null_count_row(df, df.columns)
    return counts_df.selectExpr("posexplode(counts) AS (column_no, n_values)").select(
        "column_no",
        get(names, "column_no").alias("column_name"),
        get(types, "column_no").alias("data_type"),
        "n_values",
    )


def null_counts(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` and ``missing_share`` per column, optionally per group.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    names = columns_except(df, [*by, weight])
    counts_df = _non_null_count_row(df, names, by, weight).selectExpr(
        *quote_identifiers(by),
        "n_rows",
        "posexplode(counts) AS (_column_no, _n_values)",
    )
    return counts_df.select(
        *quote_identifiers(by),
        constant_array(names, "string")[col("_column_no")].alias("column_name"),
        "n_rows",
        F.expr("n_rows - _n_values AS n_missing"),
        F.expr("try_divide(n_rows - _n_values, n_rows) AS missing_share"),
    )


def missing_by_column(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rank columns by their ``count`` of missing values. ``percent`` ranges from 0 to 1."""
    names = columns_except(df, [weight])
    counts_df = _non_null_count_row(df, names, weight=weight)
    ranked_df = counts_df.withColumn(
        "names", constant_array(names, "string")
    ).selectExpr(
        "n_rows", "posexplode(sort_array(arrays_zip(counts, names))) AS (place, entry)"
    )
    return ranked_df.selectExpr(
        "entry.names AS column_name",
        "n_rows - entry.counts AS count",
        "try_divide(n_rows - entry.counts, n_rows) AS percent",
        "place + 1 AS sort_position",
    )


def missing_by_row(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows by number of missing values, ascending. ``percent_missing`` ranges from 0 to 1."""
    names = columns_except(df, [weight])
    grouped = df.groupBy(missing_count(df, names).alias("n_missing"))
    histogram_df = grouped.agg(F.expr(f"{_count_sql('1', weight)} AS count"))
    # The histogram has at most len(names) + 1 rows, so it is safe to collect into one array.
    ranked_df = histogram_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(n_missing, count)))) AS (place, entry)"
    )
    return ranked_df.selectExpr(
        "entry.n_missing AS n_cols_missing",
        f"try_divide(entry.n_missing, {len(names)}) AS percent_missing",
        "entry.count AS row_counts",
        "place + 1 AS sort_position",
    )


def value_and_missing_counts(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Compute three reports in one pass, as rows of ``report, column_name, value, n_rows, share``.

    ``value_counts`` counts each value of ``value_columns`` as a string, with numbers truncated to
    integers. ``missing_by_column`` covers every column, and ``missing_by_row`` counts rows by their
    number of missing values. ``*`` is the placeholder where a report has no column or no value.
    """
    null_flags = {name: when(isnull(nan_to_null(df, name)), "*") for name in df.columns}
    series = [
        *(("missing_by_column", name, flag) for name, flag in null_flags.items()),
        *(("value_counts", name, _format_code(df, name)) for name in value_columns),
        ("missing_by_row", "*", missing_count(df, df.columns).cast("string")),
    ]
    reports, names, values = zip(*series)
    long_df = df.select(posexplode(array(*values)).alias("series_no", "value"))
    column_ids_df = range_table(df.sparkSession, len(null_flags), "series_no")
    zero_fill_df = column_ids_df.withColumn("value", lit("*"))
    counts_df = materialize(
        count_with_zero_fill(long_df.filter("value IS NOT NULL"), zero_fill_df)
    )
    n_rows = (
        counts_df.filter(col("series_no") == len(series) - 1)
        .agg(F.sum("n_rows"))
        .first()[0]
    )
    return counts_df.select(
        get(constant_array(reports, "string"), "series_no").alias("report"),
        get(constant_array(names, "string"), "series_no").alias("column_name"),
        "value",
        "n_rows",
        (col("n_rows") / double(n_rows)).alias("share"),
    )


def _format_code(df: DataFrame, name: str) -> Column:
    """Cast a column to string, truncating decimals toward zero and avoiding scientific notation."""
    value = nan_to_null(df, name)
    if not isinstance(df.schema[name].dataType, FractionalType):
        return value.cast("string")
    overflow_fallback = when(
        value.isNotNull(), format_string("%.0f", value.cast("double"))
    )
    return coalesce(truncate_to_integer(value).cast("string"), overflow_fallback)


def describe_numeric(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample std, min, max and exact quartiles of each numeric column."""
    numeric_stats = _numeric_statistics(
        df, numeric_columns(df) if names is None else names
    )
    rows = [(name, *stats) for name, stats in numeric_stats.items()]
    schema = f"column_name string, n_values bigint, {_NUMERIC_STATS_SCHEMA}"
    return literal_table(df.sparkSession, rows, schema)


def summarize(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's shape and type-specific summary statistics.

    Numeric columns get the ``describe_numeric`` statistics. Other columns get their distinct count
    and most frequent value as a string, with ties broken by the smallest value.
    """
    numeric = numeric_columns(df)
    non_numeric = columns_except(df, numeric)
    strings_df = df.selectExpr(
        *(
            f"string({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in non_numeric
        )
    )
    n_rows, numeric_stats, frequency_stats = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: _numeric_statistics(df, numeric),
        lambda: frequencies(strings_df, non_numeric),
    )
    rows = []
    for column_no, (name, data_type) in enumerate(df.dtypes):
        if name in numeric_stats:
            stats = (*numeric_stats[name], None, None, None)
        else:
            n_values, *categorical_stats = frequency_stats[name]
            stats = (n_values, *[None] * 7, *categorical_stats)
        rows.append((name, column_no, data_type, n_rows, len(df.columns), *stats))
    schema = (
        "column_name string, column_no int, data_type string, n_rows bigint, n_columns int, "
        f"n_values bigint, {_NUMERIC_STATS_SCHEMA}, "
        "n_unique bigint, top_value string, top_freq bigint"
    )
    return literal_table(df.sparkSession, rows, schema)


def _numeric_statistics(df: DataFrame, names: Sequence[str]) -> dict[str, tuple]:
    moments, quartiles = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(df, names),
        lambda: quantiles(df, names, list(QUARTILES.values())),
    )
    return {
        name: (m.n_values, m.mean, m.sample_std, m.low, *quartiles[name].values, m.high)
        for name, m in moments.items()
    }


def lookup_code_coverage(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Report how well each lookup's first column covers the same-named column of ``df``.

    Scans ``df`` once, matching its codes to the lookups by union and aggregation instead of joins.
    """
    code_columns = [quote_identifier(lookup.columns[0]) for lookup in lookups.values()]
    source_codes_df = df.selectExpr(
        f"posexplode(array({', '.join(code_columns)})) AS (lookup_no, code)", "1 AS use"
    )
    lookup_code_dfs = [
        lookup.selectExpr(
            f"{i} AS lookup_no", f"{code_columns[i]} AS code", "1 AS listing"
        )
        for i, lookup in enumerate(lookups.values())
    ]
    lookup_ids_df = range_table(df.sparkSession, len(lookups), "lookup_no")
    code_counts_df = (
        union_tables(source_codes_df, *lookup_code_dfs, lookup_ids_df)
        .groupBy("lookup_no", "code")
        .agg(
            F.expr("count(use) AS n"),
            F.expr("count(listing) > 0 AND code IS NOT NULL AS listed"),
        )
    )
    coverage_df = code_counts_df.groupBy("lookup_no").agg(
        F.expr("sum(IF(code IS NULL, n, 0)) AS n_null_code"),
        F.expr("sum(IF(listed, n, 0)) AS n_matched"),
        F.expr("sum(IF(code IS NOT NULL AND NOT listed, n, 0)) AS n_unlisted"),
        F.expr("count_if(code IS NOT NULL AND NOT listed) AS n_unlisted_codes"),
        F.expr("count_if(listed AND n = 0) AS n_unused_codes"),
    )
    name = constant_array(list(lookups), "string")[col("lookup_no")]
    return coverage_df.select(
        name.alias("lookup_name"), *columns_except(coverage_df, ["lookup_no"])
    )
