"""Select, rename and reshape columns. Unknown column names always raise an error."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from segmentry.functions.columns import (
    SchemaError,
    number_sql,
    numeric_columns,
    columns_except,
    quote_identifier,
    quote_identifiers,
    require_columns,
    value_sql,
)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, names)
    return df.selectExpr(*quote_identifiers(names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, this raises on an unknown column."""
    require_columns(df, names)
    return select_columns(df, columns_except(df, names))


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise SchemaError(
            f"Got {len(names)} names for the {len(df.columns)} columns {df.columns}"
        )
    return df.toDF(*names)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(df, numeric_columns(df))


def select_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Select the columns whose names end with ``suffix``."""
    return select_columns(df, [name for name in df.columns if name.endswith(suffix)])


def nan_to_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Select the named columns (all by default), replacing NaN with null."""
    names = df.columns if names is None else names
    return df.selectExpr(
        *(f"{value_sql(df, name)} AS {quote_identifier(name)}" for name in names)
    )


def melt(df: DataFrame, names: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot the named columns into ``(variable, value)`` rows, keeping missing values."""
    require_columns(df, [*ids, *names])
    return df.unpivot(
        quote_identifiers(ids), quote_identifiers(names), "variable", "value"
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into ``(column_no, value)`` rows, dropping missing values.

    ``column_no`` is the column's index in ``names``. The long format lets one small aggregation
    handle any number of columns in a single scan.
    """
    values_sql = ", ".join(number_sql(df, name) for name in names)
    long_df = df.selectExpr(
        f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (column_no, value)"
    )
    return long_df.filter("value IS NOT NULL")
