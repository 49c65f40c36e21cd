"""Helpers for quoting, validating and reading columns.

Throughout the library, "missing" means null or NaN. Spark treats NaN as a non-null value that sorts
above every number, so operators read columns through these helpers, which convert NaN to null.

The ``_sql`` helpers return SQL strings. When an expression is repeated for every column of a wide
table, a single string is much faster to plan than many ``Column`` calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, when
from pyspark.sql.types import DoubleType, FloatType, NumericType


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def col(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quote_identifier(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the given columns is missing from the DataFrame."""
    available_cols = df.schema.names
    missing_cols = [name for name in names if name not in available_cols]
    if missing_cols:
        raise SchemaError(
            f"Unknown columns {missing_cols}; the table has {available_cols}"
        )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except the given ones, in schema order."""
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def value_sql(df: DataFrame, name: str) -> str:
    """Return SQL that reads a column, converting NaN to null."""
    require_columns(df, [name])
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return f"nanvl({quote_identifier(name)}, NULL)"
    return quote_identifier(name)


def number_sql(df: DataFrame, name: str) -> str:
    """Return SQL that casts a numeric column to double, converting NaN to null."""
    value_expr = value_sql(df, name)
    data_type = df.schema[name].dataType
    if not isinstance(data_type, NumericType):
        raise SchemaError(
            f"Column {name!r} must be numeric, not {data_type.simpleString()}"
        )
    return f"double({value_expr})"


def double_sql(number: float | None) -> str:
    """Return SQL for a double literal at full precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN converted to null."""
    return expr(value_sql(df, name))


def as_double(df: DataFrame, name: str) -> Column:
    """Cast a numeric column to double, converting NaN to null."""
    return expr(number_sql(df, name))


def double(number: float | None) -> Column:
    """Return a double literal, or a null of type double for ``None``."""
    return expr(double_sql(number))


def is_present(df: DataFrame, name: str) -> Column:
    """Check that a column is not missing. The plain null check enables predicate pushdown."""
    return expr(
        f"{quote_identifier(name)} IS NOT NULL AND {value_sql(df, name)} IS NOT NULL"
    )


def missing_count(df: DataFrame, names: Iterable[str]) -> Column:
    """Count the missing values in each row across the given columns."""
    return expr(
        " + ".join(f"int({value_sql(df, name)} IS NULL)" for name in names) or "0"
    )


def missing_column_names(df: DataFrame, names: Iterable[str]) -> Column:
    """List which of the given columns are missing in each row, sorted and comma-separated."""
    missing_names = [
        when(isnull(nan_to_null(df, name)), name) for name in sorted(names)
    ]
    return concat_ws(",", *missing_names)
