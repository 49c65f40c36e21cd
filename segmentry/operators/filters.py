"""Row filters designed for predicate pushdown to file and database sources."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from segmentry.functions.columns import col, is_present, require_columns


def filter_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep rows with no missing values in the given columns."""
    return df.filter(reduce(and_, (is_present(df, name) for name in names), lit(True)))


def filter_dates(
    df: DataFrame, name: str, *, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Keep rows within the inclusive date range. Rows with a null date are dropped."""
    filtered_df = filter_not_null(df, [name])
    if since:
        filtered_df = filtered_df.filter(col(name).cast("date") >= since)
    if until:
        filtered_df = filtered_df.filter(col(name).cast("date") <= until)
    return filtered_df


def filter_in_list(df: DataFrame, name: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where the column's value is in ``values``."""
    require_columns(df, [name])
    return df.filter(col(name).isin(list(values)))
