"""Binning of numeric columns and one-hot encoding of categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, concat, expr, lit

from segmentry.functions.columns import SchemaError, col, as_double, nan_to_null
from segmentry.functions.scalars import Bands, equals_flag
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_lookup
from segmentry.operators.ordering import add_sort_position


def add_bands(df: DataFrame, name: str, bands: Bands, output: str) -> DataFrame:
    """Add an ``output`` column containing the band label for each value."""
    return df.withColumn(output, bands.label(as_double(df, name)))


def binary_flag(df: DataFrame, name: str, level: Any, output: str) -> DataFrame:
    """Replace a column with a boolean ``output`` column, true only where it equals ``level``."""
    flagged_df = df.withColumn(name, equals_flag(nan_to_null(df, name), level))
    return flagged_df.withColumnRenamed(name, output)


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding for a fixed list of levels, with the first dropped as the baseline.

    The baseline, missing values and unknown levels are all encoded as zeros.
    """

    column: str
    levels: list[Any]

    @property
    def names(self) -> list[str]:
        """The indicator column names, ``<column>_<level>``, in level order."""
        return [f"{self.column}_{level}" for level in self.levels[1:]]

    def transform(self, df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
        """Add a 0/1 column per non-baseline level. ``names`` overrides the default column names."""
        names = self.names if names is None else names
        if len({name.lower() for name in names}) < len(names):
            raise SchemaError(
                f"Spark cannot tell the columns {names} apart; rename them or use one_hot_array"
            )
        value = nan_to_null(df, self.column)
        flags = (equals_flag(value, level).cast("int") for level in self.levels[1:])
        return df.withColumns(dict(zip(names, flags, strict=True)))


def indicator_levels(df: DataFrame, name: str) -> DataFrame:
    """Return all distinct levels except the lowest, with ``indicator_no`` and ``indicator_name``.

    The levels are not collected to the driver, so high-cardinality columns are supported.
    """
    levels_df = (
        filter_not_null(df, [name]).select(col(name)).distinct().orderBy(col(name))
    )
    return (
        add_sort_position(levels_df)
        .filter("sort_position > 1")
        .select(
            col(name),
            expr("int(sort_position - 2) AS indicator_no"),
            concat(lit(f"{name}_"), col(name).cast("string")).alias("indicator_name"),
        )
    )


def one_hot_array(df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Add the one-hot array ``indicators`` and the name of its active indicator, ``hot_column``.

    ``levels_df`` is the output of ``indicator_levels``. Missing values and values not found in it
    are encoded as all zeros.
    """
    n_indicators = levels_df.count()
    zero = lit(0)
    hot_index = F.col("_place")
    one_hot = concat(
        array_repeat(zero, hot_index),
        array(lit(1)),
        array_repeat(zero, n_indicators - hot_index - 1),
    )
    new_columns = {
        "indicators": coalesce(one_hot, array_repeat(zero, n_indicators)),
        "hot_column": F.col("_name"),
    }
    name = levels_df.columns[0]
    indexed_df = join_lookup(df, levels_df.toDF(name, "_place", "_name"), [name])
    return indexed_df.withColumns(new_columns).drop("_place", "_name")
