"""Row-level expressions: binning, flags, clamping, truncation and display formatting."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    format_number,
    from_json,
    lit,
    shiftrightunsigned,
    when,
)
from pyspark.sql.types import DataType, FractionalType

from segmentry.functions.columns import nan_to_null


@dataclass(frozen=True)
class Bands:
    """Labelled bins that exclude their lower edge and include their upper edge."""

    edges: Sequence[float]
    labels: Sequence[str]

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "Bands need at least one label, and one more edge than labels"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"Band edges must increase, got {list(self.edges)}")

    def label(self, value: Column) -> Column:
        """Return the value's bin label, or null if the value is missing or out of range."""
        label_expr = when(value <= self.edges[0], None)
        for upper_edge, bin_label in zip(self.edges[1:], self.labels):
            label_expr = label_expr.when(value <= upper_edge, bin_label)
        return label_expr


def equals_flag(value: Column, level: Any) -> Column:
    """Compare the value to ``level`` with null-safe equality; missing values yield false."""
    return value.eqNullSafe(level)


def level_index(df: DataFrame, name: str, levels: Sequence[Any]) -> Column:
    """Return the zero-based index of a column's value in ``levels``; null if missing or absent."""
    value = nan_to_null(df, name)
    levels_array = constant_array(levels, df.schema[name].dataType.simpleString())
    position = array_position(levels_array, value).cast("int")
    return when(position > 0, position - 1)


def clamp_negative_to_zero(value: Column) -> Column:
    """Replace negative values with zero. Unlike ``greatest``, this preserves missing values."""
    return when(value < 0, 0).otherwise(value)


def truncate_to_integer(value: Column) -> Column:
    """Truncate a number toward zero, returning null if it is missing or overflows 64 bits."""
    return value.try_cast("bigint")


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / 2**53


def format_for_display(value: Column, data_type: DataType) -> Column:
    """Format a value as a string. Fractional types get two decimals and thousands separators."""
    if isinstance(data_type, FractionalType):
        return format_number(value, 2)
    return value.cast("string")


def constant_array(items: Sequence[Any], element_type: str) -> Column:
    """Build an array literal of numbers, strings, arrays or structs (passed as dicts).

    The array is sent to the JVM in a single call and constant-folded. The generated code does not
    depend on its contents, so an iterative job compiles it only once.
    """
    return from_json(
        lit(json.dumps(list(items), default=str)), f"array<{element_type}>"
    )
