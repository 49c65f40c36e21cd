"""Sorting, global row numbering and row previews."""

import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from segmentry.functions.columns import (
    col,
    columns_except,
    quote_identifiers,
    nan_to_null,
)
from segmentry.functions.scalars import format_for_display
from segmentry.operators.filters import filter_in_list, filter_not_null
from segmentry.operators.joins import join_lookup
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import materialize


def sort_by_value(df: DataFrame, name: str, ties: Sequence[str] = ()) -> DataFrame:
    """Sort by a column in descending order, with nulls and NaNs last.

    Pass a unique key as ``ties`` to make the order deterministic and to let a skewed value span
    multiple partitions.
    """
    return df.orderBy(
        nan_to_null(df, name).desc_nulls_last(),
        *(col(tiebreaker) for tiebreaker in ties),
    )


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by a composite key in ascending order, with nulls and NaNs last."""
    return df.orderBy(*(nan_to_null(df, key).asc_nulls_last() for key in keys))


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest keys, excluding null keys.

    The keys are collected first by scanning only the key column. Predicate pushdown then limits
    reads of the other columns to the few blocks that may contain those keys.
    """
    non_null_df = filter_not_null(df, [key])
    smallest_keys = [
        row[0] for row in non_null_df.select(col(key)).orderBy(col(key)).take(n)
    ]
    return filter_in_list(non_null_df, key, smallest_keys).orderBy(col(key)).limit(n)


def head_transposed(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Transpose ``head`` to one row per non-key column, with ``row_1`` to ``row_n`` as strings."""
    names = columns_except(df, [key])
    formatted_columns = [
        format_for_display(nan_to_null(df, name), df.schema[name].dataType)
        for name in names
    ]
    first_rows = head(df, key, n).select(*formatted_columns).collect()
    padding = [None] * (n - len(first_rows))
    transposed_rows = [
        (name, i, *(row[i] for row in first_rows), *padding)
        for i, name in enumerate(names)
    ]
    row_columns = ", ".join(f"row_{i + 1} string" for i in range(n))
    schema = f"column_name string, column_no int, {row_columns}"
    return literal_table(df.sparkSession, transposed_rows, schema)


def add_sort_position(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based row number, ``sort_position``, to a sorted DataFrame of any size."""
    return add_sort_position_from_files(materialize(sorted_df))


def add_sort_position_from_files(scan_df: DataFrame) -> DataFrame:
    """Add ``sort_position`` to a scan of Parquet files that Spark wrote from a sorted DataFrame.

    The position is the row's index within its file plus the row count of all preceding files. This
    collects only one count per file, whereas a global window would shuffle all rows to a single
    partition.
    """
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    row_counts = dict(indexed_df.groupBy("_file").count().collect())
    files = sorted(row_counts, key=_part_file_sort_key)
    file_offsets = zip(
        files, accumulate((row_counts[file] for file in files), initial=0)
    )
    offsets_df = literal_table(
        scan_df.sparkSession, file_offsets, "_file string, _before bigint"
    )
    return join_lookup(indexed_df, offsets_df, ["_file"]).selectExpr(
        *quote_identifiers(scan_df.columns), "_before + _place + 1 AS sort_position"
    )


def _part_file_sort_key(file_name: str) -> tuple[int, int]:
    """Parse the partition ID and file counter from a name like ``part-00007-…-c002…``."""
    partition_id, file_counter = re.match(
        r"part-(\d+)-.*[-.]c(\d+)\.", file_name
    ).groups()
    return int(partition_id), int(file_counter)
