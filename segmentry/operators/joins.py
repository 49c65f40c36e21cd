"""Join helpers that handle data skew in the join keys."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from segmentry.functions.columns import (
    SchemaError,
    columns_except,
    quote_identifiers,
    value_sql,
)
from segmentry.operators.sizes import (
    check_broadcastable,
    is_estimated_broadcastable,
    is_measured_broadcastable,
)
from segmentry.session import shuffle_partitions
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import materialize

_SAMPLED_ROWS_PER_TASK = 200


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    match_nulls: bool = False,
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has at most a few rows per join key.

    The lookup is broadcast if it is small enough. Otherwise, rows with hot keys are joined
    separately by broadcasting only their matching lookup rows, and the remaining rows are
    shuffled. This scans both sides more than once, so materialize the lookup if it is expensive to
    compute. Pass ``skewed=False`` to skip hot key detection.
    """
    join = partial(_join_on_keys, keys=keys, how=how, match_nulls=match_nulls)
    [is_small] = check_broadcastable([lookup])
    if is_small or not skewed or is_estimated_broadcastable(rows):
        return join(rows, lookup, is_small)
    hot_key_hashes = hot_fingerprints(rows, keys)
    if not hot_key_hashes:
        return join(rows, lookup, False)

    hot_keys_df = broadcast(
        literal_table(rows.sparkSession, zip(hot_key_hashes), "_hot bigint")
    )
    row_is_hot, lookup_is_hot = (
        expr(f"_hot = {_join_key_hash_sql(df, rows, keys)}") for df in (rows, lookup)
    )
    hot_lookup_df = lookup.join(hot_keys_df, lookup_is_hot, "left_semi")
    hot_joined_df = join(
        rows.join(hot_keys_df, row_is_hot, "left_semi"),
        hot_lookup_df,
        is_measured_broadcastable(hot_lookup_df),
    )
    return hot_joined_df.union(
        join(rows.join(hot_keys_df, row_is_hot, "left_anti"), lookup, False)
    )


def _join_on_keys(
    rows: DataFrame,
    lookup: DataFrame,
    is_small: bool,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    value_columns = columns_except(lookup, keys)
    eq_op = "<=>" if match_nulls else "="
    if duplicate_columns := [name for name in value_columns if name in rows.columns]:
        raise SchemaError(
            f"Both sides of the join have the columns {duplicate_columns}"
        )
    aliased_keys = (
        f"{value_sql(lookup, key)} AS _key{i}" for i, key in enumerate(keys)
    )
    right_df = lookup.selectExpr(*aliased_keys, *quote_identifiers(value_columns))
    condition = " AND ".join(
        f"{value_sql(rows, key)} {eq_op} _key{i}" for i, key in enumerate(keys)
    )
    # The merge hint stops Spark from auto-broadcasting a table whose size it underestimates.
    joined_df = rows.join(
        right_df.hint("broadcast" if is_small else "merge"), expr(condition), how
    )
    return joined_df.drop(*right_df.columns[: len(keys)])


def _join_key_hash_sql(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> str:
    """Build SQL to hash the join key, cast to the types in ``reference_df`` so both sides match."""
    dtypes = dict(reference_df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({value_sql(df, k)} AS {dtypes[k]})' for k in keys)})"


def hot_fingerprints(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, those with more rows than half an average shuffle partition.

    There are at most two such keys per partition. Key frequencies are estimated from a sample
    whose size scales with the number of partitions.
    """
    n_rows = max(rows.count(), 1)
    rows_per_task = n_rows / shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sample_df = rows.selectExpr(
        f"{_join_key_hash_sql(rows, rows, keys)} AS key"
    ).sample(fraction, seed=0)
    hot_keys_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") > fraction * rows_per_task / 2)
    )
    return [key_hash for key_hash, _ in hot_keys_df.collect()]


def join_lookups(rows: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Left-join each lookup on its first column, keeping rows with null or unmatched keys."""
    for lookup, is_small in zip(lookups, check_broadcastable(lookups)):
        if is_small:
            rows = _join_on_keys(rows, lookup, True, lookup.columns[:1])
        else:
            # A skew join scans its input several times; materialize to avoid recomputing prior joins.
            rows = join_lookup(materialize(rows), lookup, lookup.columns[:1])
    return rows


def join_aggregated(
    entities_df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that have each just been aggregated to one row per key.

    Both are already partitioned by the key, so a sort-merge join adds no shuffle and has no skew.
    """
    return entities_df.join(aggregated_df.hint("merge"), list(keys))


def full_outer_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two DataFrames with one row per key, keeping unmatched rows from both sides."""
    return left_df.join(right_df, list(keys), "full")
