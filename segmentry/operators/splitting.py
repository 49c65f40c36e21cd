"""Deterministic train, validation and test splits.

Each row's key is hashed with the seed. The lowest hashes go to test, the next to validation and the
rest to train, so the assignment is independent of row order and partitioning. Exact split sizes
need only the two hash thresholds, which are computed without sorting or shuffling rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    lit,
    posexplode,
    when,
)

from segmentry.functions.columns import quote_identifier, quote_identifiers, value_sql
from segmentry.functions.scalars import uniform
from segmentry.operators.aggregates import count_with_zero_fill
from segmentry.operators.joins import join_lookup
from segmentry.operators.missing import validate_proportions
from segmentry.operators.order_statistics import (
    column_order_statistics,
    group_order_statistics,
)
from segmentry.operators.projection import nan_to_null
from segmentry.session import shuffle_partitions
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import materialize

SPLIT = "split"
TRAIN = "train"
VALIDATE = "validate"
TEST = "test"

_COPIES_PER_BLOCK = 32_768


@dataclass(frozen=True)
class SplitRule:
    """Split fractions and seed.

    ``test`` is a fraction of all rows and ``validate`` a fraction of the remainder. The defaults
    give a 68/17/15 train/validation/test split.
    """

    test: float = 0.15
    validate: float = 0.2
    seed: int = 123

    def __post_init__(self) -> None:
        validate_proportions(self.test, self.validate)

    def draw(self, df: DataFrame, keys: Sequence[str]) -> Column:
        """Return a seeded 64-bit hash of the key columns."""
        key_exprs = [value_sql(df, key) for key in keys]
        # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
        hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in key_exprs)
        return F.expr(f"xxhash64({int(self.seed)}L, {hash_args})")

    def cut_ranks(self, n: Column) -> list[Column]:
        """Return the zero-based ranks of the last test and last validation rows out of ``n``."""
        n_test = _ceil_fraction(n, self.test)
        return [n_test - 1, n_test + _ceil_fraction(n - n_test, self.validate) - 1]

    def sizes(self, n: int) -> dict[str, int]:
        """Return the row count of each split for a table of ``n`` rows."""
        n_test = _ceil_fraction(n, self.test)
        n_validate = _ceil_fraction(n - n_test, self.validate)
        return {TRAIN: n - n_test - n_validate, VALIDATE: n_validate, TEST: n_test}


DEFAULT_SPLIT_RULE = SplitRule()


class Splits(NamedTuple):
    """The train, validation and test DataFrames."""

    train: DataFrame
    validate: DataFrame
    test: DataFrame


def _ceil_fraction(n: Column | int, fraction: float) -> Column | int:
    """Return ``ceil(n * fraction)``.

    Uses integer arithmetic, because 0.15 * n in floating point can overshoot an exact integer.
    """
    ratio = Fraction(fraction).limit_denominator(100_000)
    dividend = n * ratio.numerator + (ratio.denominator - 1)
    if isinstance(dividend, Column):
        return call_function("div", dividend, lit(ratio.denominator))
    return dividend // ratio.denominator


def _split_label(value: Column, test_max: Column, validate_max: Column) -> Column:
    return (
        when(value <= test_max, TEST)
        .when(value <= validate_max, VALIDATE)
        .otherwise(TRAIN)
    )


def split_three_way(
    df: DataFrame,
    keys: Sequence[str],
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    *,
    store_draws: bool = False,
) -> DataFrame:
    """Add a ``split`` column with exact split sizes.

    ``keys`` must be unique; otherwise use ``split_keyless``. Computing the thresholds takes several
    passes, so set ``store_draws`` to materialize the hashes when ``df`` is expensive to scan.
    """
    key_hash = rule.draw(df, keys)
    hashes_df = df.select(posexplode(array(key_hash)).alias("column_no", "value"))
    hashes_df = materialize(hashes_df) if store_draws else hashes_df
    _, thresholds = column_order_statistics(hashes_df, rule.cut_ranks).get(0, (0, {}))
    return df.withColumn(
        SPLIT, _split_label(key_hash, lit(thresholds.get(0)), lit(thresholds.get(1)))
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
) -> DataFrame:
    """Add ``n_stratum`` and ``split`` columns, with exact split sizes per value of ``target``.

    Rows with a missing target form their own stratum.
    """
    key_hash = rule.draw(df, keys)
    hashes_df = df.select(
        F.expr(f"{value_sql(df, target)} AS stratum"), key_hash.alias("value")
    )
    thresholds_df = group_order_statistics(
        hashes_df, ["stratum"], rule.cut_ranks
    ).selectExpr(
        f"stratum AS {quote_identifier(target)}",
        "n AS n_stratum",
        "found_0 AS _test",
        "found_1 AS _validate",
    )
    joined_df = join_lookup(df, thresholds_df, [target], match_nulls=True)
    split_df = joined_df.withColumn(
        SPLIT, _split_label(key_hash, col("_test"), col("_validate"))
    )
    return split_df.drop("_test", "_validate")


def split_keyless(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    """Add a ``split`` column with exact split sizes to a table that has no unique key.

    Duplicate rows are indexed so that each one hashes independently. NaN is converted to null.
    """
    indexed_df = materialize(_add_duplicate_index(nan_to_null(df)))
    return split_three_way(indexed_df, indexed_df.columns, rule).drop("_copy")


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of duplicate rows.

    Rows are counted and then exploded back out. To avoid skew, heavily duplicated rows are exploded
    in blocks distributed across tasks; a window would send all of a row's duplicates to one task.
    """
    columns = quote_identifiers(df.columns)
    counts_df = df.groupBy(*columns).agg(count("*").alias("_n"))
    block_size = _COPIES_PER_BLOCK
    overflow_blocks_df = (
        counts_df.filter(f"_n > {block_size}")
        .selectExpr(
            "*", f"explode(sequence({block_size}L, _n - 1, {block_size}L)) AS _first"
        )
        .repartition(shuffle_partitions(df.sparkSession), *columns, "_first")
    )
    blocks_df = counts_df.selectExpr("*", "0L AS _first").unionByName(
        overflow_blocks_df
    )
    index_expr = (
        f"explode(sequence(_first, least(_first + {block_size}, _n) - 1)) AS _copy"
    )
    return blocks_df.selectExpr(*columns, index_expr)


def stable_split(
    df: DataFrame, keys: Sequence[str], rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Add a ``split`` column based only on the key, so assignments are stable as the table grows.

    Rows with the same key get the same split, and split sizes are approximate. Requires no scan of
    the table and also works on streaming DataFrames.
    """
    uniform_value = 1 - uniform(rule.draw(df, keys))
    holdout_fraction = 1 - (1 - rule.test) * (1 - rule.validate)
    return df.withColumn(
        SPLIT, _split_label(uniform_value, lit(rule.test), lit(holdout_fraction))
    )


def separate_splits(split_df: DataFrame) -> Splits:
    """Separate a table into train, validation and test DataFrames by its ``split`` column."""
    subsets = (
        split_df.filter(col(SPLIT) == name).drop(SPLIT) for name in Splits._fields
    )
    return Splits(*subsets)


def split_shapes(split_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for each split, including empty splits."""
    labels_df = split_df.select(SPLIT)
    expected_df = literal_table(
        split_df.sparkSession, [[TRAIN], [VALIDATE], [TEST]], labels_df.schema
    )
    counts_df = count_with_zero_fill(labels_df, expected_df)
    return counts_df.withColumn("n_columns", lit(len(split_df.columns) - 1))
