"""Exact order statistics without a full sort or loading a whole group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
uses iterative histogram refinement instead:

1. Bucket values into cells by their leading bits, recording each cell's count, min and max.
   Cumulative counts identify the cell containing each target rank, called the rank's *bracket*.
2. Split each bracket that still spans multiple values into 65,536 cells, and count again.

Low-cardinality columns resolve in one pass, millions of distinct values in two, and no input needs
more than five. Each pass is a scan with partial aggregation, so duplicates and skewed groups are
reduced before the shuffle, and a task processes at most one bounded histogram at a time.

The input must have a non-null ``value`` column (double or bigint) and the grouping columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from segmentry.operators.joins import join_lookup
from segmentry.operators.sizes import is_estimated_broadcastable
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import materialize_with_count

# Maps a group's size to the zero-based ranks to select from it.
RankSelector = Callable[[Column], Sequence[Column]]

# Significant bits used to assign first-pass cells. Grouped statistics use coarser cells so that
# the combined histograms of many groups stay much smaller than one task's input.
_COLUMN_BITS, _GROUP_BITS = 9, 5
_CELLS_PER_BRACKET = 65_536


def column_order_statistics(
    unpivoted_df: DataFrame, rank_selector: RankSelector
) -> dict[int, tuple[int, dict]]:
    """Return the value count and the value at each target rank for every non-empty ``column_no``.

    The inner dictionary is keyed by index into the output of ``rank_selector``. The number of
    columns bounds the number of brackets, so they are collected to the driver between passes.
    """
    group_keys = ["column_no"]
    brackets_df = _initial_brackets(
        unpivoted_df, group_keys, rank_selector, _COLUMN_BITS
    )
    results = {}
    while True:
        unresolved = []
        for bracket in brackets_df.collect():
            if bracket.low < bracket.high:
                unresolved.append(bracket)
            else:
                results.setdefault(bracket.column_no, (bracket.n, {}))[1][
                    bracket.slot
                ] = bracket.low
        if not unresolved:
            return results
        spans = {
            (bracket.column_no, bracket.low, bracket.high) for bracket in unresolved
        }
        span_schema = brackets_df.select(*group_keys, "low", "high").schema
        brackets_df = _narrow_brackets(
            unpivoted_df,
            group_keys,
            literal_table(unpivoted_df.sparkSession, unresolved, brackets_df.schema),
            literal_table(unpivoted_df.sparkSession, spans, span_schema),
            _COLUMN_BITS,
        )


def group_order_statistics(
    df: DataFrame, group_keys: Sequence[str], rank_selector: RankSelector
) -> DataFrame:
    """Return each group's size ``n`` and its target ranks' values as ``found_0``, ``found_1``, ...

    The number of groups is unbounded, so brackets are materialized between passes rather than
    collected. An out-of-range rank yields null.
    """
    brackets_df, n_unresolved = _materialize_brackets(
        _initial_brackets(df, group_keys, rank_selector, _GROUP_BITS)
    )
    while n_unresolved:
        unresolved_df = brackets_df.filter("low < high")
        spans_df = unresolved_df.select(*group_keys, "low", "high").distinct()
        narrowed_df = _narrow_brackets(
            df, group_keys, unresolved_df, spans_df, _GROUP_BITS
        )
        brackets_df, n_unresolved = _materialize_brackets(
            brackets_df.filter("low = high").unionByName(narrowed_df)
        )
    n_ranks = len(rank_selector(col("n")))
    agg_exprs = [
        expr(f"max(IF(slot = {i}, low, NULL)) AS found_{i}") for i in range(n_ranks)
    ]
    return brackets_df.groupBy(*group_keys, "n").agg(*agg_exprs)


def _materialize_brackets(brackets_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the brackets and count those unresolved. Coalesce to one partition if small."""
    materialized_df, n_unresolved = materialize_with_count(
        brackets_df, expr("low < high")
    )
    return (
        materialized_df.coalesce(1)
        if is_estimated_broadcastable(materialized_df)
        else materialized_df
    ), n_unresolved


def _initial_brackets(
    df: DataFrame, group_keys: Sequence[str], rank_selector: RankSelector, bits: int
) -> DataFrame:
    cells_df = _count_cells(df, group_keys, _initial_cell_sql("value", bits))
    with_totals_df = cells_df.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*group_keys))
    )
    target_ranks = array(*rank_selector(col("n"))).cast("array<bigint>")
    per_rank_df = with_totals_df.select(
        "*", posexplode(target_ranks).alias("slot", "rank")
    )
    return _find_rank_cells(per_rank_df, group_keys)


def _narrow_brackets(
    df: DataFrame,
    group_keys: Sequence[str],
    brackets_df: DataFrame,
    spans_df: DataFrame,
    bits: int,
) -> DataFrame:
    """Narrow each bracket to the cell containing its rank. Ranks in one span share a histogram."""
    span_lookup_df = spans_df.selectExpr(
        *group_keys,
        f"{_initial_cell_sql('low', bits)} AS region",
        "low AS span_low",
        "high AS span_high",
    )
    candidates_df = df.selectExpr("*", f"{_initial_cell_sql('value', bits)} AS region")
    in_region_df = join_lookup(
        candidates_df,
        span_lookup_df,
        [*group_keys, "region"],
        "inner",
        match_nulls=True,
    )
    in_span_df = in_region_df.filter("value BETWEEN span_low AND span_high")
    span_keys = [*group_keys, "span_low"]
    cell_sql = (
        f"floor((value - span_low) / (span_high - span_low) * {_CELLS_PER_BRACKET})"
    )
    target_ranks_df = brackets_df.selectExpr(
        *group_keys, "low AS span_low", "n", "slot", "rank"
    )
    cells_df = _count_cells(in_span_df, span_keys, cell_sql)
    per_rank_df = join_lookup(
        cells_df, target_ranks_df, span_keys, "inner", match_nulls=True, skewed=False
    )
    return _find_rank_cells(per_rank_df, group_keys)


def _count_cells(df: DataFrame, keys: Sequence[str], cell_sql: str) -> DataFrame:
    """Build a histogram per key. Each cell from ``cell_sql`` must cover a contiguous value range."""
    window = Window.partitionBy(*keys).orderBy("low")
    return (
        df.groupBy(*keys, expr(f"{cell_sql} AS cell"))
        .agg(
            expr("count(*) AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumn("before", F.sum("size").over(window) - col("size"))
    )


def _find_rank_cells(cells_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Select the cell containing each rank, and make the rank relative to the start of that cell.

    A rank at the cell's first or last position resolves immediately to the cell's min or max.
    """
    return cells_df.filter("rank >= before AND rank < before + size").selectExpr(
        *group_keys,
        "n",
        "slot",
        "IF(rank = before + size - 1, high, low) AS low",
        "IF(rank = before, low, high) AS high",
        "rank - before AS rank",
    )


def _initial_cell_sql(name: str, bits: int) -> str:
    """Build SQL for the first-pass cell ID, a hash of the leading bits from Veltkamp splitting.

    Values are scaled down to prevent overflow. The rounded values all end in zero bits, so they are
    hashed to distribute them evenly across the aggregation's hash table.
    """
    scaled_sql = f"(double({name}) * {2.0**-60!r}D)"
    product_sql = f"({scaled_sql} * {2 ** (53 - bits) + 1}D)"
    return (
        f"xxhash64(nanvl({product_sql} - ({product_sql} - {scaled_sql}), {scaled_sql}))"
    )
