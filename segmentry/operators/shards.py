"""Two-stage sketch aggregation and approximate frequent values.

A global aggregation sends every input task's partial sketch to a single final task. With hundreds
of thousands of input tasks that merge becomes the bottleneck, so sketches are first merged per
shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, inline, isnotnull

N_SHARDS = 256


def shard_key() -> Column:
    """Return a grouping key that is constant within each input partition."""
    return expr(f"pmod(spark_partition_id(), {N_SHARDS}) AS _shard")


def approx_frequent_values(
    df: DataFrame, value: Column, n: int, n_tracked: int
) -> tuple[int, list[tuple]]:
    """Return the row count and up to ``n`` most frequent values with their estimated counts.

    ``value`` must never be null. Each count's error is at most ``3.5 / n_tracked`` of all rows.
    """
    # Explode and sum the per-shard top-k lists, since approx_top_k_combine fails in an empty task.
    # Each shard's row count is stored as the count of a sentinel null item.
    entries_sql = (
        f"concat(approx_top_k(value, {n_tracked}, {n_tracked}), "
        "array(struct(NULL AS item, count(*) AS count)))"
    )
    per_shard = df.select(shard_key(), value.alias("value")).groupBy("_shard")
    totals_df = (
        per_shard.agg(expr(f"{entries_sql} AS entries"))
        .select(inline("entries"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_rows = totals_df.orderBy(isnotnull("item"), desc("count"), "item").take(n + 1)
    if not top_rows:
        return 0, []
    (_, n_rows), *top_values = map(tuple, top_rows)
    return n_rows, top_values
