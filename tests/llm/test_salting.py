from collections import Counter

from pyspark.sql.functions import col, count, spark_partition_id

from segmentry.llm.salting import salted_join, with_group_totals
from tests.support import assert_same_rows, collect_rows, collect_values

ROWS = [(0 if i % 3 else i % 50, i) for i in range(3_000)]


def test_salted_join_matches_regular_join_and_spreads_hot_key(
    table, settings, no_broadcasts
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = table("key int, number int", ROWS)
    lookup_df = table(
        "key int, name string", [(key, f"key {key}") for key in range(-5, 30)]
    )
    for how in "inner", "left":
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "number", how)
        assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    partition_sizes = Counter(
        collect_values(
            joined_df.select(spark_partition_id().alias("task"), "name"), "task"
        )
    )
    assert max(partition_sizes.values()) < len(ROWS) / 4


def test_group_totals_are_added_to_all_rows_of_groups_matching_having(table):
    group_sizes = Counter(key for key, _ in ROWS)
    df = table("key int, number int", ROWS)
    size_agg = count("*").alias("size")
    totals_df = with_group_totals(
        df, ["key"], "number", size_agg, having=col("key") != 7
    )
    assert_same_rows(
        totals_df, [(key, number, group_sizes[key]) for key, number in ROWS if key != 7]
    )
