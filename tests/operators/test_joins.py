import pytest
from pyspark.sql.functions import count_if, expr, spark_partition_id

from segmentry.functions.columns import SchemaError
from segmentry.operators.joins import (
    full_outer_join,
    hot_fingerprints,
    join_aggregated,
    join_lookup,
    join_lookups,
)
from segmentry.operators.sizes import (
    BROADCAST_BYTES_KEY,
    check_broadcastable,
    is_estimated_broadcastable,
)
from segmentry.sources.scratch import materialize
from tests.event_log import recorded
from tests.support import NAN, assert_same_rows, get_physical_plan, collect_values


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")


def test_lookup_join_keeps_rows_with_null_or_unmatched_keys(table, either_way):
    df = table("a int, `b.c` int", [(1, 1), (1, 1), (1, 7), (None, 1), (7, None)])
    lookups = [
        table("a bigint, x string", [(1, "x")]),
        table("`b.c` int, y string", [(1, "y")]),
    ]
    expected = [(1, 1, "x", "y")] * 2
    expected += [(1, 7, "x", None), (None, 1, None, "y"), (7, None, None, None)]
    assert_same_rows(join_lookups(df, lookups), expected)


def test_null_and_nan_keys_match_only_in_null_safe_join(table, either_way):
    df = table("k double, id int", [(None, 1), (NAN, 2), (-0.0, 3), (5.0, 4)])
    lookup_df = table("k double, v string", [(None, "gap"), (0.0, "zero")])
    assert_same_rows(
        join_lookup(df, lookup_df, ["k"], "inner").drop("k"), [(3, "zero")]
    )
    null_safe_df = join_lookup(df, lookup_df, ["k"], "inner", match_nulls=True)
    assert_same_rows(null_safe_df.drop("k"), [(1, "gap"), (2, "gap"), (3, "zero")])


def test_lookup_join_handles_empty_input_on_either_side(table, either_way):
    df = table("k int", [1])
    lookup_df = table("k int, v int", [(1, 2)])
    assert join_lookup(df.limit(0), lookup_df, ["k"]).count() == 0
    assert_same_rows(join_lookup(df, lookup_df.limit(0), ["k"]), [(1, None)])


def test_hot_key_does_not_skew_partitions(spark, settings):
    settings(
        {
            BROADCAST_BYTES_KEY: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(0, 48_000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS k")
    lookup_df = spark.range(48_000).selectExpr("int(id) AS k", "-id AS v")
    joined_df = join_lookup(skewed_df, lookup_df, ["k"])
    partition_sizes = collect_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert not is_estimated_broadcastable(lookup_df)
    assert sum(partition_sizes) == joined_df.filter("v = -k").count() == 48_000
    assert max(partition_sizes) < 1.1 * 48_000 / 8


def test_only_tables_within_size_limit_are_broadcastable(spark):
    assert check_broadcastable(
        [spark.range(10**9), spark.range(1000), spark.range(0)]
    ) == [False, True, True]


def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(spark):
    remarks_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", "repeat('text ', 400) AS remark"
    )
    lookup_df = materialize(remarks_df)
    assert is_estimated_broadcastable(lookup_df) and check_broadcastable(
        [lookup_df, lookup_df.select("id")]
    ) == [False, True]
    assert "Broadcast" not in get_physical_plan(
        join_lookup(spark.range(100), lookup_df, ["id"])
    )


def test_broadcast_check_on_tiny_file_triggers_no_spark_job(spark):
    lookup_df = materialize(
        spark.range(0, 20, 1, 1).selectExpr("id", "string(id) AS name")
    )
    with recorded(spark) as metrics:
        assert check_broadcastable([lookup_df]) == [True]
    assert metrics.n_jobs == 0


def test_disabling_auto_broadcast_disables_explicit_broadcasts(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert check_broadcastable([spark.range(3)]) == [False]


def test_thousands_of_hot_keys_all_bypass_shuffle(spark, settings, monkeypatch):
    skewed_df = spark.range(400_000).selectExpr("IF(id % 2 = 0, id % 4000, id) AS k")
    settings({"spark.sql.shuffle.partitions": "20000", BROADCAST_BYTES_KEY: "100000"})
    hot_key_hashes = hot_fingerprints(skewed_df, ["k"])
    assert len(hot_key_hashes) == 2_000
    settings({"spark.sql.shuffle.partitions": "8"})
    monkeypatch.setattr(
        "segmentry.operators.joins.hot_fingerprints", lambda *_: hot_key_hashes
    )
    joined_df = join_lookup(
        skewed_df, spark.range(20_000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    with recorded(spark) as metrics:
        assert joined_df.agg(count_if(expr("v = -k"))).first()[0] == 200_000 + 10_000
    assert metrics.n_shuffled < 200_000 + 20_000 + 100


def test_raises_on_conflicting_column_names(table):
    df = table("k int, v int", [])
    with pytest.raises(SchemaError, match="Both sides"):
        join_lookup(df, df, ["k"])


def test_inner_and_full_outer_joins_on_unique_keys(table):
    left_df = table("k int, a int", [(1, 10), (2, 20)])
    right_df = table("k int, b int", [(2, 5), (3, 6)])
    assert_same_rows(join_aggregated(left_df, right_df, ["k"]), [(2, 20, 5)])
    assert_same_rows(
        full_outer_join(left_df, right_df, ["k"]),
        [(1, 10, None), (2, 20, 5), (3, None, 6)],
    )
