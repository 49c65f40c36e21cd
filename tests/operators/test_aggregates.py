import pytest
from pyspark.sql.functions import asc

from segmentry.operators.aggregates import (
    dedup_by_key,
    frequencies,
    global_mean,
    group_max,
    group_mean,
    latest_per_key,
    row_value_counts,
    value_counts,
)
from tests.support import NAN, assert_same_rows, get_physical_plan, collect_rows


def test_null_and_nan_keys_form_one_group(table):
    df = table(
        "k double, x double",
        [(None, 1.0), (NAN, 2.0), (1.0, NAN), (1.0, 3.0), (2.0, None)],
    )
    assert_same_rows(group_max(df, ["k"], "x"), [(None, 2.0), (1.0, 3.0), (2.0, None)])


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_dedup_keeps_entire_first_row_per_key(table, n_partitions):
    df = table(
        "k int, id int, v string", [(1, 9, "late"), (1, 2, None), (2, 5, "only")]
    )
    deduped_df = dedup_by_key(df.repartition(n_partitions), ["k"], [asc("id")])
    assert_same_rows(deduped_df, [(1, 2, None), (2, 5, "only")])


def test_dedup_reduces_hot_keys_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS k", "id")
    assert "row_number(), 1, Partial" in get_physical_plan(
        dedup_by_key(df, ["k"], [asc("id")])
    )


def test_latest_per_key_breaks_ties_by_lowest_non_missing_value(table):
    rows = [(1, 5, 0.6), (1, 5, 0.4), (1, 5, None), (1, 5, NAN), (1, 4, -9.0)]
    df = table("k int, day int, x double", [*rows, (2, 7, NAN), (2, 6, 1.0)])
    assert_same_rows(
        latest_per_key(df, ["k"], "day", "x"), [(1, 0.4, 5, 5), (2, None, 7, 2)]
    )


def test_value_counts_skip_nulls_and_include_unused_levels(table):
    df = table("`g.h` string", ["b", "a", "b", "A", None])
    expected = [("b", 2), ("A", 1), ("a", 1), ("unused", 0)]
    assert collect_rows(value_counts(df, "g.h", levels=["a", "unused"])) == expected


def test_row_value_counts_skip_rows_with_missing_values(table):
    df = table(
        "a double, b int", [(0.0, 1), (-0.0, 1), (0.5, 1), (NAN, 1), (0.5, None)]
    )
    assert_same_rows(row_value_counts(df, ["a", "b"]), [(0.0, 1, 2), (0.5, 1, 1)])


def test_means_skip_missing_values(table):
    df = table(
        "k int, x double", [(1, 1.0), (1, 3.0), (1, NAN), (2, None), (None, 8.0)]
    )
    assert_same_rows(group_mean(df, ["k"], ["x"]), [(1, 3, 2.0), (2, 1, None)])
    assert global_mean(df, "x") == 4
    assert global_mean(df.limit(0), "x") is None


def test_mode_ties_are_broken_by_lowest_code_point(table):
    rows = [
        ("\U0001f3e0", 2.0, None),
        ("\uff21", NAN, None),
        (None, NAN, None),
        (None, -1.0, None),
    ]
    stats = frequencies(
        table("s string, x double, gap string", rows), ["s", "x", "gap"]
    )
    assert stats == {
        "s": (2, 2, "\uff21", 1),
        "x": (2, 2, -1.0, 1),
        "gap": (0, 0, None, None),
    }
