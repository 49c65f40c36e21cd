import pytest

from segmentry.operators.sketches import (
    approx_group_quantiles,
    approx_quantiles,
    approx_summary,
    approx_top_values,
)
from tests.brute_force import assert_near_quantile
from tests.support import NAN, assert_same_rows, collect_rows


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark):
    df = spark.range(0, 400_000, 1, 6).selectExpr(
        "exp(3 * randn(1)) AS x", "id % 3 = 0 AS hot"
    )
    pdf = df.toPandas()
    [summary] = approx_summary(df, ["x"]).collect()
    assert (summary.n_values, summary.min_value, summary.max_value) == (
        400_000,
        pdf.x.min(),
        pdf.x.max(),
    )
    assert summary.n_unique == pytest.approx(400_000, rel=0.05)
    for probability, estimate in zip(
        (0.25, 0.5, 0.75), (summary.q1, summary.q2, summary.q3)
    ):
        assert_near_quantile(pdf.x, probability, estimate, 0.001)
    for group in approx_group_quantiles(df, "x", ["hot"]).collect():
        assert_near_quantile(pdf.x[pdf.hot == group.hot], 0.75, group.q3, 0.01)


def test_all_missing_column_is_included_in_results(table):
    df = table("zero double, gap double", [(0.0, NAN), (-0.0, None), (NAN, None)])
    expected = [("zero", 2, 1, *[0.0] * 5), ("gap", 0, 0, *[None] * 5)]
    assert_same_rows(approx_summary(df, df.columns), expected)
    assert approx_quantiles(df, df.columns, [0.5]) == {
        "zero": (2, [0]),
        "gap": (0, [None]),
    }


def test_sketches_merge_across_many_partitions(spark):
    df = spark.range(0, 6000, 1, 300).selectExpr("IF(id % 3 = 0, 0, id) AS x")
    assert approx_top_values(df, "x", n=1).first().approx_count == pytest.approx(
        2000, abs=6
    )
    assert approx_quantiles(df, ["x"], [0.25]) == {"x": (6000, [0])}


def test_top_values_finds_heavy_hitters_in_long_tailed_data(spark):
    df = spark.range(200_000).selectExpr(
        "string(IF(id % 2 = 0, -ceil(log2(id + 2)), id)) AS s"
    )
    exact_counts = df.toPandas().s.value_counts()
    top_values = approx_top_values(df, "s", n=5).collect()
    assert [row.s for row in top_values] == list(exact_counts.index[:5])
    assert all(abs(row.approx_count - exact_counts[row.s]) <= 200 for row in top_values)


def test_top_values_returns_n_rows_when_all_values_are_unique(spark):
    for n_rows in (3073, 3080, 50_000):
        df = spark.range(0, n_rows, 1, 1).selectExpr("string(id) AS s")
        assert len({row.s for row in approx_top_values(df, "s").collect()}) == 20


def test_top_values_returns_fewer_than_n_rows_for_low_cardinality(table):
    df = table("s string", ["", "", "", "a", "a", "A", None])
    assert collect_rows(approx_top_values(df, "s")) == [
        (1, "", 3, 6),
        (2, "a", 2, 6),
        (3, "A", 1, 6),
    ]
    assert collect_rows(approx_top_values(df.limit(0), "s")) == []


def test_sketches_handle_filter_matching_no_rows(spark):
    df = spark.range(100).where("id * id = 2")
    assert collect_rows(approx_top_values(df, "id")) == []
    assert collect_rows(approx_summary(df, ["id"])) == [("id", 0, 0, *[None] * 5)]
