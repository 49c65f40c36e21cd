import math
from collections import Counter

import pytest

from segmentry.operators.splitting import (
    SplitRule,
    separate_splits,
    split_keyless,
    split_shapes,
    split_three_way,
    stable_split,
    stratified_split,
)
from tests.brute_force import assert_exact_split
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_values,
)


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (150, (101, 26, 23)),
        (200, (136, 34, 30)),
    ],
)
def test_split_sizes_are_exact(spark, n, sizes):
    split_df = split_three_way(spark.range(n), ["id"])
    names = ("train", "validate", "test")
    assert_same_rows(
        split_shapes(split_df), [(name, size, 1) for name, size in zip(names, sizes)]
    )
    assert SplitRule().sizes(n) == dict(zip(names, sizes))


def test_large_split_is_exact_uniform_and_shuffle_free(spark):
    split_df = split_three_way(spark.range(500_003), ["id"])
    pdf = split_df.toPandas()
    assert_exact_split(pdf.split)
    train_fractions = (pdf.split == "train").groupby(pdf.id * 10 // len(pdf)).mean()
    assert train_fractions.between(0.67, 0.69).all()
    assert "Exchange" not in get_physical_plan(split_df)


def test_split_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).selectExpr("string(id) AS `my.key`")
    baseline = collect_rows(split_three_way(df, ["my.key"]))
    assert_same_rows(split_three_way(df.repartition(7), ["my.key"]), baseline)
    assert collect_rows(split_three_way(df, ["my.key"], SplitRule(seed=5))) != baseline


@pytest.mark.parametrize(
    ("rule", "sizes"),
    [
        (SplitRule(0, 0.3), [70, 30, 0]),
        (SplitRule(0.07, 0), [93, 0, 7]),
        (SplitRule(1, 1), [0, 0, 100]),
    ],
)
def test_custom_split_fractions(spark, rule, sizes):
    splits = separate_splits(split_three_way(spark.range(100), ["id"], rule))
    assert [split_df.count() for split_df in splits] == sizes


@pytest.mark.parametrize("broadcasts", [True, False])
def test_stratified_split_is_exact_per_stratum(request, table, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    strata = [1.0] + [2.0] * 2 + [3.0] * 4000 + [None, NAN] * 10
    df = table("id int, `s.t` double", list(enumerate(strata)))
    pdf = stratified_split(df, ["id"], "s.t").toPandas()
    assert sorted(pdf.id) == list(range(len(strata)))
    for _, stratum in pdf.groupby("s.t", dropna=False):
        assert_exact_split(stratum.split)
        assert set(stratum.n_stratum) == {len(stratum)}


def test_keyless_split_distributes_duplicate_rows_across_splits(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 1000) AS a", "IF(id % 2 = 0, 1L, NULL) AS b"
    )
    split_rows = collect_rows(split_keyless(df))
    assert Counter(row[:2] for row in split_rows) == Counter(collect_rows(df))
    assert_exact_split(row[2] for row in split_rows)
    assert Counter(split_rows)[None, 1, "train"] == pytest.approx(68_000, rel=0.01)
    assert Counter(collect_rows(split_keyless(df.repartition(3)))) == Counter(
        split_rows
    )


def test_stable_split_preserves_assignments_as_table_grows(spark):
    before = collect_values(stable_split(spark.range(2000), ["id"]), "split")
    after = collect_values(stable_split(spark.range(50_000), ["id"]), "split")
    assert after[:2000] == before
    for name, fraction in {"train": 0.68, "validate": 0.17, "test": 0.15}.items():
        tolerance = 4 * math.sqrt(50_000 * fraction * (1 - fraction))
        assert after.count(name) == pytest.approx(50_000 * fraction, abs=tolerance)
