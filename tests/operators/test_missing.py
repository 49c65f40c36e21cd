import pytest

from segmentry.operators.imputation import fit_imputer
from segmentry.operators.missing import (
    clean_table,
    drop_incomplete_rows,
    drop_sparse_columns,
    drop_sparse_rows,
    fit_sparsity_filter,
    handle_missing,
    required_count,
)
from tests.support import NAN, assert_same_rows, collect_rows, collect_values


@pytest.fixture
def ragged(table):
    rows = [
        (1, 1.0, "", 1),
        (2, 1.0, "x", None),
        (3, 1.0, None, None),
        (4, NAN, None, None),
        (5, None, None, None),
    ]
    return table("id int, `a.b` double, `c d` string, rare int", rows)


@pytest.mark.parametrize(
    ("proportion", "total", "count"),
    [(0.5, 5, 2), (0.5, 7, 4), (0.75, 6, 4), (0.35, 90, 32), (0.6, 0, 0), (1, 9, 9)],
)
def test_required_count_rounds_half_to_even(proportion, total, count):
    assert required_count(proportion, total) == count


@pytest.mark.parametrize("proportion", [-0.1, 1.5, NAN])
def test_raises_on_proportion_outside_unit_interval(ragged, proportion):
    with pytest.raises(ValueError, match="between 0 and 1"):
        fit_sparsity_filter(ragged, row_proportion=proportion)


def test_non_null_threshold_is_inclusive(ragged):
    assert drop_sparse_columns(ragged, 0.5).columns == ["id", "a.b", "c d"]
    assert collect_values(drop_sparse_rows(ragged, 0.75), "id") == [1, 2]
    assert collect_values(drop_incomplete_rows(ragged), "id") == [1]


def test_row_threshold_applies_after_dropping_columns(ragged):
    assert collect_rows(handle_missing(ragged, 0.5, 1)) == [(1, 1.0, ""), (2, 1.0, "x")]
    assert collect_rows(clean_table(ragged, ["c d"], 0.5, 1)) == [
        (1, 1.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_exempt_column_is_kept_and_excluded_from_row_threshold(ragged):
    assert collect_values(
        fit_sparsity_filter(ragged, 0.5, 0.75, ["id"]).transform(ragged), "id"
    ) == [1, 2]
    assert collect_rows(
        fit_sparsity_filter(ragged, 1, 1, ["id"]).transform(ragged)
    ) == [(i,) for i in range(1, 6)]


def test_imputer_applies_per_column_strategy(table):
    rows = [
        (None, 1, 1.0, "b", NAN),
        (7, 2, 10.0, "", None),
        (None, None, NAN, None, None),
    ]
    df = table("c int, `m.n` int, mid double, s string, gap double", rows)
    imputer = fit_imputer(
        df, constant={"c": 0}, mean=["m.n"], median=["mid", "gap"], mode=["s"]
    )
    assert collect_rows(imputer.transform(df)) == [
        (0, 1.0, 1.0, "b", None),
        (7, 2.0, 10.0, "", None),
        (0, 1.5, 5.5, "", None),
    ]
    assert_same_rows(
        imputer.report(df.sparkSession),
        [
            ("c", "constant", "0", 2),
            ("m.n", "mean", "1.5", 1),
            ("mid", "median", "5.5", 1),
            ("gap", "median", None, 0),
            ("s", "mode", "", 1),
        ],
    )


def test_imputer_raises_on_multiple_strategies_for_same_column(ragged):
    with pytest.raises(ValueError, match="one way"):
        fit_imputer(ragged, mean=["rare"], mode=["rare"])
