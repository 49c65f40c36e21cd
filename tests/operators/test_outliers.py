import pytest

from segmentry.operators.outliers import (
    fence_report,
    fit_fences,
    group_outlier_rows,
    add_outlier_columns,
    outlier_rows,
    outlier_summary,
)
from tests.support import NAN, assert_same_rows, collect_rows, collect_values


@pytest.fixture
def measured(table):
    values = [(1, -90.0), (2, 2.0), (3, 3.0), (4, 4.0), (100, 7.0), (None, NAN)]
    return table(
        "id int, `x.y` int, edge double, gap double",
        [(i, *v, None) for i, v in enumerate(values)],
    )


def test_only_values_strictly_above_upper_fence_are_outliers(measured):
    assert collect_rows(outlier_rows(measured, "x.y")) == [
        (4, 100, 7.0, None, 7.0, 93.0)
    ]
    assert (
        collect_rows(outlier_rows(measured, "edge"))
        == collect_rows(outlier_rows(measured, "gap"))
        == []
    )


def test_excess_is_zero_within_fence_and_null_for_missing_values(measured):
    scored_df = add_outlier_columns(measured, exempt=["id"])
    assert scored_df.columns[4:] == ["x.y_outliers", "edge_outliers", "gap_outliers"]
    assert collect_values(scored_df, "x.y_outliers") == [0, 0, 0, 0, 93, None]
    assert_same_rows(
        add_outlier_columns(scored_df, exempt=["id"]), collect_rows(scored_df)
    )


def test_summary_includes_columns_without_outliers(measured):
    assert collect_rows(
        outlier_summary(add_outlier_columns(measured, exempt=["id", "gap"]))
    ) == [
        ("x.y_outliers", 1, 93, None, 93, 93, 93, 93, 93),
        ("edge_outliers", 0, *[None] * 7),
    ]


def test_fence_filter_keeps_rows_with_missing_values(measured):
    fences = fit_fences(measured, ["x.y", "edge", "gap"])
    assert collect_values(measured.filter(fences.is_within(measured)), "id") == [
        0,
        1,
        2,
        3,
        5,
    ]


def test_fence_report_has_one_row_per_column_and_multiplier(measured):
    assert collect_rows(fence_report(measured, ["x.y", "gap"], [1.5, 48])) == [
        ("x.y", 1.5, 5, 2, 4, 2, 7, 1),
        ("x.y", 48, 5, 2, 4, 2, 100, 0),
        ("gap", 1.5, 0, None, None, None, None, 0),
        ("gap", 48, 0, None, None, None, None, 0),
    ]


def test_fences_are_computed_per_group(table):
    rows = [(group, x) for group in ("a", None) for x in (1, 2, 3, 4, 100)] + [
        ("alone", 1000)
    ]
    outliers_df = group_outlier_rows(table("g string, x int", rows), "x", ["g"])
    assert_same_rows(outliers_df, [("a", 100, 7.0, 93.0)])


def test_raises_on_negative_multiplier(measured):
    with pytest.raises(ValueError, match="multiplier"):
        add_outlier_columns(measured, k=-1)
