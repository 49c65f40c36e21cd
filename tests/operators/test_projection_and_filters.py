from datetime import date, datetime

import pytest

from segmentry.functions.columns import SchemaError
from segmentry.operators.filters import filter_dates, filter_in_list, filter_not_null
from segmentry.operators.projection import (
    drop_columns,
    melt,
    nan_to_null,
    rename_columns,
    select_by_suffix,
    select_columns,
    select_numeric,
)
from tests.support import NAN, assert_same_rows, collect_rows, collect_values


@pytest.fixture
def mixed(table):
    return table(
        "id int, `a.b` float, `c d_z` double, s string, f boolean",
        [(1, NAN, 2.0, "", True)],
    )


def test_selects_columns_by_name_type_or_suffix(mixed):
    assert select_columns(mixed, ["s", "a.b"]).columns == ["s", "a.b"]
    assert drop_columns(mixed, ["a.b", "f"]).columns == ["id", "c d_z", "s"]
    assert select_numeric(mixed).columns == ["id", "a.b", "c d_z"]
    assert select_by_suffix(mixed, "_z").columns == ["c d_z"]


@pytest.mark.parametrize(
    "operator", [select_columns, drop_columns, filter_not_null, melt]
)
def test_unknown_column_raises_schema_error(mixed, operator):
    with pytest.raises(SchemaError, match="misspelt"):
        operator(mixed, ["misspelt"])


def test_rename_columns_requires_one_name_per_column(mixed):
    assert rename_columns(mixed, list("vwxyz")).columns == list("vwxyz")
    with pytest.raises(SchemaError, match="2 names for the 5 columns"):
        rename_columns(mixed, ["v", "w"])


def test_nan_to_null_replaces_nan_and_preserves_types(mixed):
    assert collect_rows(nan_to_null(mixed)) == [(1, None, 2.0, "", True)]
    assert nan_to_null(mixed).dtypes == mixed.dtypes


def test_melt_preserves_nulls_and_duplicate_rows(table):
    wide_df = table("id int, a int, `b.c` int", [(1, 5, None), (1, 5, None)])
    assert_same_rows(
        melt(wide_df, ["a", "b.c"], ["id"]), [(1, "a", 5), (1, "b.c", None)] * 2
    )


def test_filter_not_null_drops_rows_with_any_null_or_nan(table):
    df = table(
        "id int, x double, y double", [(1, 0.0, 0.0), (2, NAN, 1.0), (3, 1.0, None)]
    )
    assert collect_values(filter_not_null(df, ["x", "y"]), "id") == [1]


def test_date_bounds_are_inclusive(table):
    days = [
        date(2016, 12, 31),
        date(2017, 1, 1),
        date(2017, 12, 31),
        date(2018, 1, 1),
        None,
    ]
    df = table("d date", days)
    assert collect_values(filter_dates(df, "d", until=days[2]), "d") == days[:3]
    assert (
        collect_values(filter_dates(df, "d", since=days[1], until=days[2]), "d")
        == days[1:3]
    )


def test_filter_dates_includes_all_timestamps_on_end_date(table):
    df = table(
        "d timestamp_ntz", [datetime(2017, 12, 31, 23, 59), datetime(2018, 1, 1)]
    )
    assert filter_dates(df, "d", until=date(2017, 12, 31)).count() == 1


def test_filter_in_list_keeps_matching_values(table):
    df = table("code int", [261, 300, None, 266])
    assert collect_values(filter_in_list(df, "code", (261, 266)), "code") == [261, 266]
