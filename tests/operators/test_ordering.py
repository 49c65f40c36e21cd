from segmentry.operators.ordering import (
    head,
    head_transposed,
    add_sort_position,
    sort_by_keys,
    sort_by_value,
)
from tests.support import NAN, get_physical_plan, collect_rows, collect_values


def test_missing_values_sort_last_in_both_directions(table):
    df = table("id int, x double", [(5, None), (4, 1.0), (3, NAN), (2, 9.0), (1, 1.0)])
    assert collect_values(sort_by_value(df, "x", ["id"]), "id") == [2, 1, 4, 3, 5]
    assert collect_values(sort_by_keys(df, ["x", "id"]), "id") == [1, 4, 2, 3, 5]
    assert collect_values(head(df, "id", 2), "id") == [1, 2]


def test_sort_positions_are_consecutive_across_partitions_and_files(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 50, id * 7 % 101) AS x")
    numbered_df = add_sort_position(sort_by_value(df, "x", ["id"]))
    expected = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert len(numbered_df.inputFiles()) > 24
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    assert collect_rows(numbered_df.orderBy("sort_position")) == [
        (*row, position) for position, row in enumerate(expected, start=1)
    ]


def test_add_sort_position_handles_empty_input(table):
    assert collect_rows(add_sort_position(table("x int", []))) == []


def test_head_transposed_formats_numbers_and_pads_with_nulls(table):
    rows = [(2, 0.125, 7_000_000_000, " a "), (1, -1234.5, None, ""), (3, NAN, 1, None)]
    preview_df = head_transposed(
        table("id int, `x.y` double, n bigint, s string", rows), "id", 4
    )
    assert collect_rows(preview_df) == [
        ("x.y", 0, "-1,234.50", "0.12", None, None),
        ("n", 1, None, "7000000000", "1", None),
        ("s", 2, "", " a ", None, None),
    ]
