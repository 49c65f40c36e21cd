from datetime import date

import pytest

from segmentry.operators.profile import (
    lookup_code_coverage,
    column_info,
    describe_numeric,
    missing_patterns,
    missing_by_column,
    missing_by_row,
    null_counts,
    summarize,
    table_shape,
)
from tests.support import NAN, assert_same_rows, collect_rows


@pytest.fixture
def gappy(table):
    return table(
        "`z.1` double, b int, `a 2` string",
        [(1.0, None, ""), (NAN, None, None), (3.0, 4, "x")],
    )


def test_shape_and_column_info(gappy):
    assert collect_rows(table_shape(gappy)) == [(3, 3)]
    expected = [(0, "z.1", "double", 2), (1, "b", "int", 1), (2, "a 2", "string", 2)]
    assert collect_rows(column_info(gappy)) == expected


def test_missing_by_column_ranks_by_missing_count_then_name(gappy):
    expected = [("b", 2, 2 / 3, 1), ("a 2", 1, 1 / 3, 2), ("z.1", 1, 1 / 3, 3)]
    assert collect_rows(missing_by_column(gappy)) == expected


def test_missing_by_row_groups_rows_by_missing_count(gappy):
    assert collect_rows(missing_by_row(gappy)) == [
        (0, 0, 1, 1),
        (1, 1 / 3, 1, 2),
        (3, 1, 1, 3),
    ]


def test_empty_table_still_reports_all_columns(gappy):
    expected = [("a 2", 0, None, 1), ("b", 0, None, 2), ("z.1", 0, None, 3)]
    assert collect_rows(missing_by_column(gappy.limit(0))) == expected
    assert collect_rows(missing_by_row(gappy.limit(0))) == []


def test_null_counts_by_group(gappy):
    expected = [(None, "z.1", 2, 1, 0.5), (None, "a 2", 2, 1, 0.5)]
    expected += [(4, "z.1", 1, 0, 0.0), (4, "a 2", 1, 0, 0.0)]
    assert_same_rows(null_counts(gappy, by=["b"]), expected)


def test_reports_on_weighted_missing_patterns_match_full_table(gappy):
    duplicated_df = gappy.union(gappy)
    patterns_df = missing_patterns(duplicated_df)
    assert patterns_df.count() == 3
    for report_fn in (null_counts, missing_by_column, missing_by_row):
        assert collect_rows(report_fn(patterns_df, weight="n_rows")) == collect_rows(
            report_fn(duplicated_df)
        )


def test_statistics_are_null_with_too_few_values(table):
    rows = [(1.0, 5, None), (2.0, None, NAN), (3.0, None, None), (4.0, None, None)]
    assert_same_rows(
        describe_numeric(table("x double, one int, gap double", rows)),
        [
            ("x", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("gap", 0, *[None] * 7),
        ],
    )


def test_summarize_reports_frequencies_for_non_numeric_table(table):
    rows = [
        (date(2017, 2, 1), True, None),
        (date(2017, 1, 9), True, None),
        (None, False, None),
    ]
    assert collect_rows(summarize(table("d date, f boolean, s string", rows))) == [
        ("d", 0, "date", 3, 3, 2, *[None] * 7, 2, "2017-01-09", 1),
        ("f", 1, "boolean", 3, 3, 3, *[None] * 7, 2, "true", 2),
        ("s", 2, "string", 3, 3, 0, *[None] * 7, 0, None, None),
    ]


def test_spark_job_count_is_independent_of_column_count(spark):
    def count_jobs(n_columns):
        df = spark.range(50).selectExpr(
            *(f"id % {i + 2} AS c{i}" for i in range(n_columns))
        )
        sc = spark.sparkContext
        job_group = f"summary of {n_columns} columns"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        assert len(summarize(df).collect()) == n_columns
        assert collect_rows(missing_by_row(df)) == [(0, 0, 50, 1)]
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(300) == count_jobs(2)


def test_lookup_coverage_distinguishes_null_unmatched_and_unused_codes(table):
    df = table("a int, b int", [(1, None), (1, None), (7, None), (7, 3), (None, None)])
    lookups = {
        "first": table("a int, t string", [(1, None), (2, "x")]),
        "empty": table("b int", []),
    }
    assert_same_rows(
        lookup_code_coverage(df, lookups),
        [("first", 1, 2, 2, 1, 1), ("empty", 4, 0, 1, 1, 0)],
    )
