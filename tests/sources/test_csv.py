"""Tests for CSV reading, writing and parsing. All malformed files and lines are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from segmentry.functions.columns import SchemaError
from segmentry.sources.csv import import_csv, read_csv, write_csv
from segmentry.sources.csv_lines import parse_csv_lines
from segmentry.sources.scratch import scratch_path
from tests.messy_tables import EDGE_CASE_TEXTS
from tests.support import NAN, assert_same_rows, collect_rows

ANY_TEXT = st.text('",\\\n\r\t #\0a\ufeff') | st.text()


def csv_round_trip(df):
    path = scratch_path(df.sparkSession)
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def test_round_trip_preserves_numeric_and_datetime_values(table):
    rows = [
        (
            2**63 - 1,
            0.1 + 0.2,
            date(2017, 12, 31),
            datetime(2017, 1, 2, 3, 4, 5, 678901),
        ),
        (None, -5e-324, date(1900, 1, 1), None),
    ]
    df = table(
        "n bigint, `x.y` double, d date, t timestamp_ntz",
        [*rows, (None, NAN, None, None)],
    )
    assert set(collect_rows(csv_round_trip(df))) == {*rows, (None, None, None, None)}


def test_read_csv_supports_select_and_filter(table):
    df = csv_round_trip(
        table("a int, b string, c double", [(1, "x", 0.5), (2, None, 1.5)])
    )
    assert collect_rows(df.filter("b IS NULL").select("c", "a")) == [(1.5, 2)]


def test_round_trip_preserves_edge_case_strings_in_single_column(table):
    expected = [(text or None,) for text in [*EDGE_CASE_TEXTS, None]]
    assert_same_rows(
        csv_round_trip(table("s string", [*EDGE_CASE_TEXTS, None])), expected
    )


@given(st.lists(st.tuples(ANY_TEXT, ANY_TEXT), min_size=60, max_size=60))
def test_round_trip_preserves_arbitrary_strings(table, rows):
    expected = [(a or None, b or None) for a, b in rows]
    assert_same_rows(csv_round_trip(table("a string, b string", rows)), expected)


def test_import_csv_infers_schema_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Row Id,Petal.Width,Kind\n1,2,7\n")
    (tmp_path / "b.csv").write_text(
        "Row Id,Petal.Width,Kind\n7000000000,0.5, x \n2,,\n"
    )
    df = import_csv(spark, str(tmp_path), ["id", "width", "kind"])
    assert df.dtypes == [("id", "bigint"), ("width", "double"), ("kind", "string")]
    assert_same_rows(df, [(1, 2.0, "7"), (7000000000, 0.5, " x "), (2, None, None)])
    with pytest.raises(SchemaError, match="2 names for the 3 columns"):
        import_csv(spark, str(tmp_path), ["id", "width"])


def test_import_csv_with_explicit_schema_preserves_numeric_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B,C\n1,007,\n2,1.50,\n")
    df = import_csv(
        spark, str(tmp_path), StructType.fromDDL("n double, s string, x double")
    )
    assert collect_rows(df) == [(1.0, "007", None), (2.0, "1.50", None)]


@pytest.mark.parametrize("text", ["a,b\n1,oops\n", "b,a\n1,2\n"])
def test_read_csv_fails_on_malformed_value_or_header_mismatch(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_parse_csv_lines_assigns_status_to_every_line(table):
    long_text = 'ab""' * 50_000
    valid = {
        "1, a ,34.0": (1, " a ", 34),
        '"-007","x,""y""","5"': (-7, 'x,"y"', 5),
        '1,"",': (1, None, None),
        '1,"""",-2147483648': (1, '"', -(2**31)),
        f'1,"{long_text}",{"0" * 30}2': (1, 'ab"' * 50_000, 2),
    }
    rejected = {
        "skipped": ["", "id,name,n"],
        "bad_shape": [
            " ",
            "1,a",
            "1,a,2,",
            "1;a;2",
            '1,"a,2',
            '1,a"b,2',
            '1,"a" ,2',
            '1,"a,b"',
        ],
        "bad_value": [",a,2", '"id","name","n"', "9223372036854775808,a,2"]
        + [
            f"1,a,{n}"
            for n in ("2.5", "2.00", "2.", " 2", "+2", "2\n", "\u0662", "2147483648")
        ],
    }
    expected = [(line, "ok", *values) for line, values in valid.items()]
    expected += [
        (line, reason, *[None] * 3)
        for reason, lines in rejected.items()
        for line in lines
    ]
    lines_df = table("line string", [row[0] for row in expected])
    schema = StructType.fromDDL("id bigint, name string, n int")
    assert (
        collect_rows(parse_csv_lines(lines_df, "line", schema, required=["id"]))
        == expected
    )
