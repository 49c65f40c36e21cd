import pytest
from pyspark.sql.functions import array

from segmentry.functions.columns import (
    SchemaError,
    col,
    double,
    missing_count,
    missing_column_names,
    as_double,
)
from segmentry.functions.scalars import (
    Bands,
    clamp_negative_to_zero,
    constant_array,
    level_index,
    truncate_to_integer,
)
from segmentry.presets import BATHROOM_BINS, COUNTIES, HOME_SIZES
from tests.support import NAN, collect_rows


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("bands", "values", "positions"),
    [
        (HOME_SIZES, [0, 1800, 1801, 4000, 25000, 25001], [None, 0, 1, 1, 3, None]),
        (BATHROOM_BINS, [-1, 0, 2, 2.5, 6.5], [None, None, 0, 1, 3]),
        (COUNTIES, [6037, 6040, 6111, None, NAN], [0, 1, 2, None, None]),
    ],
)
def test_bands_are_left_open_and_right_closed(table, bands, values, positions):
    expected = [None if i is None else bands.labels[i] for i in positions]
    assert evaluate(table("x double", values), bands.label(col("x"))) == expected


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 1), "ab"), ((0, 2, 2), "ab"), ((0,), "")]
)
def test_rejects_malformed_bands(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


def test_clamping_preserves_missing_values(table):
    df = table("x double", [-2.0, 0.0, 3.0, None, NAN])
    assert evaluate(df, clamp_negative_to_zero(as_double(df, "x"))) == [
        0,
        0,
        3,
        None,
        None,
    ]


def test_truncation_rounds_toward_zero(table):
    df = table("x double", [2.7, -2.7, None, NAN, 1e30])
    assert evaluate(df, truncate_to_integer(col("x"))) == [2, -2, None, None, None]


def test_level_index_requires_exact_string_match(table):
    df = table("g string", ["b", "a", "A", "", None])
    assert evaluate(df, level_index(df, "g", ["", "a", "b"])) == [2, 1, None, 0, None]


def test_double_literals_preserve_full_precision(spark):
    numbers = [0.1 + 0.2, -1e-320, 1.7976931348623157e308, float("inf"), None]
    df = spark.range(1).select(
        constant_array(numbers, "double"), array(*map(double, numbers))
    )
    assert collect_rows(df) == [(numbers, numbers)]


def test_null_and_nan_are_missing_but_empty_string_is_not(table):
    df = table("`b.x` double, `a y` string", [(NAN, None), (None, ""), (0.0, "NA")])
    result = df.select(
        missing_count(df, df.columns), missing_column_names(df, df.columns)
    )
    assert collect_rows(result) == [(2, "a y,b.x"), (1, "b.x"), (0, "")]


def test_as_double_rejects_string_column(table):
    with pytest.raises(SchemaError, match="must be numeric"):
        as_double(table("g string", []), "g")
