import pytest

from segmentry.functions.columns import SchemaError
from segmentry.operators.encoding import (
    OneHotEncoding,
    add_bands,
    binary_flag,
    indicator_levels,
    one_hot_array,
)
from segmentry.operators.scaling import fit_min_max, fit_standard
from segmentry.presets import COUNTIES
from tests.support import NAN, collect_rows, collect_values


def test_one_hot_encoding_uses_first_declared_level_as_baseline(table):
    counties_df = add_bands(
        table("fips double", [6037, 6040, 6111, None]), "fips", COUNTIES, "c"
    )
    encoded_df = OneHotEncoding("c", list(COUNTIES.labels)).transform(counties_df)
    assert encoded_df.columns == ["fips", "c", "c_Orange County", "c_Ventura County"]
    assert [row[2:] for row in collect_rows(encoded_df)] == [
        (0, 0),
        (1, 0),
        (0, 1),
        (0, 0),
    ]


def test_inferred_levels_are_ordered_by_code_point(table):
    df = table("g string", ["b", "", None, "B", "b "])
    assert collect_rows(one_hot_array(df, indicator_levels(df, "g"))) == [
        ("b", [0, 1, 0], "g_b"),
        ("", [0, 0, 0], None),
        (None, [0, 0, 0], None),
        ("B", [1, 0, 0], "g_B"),
        ("b ", [0, 0, 1], "g_b "),
    ]
    with pytest.raises(SchemaError, match="cannot tell"):
        OneHotEncoding("g", ["", "B", "b"]).transform(df)


@pytest.mark.parametrize("values", [["a", None], [None]])
def test_fewer_than_two_levels_produce_no_indicators(table, values):
    df = table("g string", values)
    encoded_df = one_hot_array(df, indicator_levels(df, "g"))
    assert collect_rows(encoded_df) == [(value, [], None) for value in values]


def test_one_hot_array_supports_high_cardinality(spark):
    df = spark.range(10_050).selectExpr("int(id)", "format_string('%05d', id) AS g")
    levels_df = indicator_levels(df, "g")
    expected_levels = [(f"{i:05d}", i - 1, f"g_{i:05d}") for i in range(1, 10_050)]
    assert collect_rows(levels_df.orderBy("g")) == expected_levels
    encoded_df = one_hot_array(df, levels_df).selectExpr(
        "id", "size(indicators)", "array_position(indicators, 1)", "hot_column"
    )
    expected = [(i, 10_049, i, f"g_{i:05d}" if i else None) for i in range(10_050)]
    assert collect_rows(encoded_df) == expected


def test_binary_flag_requires_exact_match(table):
    df = table("`g.h` string", ["Female", "female", "Female ", "Male", None])
    flagged_df = binary_flag(df, "g.h", "Female", "is_female")
    assert flagged_df.columns == ["is_female"]
    assert collect_values(flagged_df, "is_female") == [True, False, False, False, False]


def test_min_max_applies_training_range_without_clipping(table):
    schema = "`x.y` int, constant double, gap double"
    train_df = table(schema, [(10, 5.0, None), (30, 5.0, NAN)])
    test_df = table(
        schema, [(20, 5.0, 1.0), (40, 7.0, 1.0), (0, NAN, None), (None, 5.0, 1.0)]
    )
    scaled_df = fit_min_max(train_df, train_df.columns).transform(test_df)
    assert collect_rows(scaled_df) == [
        (0.5, 0, None),
        (1.5, 2, None),
        (-0.5, None, None),
        (None, 0, None),
    ]


def test_min_max_handles_full_integer_range_without_overflow(table):
    df = table("x int", [-(2**31), 2**31 - 1])
    assert collect_values(fit_min_max(df, ["x"]).transform(df, "_s"), "x_s") == [0, 1]


@pytest.mark.parametrize("offset", [0, 1e12])
def test_z_scores_use_population_stddev(table, offset):
    df = table("x double", [offset + x for x in (1, 2, 3, 4)])
    expected = [-1.341641, -0.447214, 0.447214, 1.341641]
    scaled_df = fit_standard(df, ["x"]).transform(df)
    assert collect_values(scaled_df, "x") == pytest.approx(expected, abs=1e-6)


def test_constant_column_standardizes_to_exactly_zero(table):
    df = table("x double", [0.1, 0.1, 0.1])
    assert collect_values(fit_standard(df, ["x"]).transform(df), "x") == [0, 0, 0]
