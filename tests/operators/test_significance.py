import numpy as np
import pytest

from segmentry.operators.significance import (
    group_vs_overall_ttest,
    one_way_anova,
    partial_correlation,
    pearson_test,
    welch_pair_tests,
)
from tests.support import NAN, assert_same_rows, collect_rows


def test_pearson_known_values_and_undefined_cases(table):
    groups = {
        "usual": [*zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5]), (NAN, 1), (9, None)],
        "line": [(0.1 * i, 7 - 0.3 * i) for i in range(7)],
        "constant": [(0.1, i) for i in range(5)],
        "two": [(1, 1), (2, 5)],
        "none": [(None, 1)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    assert_same_rows(
        pearson_test(
            table("g string, `x.1` double, y double", rows), "x.1", "y", by=["g"]
        ),
        [
            ("usual", 5, 0.8, 2.309401, 0.104088, False),
            ("line", 7, -1.0, None, 0.0, True),
            ("constant", 5, None, None, None, None),
            ("two", 2, None, None, None, None),
            ("none", 0, None, None, None, None),
        ],
        tolerance=1e-6,
    )


def test_pearson_is_numerically_stable_with_large_offset(table):
    df = table(
        "x double, y double", [(1e9 + x, y) for x, y in enumerate([2, 1, 4, 3, 5])]
    )
    assert pearson_test(df, "x", "y").first().r == pytest.approx(0.8)


def test_partial_correlation_matches_residual_correlation(table):
    rng = np.random.default_rng(3)
    z = rng.normal(size=200)
    x = z + rng.normal(size=200)
    y = 2 * z + rng.normal(size=200)
    residuals = [v - np.polyval(np.polyfit(z, v, 1), z) for v in (x, y)]
    df = table("x double, y double, z double", [*zip(x, y, z), (1.0, 1.0, NAN)])
    result = partial_correlation(df, "x", "y", "z").first()
    r = np.corrcoef(*residuals)[0, 1]
    assert (result.n_rows, result.partial_r) == (200, pytest.approx(r))
    assert result.t_stat == pytest.approx(r * np.sqrt(197 / (1 - r * r)))


def test_partial_correlation_requires_four_rows_and_residual_variance(table):
    df = table(
        "x double, y double, z double", [(i, i * i % 5, 0.3 * i) for i in range(6)]
    )
    assert collect_rows(partial_correlation(df.limit(3), "x", "y", "z")) == [
        (3, *[None] * 7)
    ]
    collinear = partial_correlation(df, "x", "y", "z").first()
    assert (collinear.r_x_control, collinear.partial_r, collinear.p_value) == (
        1,
        None,
        None,
    )


def test_anova_known_values_and_undefined_cases(table):
    rows = [(x, (x - 1) // 3, "same", x, None) for x in range(1, 10)] + [
        (None, 0, "same", 0, None)
    ]
    df = table("x int, thirds int, one string, singles int, gap double", rows)
    assert_same_rows(
        one_way_anova(df, "x", df.columns[1:]),
        [
            ("thirds", 9, 3, 27.0, 0.001, True),
            ("one", 9, 1, None, None, None),
            ("singles", 9, 9, None, None, None),
            ("gap", 0, 0, None, None, None),
        ],
    )


def test_anova_requires_within_group_variance(table):
    df = table(
        "g double, x double",
        [(0.0, 0.1), (-0.0, 0.1), (0.0, 0.1), (2.0, 0.7), (2.0, 0.7)],
    )
    assert collect_rows(one_way_anova(df, "x", ["g"])) == [
        ("g", 5, 2, None, None, None)
    ]


def test_ttest_compares_each_group_to_overall_mean(table):
    groups = {
        "high": [2, 3, 4],
        "low": [-4, -3, -2],
        "level": [-1, 1],
        "equal": [0.5, 0.5, 0.5],
        "single": [1],
        "gaps": [NAN],
        None: [-2.5],
    }
    df = table(
        "g string, x double", [(name, x) for name, xs in groups.items() for x in xs]
    )
    assert_same_rows(
        group_vs_overall_ttest(df, "x", "g"),
        [
            ("high", 3, 3.0, 0.0, 5.196152, 0.0350987, "higher"),
            ("low", 3, -3.0, 0.0, -5.196152, 0.0350987, "lower"),
            ("level", 2, 0.0, 0.0, 0.0, 1.0, "same"),
            ("equal", 3, 0.5, 0.0, None, None, "untested"),
            ("single", 1, 1.0, 0.0, None, None, "untested"),
        ],
        tolerance=1e-6,
    )


def test_welch_marks_pairs_with_too_few_values_or_zero_variance_untested(table):
    rows = [
        ("a", 1),
        ("a", 1),
        ("b", 3),
        ("b", 3),
        ("c", 0),
        ("c", 2),
        ("d", 5),
        ("other", 9),
    ]
    result = welch_pair_tests(
        table("g string, x double", rows), "x", "g", list("abcde")
    )
    by_pair = {row.g_a + row.g_b: row[2:] for row in result.collect()}
    assert len(by_pair) == 10
    assert by_pair["ab"] == (2, 2, -2, None, None, None, None, "untested")
    assert by_pair["bc"] == (
        2,
        2,
        2,
        *map(pytest.approx, (2, 1, 0.2951672353, 1)),
        "same",
    )
    assert by_pair["cd"] == (2, 1, -4, None, None, None, None, "untested")
    assert by_pair["ce"] == (2, 0, None, None, None, None, None, "untested")
