import numpy as np
import pytest

from segmentry.operators.boxes import add_quartile_bands, box_stats
from segmentry.operators.density import kernel_density
from segmentry.operators.histograms import (
    Bins,
    automatic_bins,
    faceted_histogram,
    histograms,
    log_histogram,
    scaling_histograms,
    scatter_grid,
)
from tests.brute_force import gaussian_density
from tests.support import NAN, assert_same_rows, collect_rows, collect_values


def test_only_last_bin_includes_upper_edge(table):
    df = table("`x.y` int, flat double, gap double", [(x, 4.0, NAN) for x in range(11)])
    expected = [
        ("x.y", i, 2.0 * i, 2.0 * i + 2, n) for i, n in enumerate([2, 2, 2, 2, 3])
    ]
    expected += [("flat", 0, 3.5, 4.0, 0), ("flat", 1, 4.0, 4.5, 11)]
    assert_same_rows(histograms(df, {"x.y": 5, "flat": 2, "gap": 3}), expected)


def test_automatic_bins_use_narrower_of_freedman_diaconis_and_sturges(table):
    rng = np.random.default_rng(2)
    for values in (rng.random(20), rng.lognormal(size=2000)):
        n_edges = max(
            len(np.histogram_bin_edges(values, rule)) for rule in ("fd", "sturges")
        )
        assert automatic_bins(table("x double", values), ["x"]).count == n_edges - 1


def test_automatic_bins_handle_zero_iqr_constant_and_all_null_columns(table):
    assert automatic_bins(table("x int", [1] * 6 + [9]), ["x"]) == Bins(1, 9, 4)
    assert automatic_bins(table("x int", [3, 3]), ["x"]) == Bins(2.5, 3.5, 1)
    assert automatic_bins(table("x int", [None]), ["x"]) is None


def test_all_null_facet_uses_shared_bins(table):
    histogram_df = faceted_histogram(
        table("a int, b int", [(3, None), (3, None)]), ["a", "b"]
    )
    assert_same_rows(histogram_df, [("a", 0, 2.5, 3.5, 2), ("b", 0, 2.5, 3.5, 0)])


def test_log_histogram_reports_non_positive_and_missing_counts(table):
    df = table("x double", [-1, 0, 1, 10, 100, None, NAN, NAN])
    assert_same_rows(
        log_histogram(df, "x", 2), [(0, 1.0, 10.0, 1, 2, 3), (1, 10.0, 100.0, 2, 2, 3)]
    )
    assert collect_rows(log_histogram(df.where("x <= 0"), "x")) == []


def test_scaling_histograms_share_bins_across_columns_per_stage(table):
    df = table("small int, big int, flat int", [(0, 0, 7), (1, 100, 7), (2, None, 7)])
    histogram_df = scaling_histograms(df, df.columns, 2).orderBy(
        "stage", "column_name", "bin"
    )
    assert collect_values(histogram_df, "n_rows") == [1, 1, 3, 0, 3, 0] + [
        1,
        1,
        3,
        0,
        1,
        2,
    ]
    assert collect_values(histogram_df, "upper_edge") == [50, 100] * 3 + [0.5, 1] * 3


def test_scatter_grid_shares_axes_across_groups(table):
    rows = [
        ("a", 0, 5.0),
        ("a", 1, 5.0),
        (None, 10, 5.0),
        ("b", 99, NAN),
        ("b", None, 1.0),
    ]
    grid_df = scatter_grid(
        table("g string, x int, y double", rows), ["x"], "y", ["g"], bin_count=2
    )
    assert_same_rows(
        grid_df, [("x", "a", 0, 1, 0.0, 5.0, 2), ("x", None, 1, 1, 5.0, 5.0, 1)]
    )


@pytest.mark.parametrize(
    "values",
    [
        np.array([1.0, 2.0]),
        np.random.default_rng(4).standard_t(2, 5000),
        np.append(np.random.default_rng(5).normal(size=5000), [0.0] * 2500 + [300.0]),
    ],
    ids=["two values", "heavy tails", "hot value and far outlier"],
)
def test_kernel_density_matches_brute_force(table, values):
    df = table("x double", [*values, NAN, None])
    grid = np.linspace(values.min(), values.max(), 200)
    expected = gaussian_density(values, grid)
    exact_pdf = kernel_density(df, "x").orderBy("point_no").toPandas()
    np.testing.assert_allclose(exact_pdf.grid_value, grid, atol=1e-12)
    np.testing.assert_allclose(exact_pdf.density, expected, rtol=1e-9, atol=1e-300)
    approx_pdf = kernel_density(df, "x", exact=False).orderBy("point_no").toPandas()
    assert approx_pdf.density.min() >= 0
    np.testing.assert_allclose(
        approx_pdf.density, expected, rtol=0, atol=0.001 * expected.max()
    )


@pytest.mark.parametrize("values", [[], [1.0], [0.1, 0.1, 0.1, NAN]])
def test_kernel_density_is_empty_with_fewer_than_two_distinct_values(table, values):
    assert collect_rows(kernel_density(table("x double", values), "x")) == []


def test_whiskers_end_at_observed_values(table):
    groups = {
        "far": [1, 2, 3, 4, 100],
        "limits": [-2, 2, 3, 4, 7],
        "one": [5],
        None: [1],
        "gap": [NAN],
    }
    df = table(
        "g string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    assert_same_rows(
        box_stats(df, "x", ["g"]),
        [
            ("far", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 0, 1),
            ("limits", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1, 0),
            ("one", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0, 0),
        ],
    )


def test_value_on_quartile_boundary_falls_in_lower_band(table):
    rows = [(1, x) for x in (1, 2, 3, 4, 5, None)] + [(2, 9), (2, 9), (None, 1)]
    banded_df = add_quartile_bands(
        table("g int, x int", rows), "x", ["g"], "SMLX", "band"
    )
    expected_bands = [*"SSMLX", None, "S", "S", None]
    assert_same_rows(
        banded_df, [(*row, band) for row, band in zip(rows, expected_bands)]
    )


def test_raises_when_automatic_bin_count_overflows(spark):
    incomes_df = spark.range(3_000).selectExpr(
        "IF(id = 0, 2000000000, 50 + id % 3) AS income"
    )
    with pytest.raises(ValueError, match="too many to number"):
        faceted_histogram(incomes_df, ["income"])
