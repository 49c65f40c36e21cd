import pandas as pd

from segmentry.plans.panels import k_sweep_panels
from segmentry.sources.store import Target
from tests.brute_force import assert_good_centres, count_cells, grid_bins, read_source
from tests.support import assert_same_rows, write_source

FEATURES = {
    "flowers": ["petal_width", "sepal_width"],
    "shoppers": ["annual_income", "spending_score", "age"],
}


def test_panel_cell_counts_match_brute_force(spark, messy, target):
    panels = k_sweep_panels(spark, messy, target).toPandas()
    axis_ranges = []
    for dataset, features in FEATURES.items():
        points = read_source(messy, dataset)[features].dropna().astype(float)
        x, y = (points[name] for name in features[:2])
        axis_ranges += [(dataset, axis.name, axis.min(), axis.max()) for axis in (x, y)]
        for k in range(2, 6):
            panel = panels[(panels.dataset == dataset) & (panels.k == k)]
            labels = assert_good_centres(
                points, panel.groupby("cluster").centre.first()
            )
            cells = pd.DataFrame(
                {"cluster": labels, "x_bin": grid_bins(x), "y_bin": grid_bins(y)}
            )
            assert count_cells(panel[cells.columns], panel.n_rows) == count_cells(cells)
            assert (panel.cluster.nunique(), set(panel.n_total)) == (k, {len(points)})
    assert_same_rows(Target(spark, target).read("axis_extremes"), axis_ranges)


def test_identical_points_use_middle_bin_and_empty_table_has_no_cells(spark, tmp_path):
    source = write_source(
        tmp_path, flowers=[(i, 1.0, 0.1, 1.0, 0.7, None) for i in range(3)]
    )
    cells_df = k_sweep_panels(spark, source).drop("centre")
    assert_same_rows(cells_df, [("flowers", k, 0, 25, 25, 3, 3) for k in range(2, 6)])
