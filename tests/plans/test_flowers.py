import numpy as np
import pandas as pd
import pytest

from segmentry.operators.clustering.kmeans import fit_kmeans
from segmentry.plans.flowers import clusters, measurements
from segmentry.presets import THREE_FLOWER_FEATURES, TWO_FLOWER_FEATURES
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import FLOWERS, SCHEMAS
from segmentry.sources.store import Target
from tests.brute_force import (
    assert_cluster_grid,
    assert_exact_split,
    assert_good_centres,
    assert_good_labels,
    read_source,
)
from tests.support import collect_rows

TWO = list(TWO_FLOWER_FEATURES)
THREE = list(THREE_FLOWER_FEATURES)


@pytest.fixture(scope="module")
def flowers(messy):
    return read_source(messy, FLOWERS).set_index("flower_id").sort_index()


def test_csv_import_applies_declared_schema(spark, tmp_path):
    header = "Flower Id,Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species"
    (tmp_path / "export.csv").write_text(f"{header}\n1,5,3.25,,0.1,tall \n2,4,,,1,\n")
    df = measurements.import_flowers_csv(spark, str(tmp_path))
    assert df.schema == SCHEMAS[FLOWERS]
    assert collect_rows(df) == [
        (1, 5, 3.25, None, 0.1, "tall "),
        (2, 4, None, None, 1, None),
    ]


def test_only_complete_train_rows_are_clustered(spark, messy, target, flowers):
    result = clusters.cluster_flowers(spark, messy, target)
    labelled = result.toPandas().set_index("flower_id").sort_index()
    output = Target(spark, target)
    train = flowers[labelled.split == "train"]
    incomplete_counts = dict(
        output.read("coverage").select("model", "n_lacking_feature").collect()
    )
    assert_exact_split(labelled.split)
    assert output.read("labelled_train").count() == len(train)
    for label_col, features in (("cluster", TWO), ("cluster_3", THREE)):
        points = train[features].dropna()
        centres = output.read(f"{label_col}_centres").orderBy("cluster").toPandas()
        means = output.read(f"{label_col}_means").orderBy(label_col).toPandas()
        labels = assert_good_centres(points, centres[features].to_numpy())
        assert list(labelled[label_col].dropna().items()) == list(
            zip(points.index, labels)
        )
        np.testing.assert_allclose(
            means.filter(like="mean_"), points.groupby(labels).mean()
        )
        assert incomplete_counts[label_col] == len(train) - len(points)


def test_elbow_curve_and_k_sweep_produce_valid_clusters(spark, messy, flowers):
    points = flowers[TWO].dropna()
    curve = clusters.flower_elbow(spark, messy).collect()
    assert [len(row.centres) for row in curve] == list(range(2, 12))
    for row in curve:
        assert_good_centres(points, row.centres)
    sweep = (
        clusters.flower_k_sweep(spark, messy).orderBy("flower_id").toPandas().dropna()
    )
    for k in range(2, 6):
        assert_good_labels(points, sweep.cluster[sweep.k == k], k)


def test_cluster_overlay_contains_centres_and_sampled_members(spark, messy, flowers):
    overlay = (
        clusters.flower_cluster_overlay(spark, messy)
        .orderBy("cluster", "slot")
        .toPandas()
    )
    centres = overlay[overlay.slot == 0]
    members = overlay[overlay.slot > 0]
    points = flowers[TWO].dropna()
    labels = pd.Series(
        assert_good_centres(points, centres[TWO].to_numpy()), points.index
    )
    assert list(members.cluster) == list(labels[members.flower_id])
    assert list(centres.n_rows) == list(np.bincount(labels))
    assert list(np.bincount(members.cluster)) == list(np.minimum(centres.n_rows, 100))
    np.testing.assert_array_equal(members[TWO], points.loc[members.flower_id])


def test_crosstab_counts_species_per_cluster(spark, messy, flowers):
    crosstab = clusters.flower_cluster_species_crosstab(spark, messy).toPandas()
    complete = flowers.dropna(subset=THREE)
    labels = assert_good_centres(
        complete[THREE], crosstab.groupby("cluster").centre.first()
    )
    expected = pd.crosstab(labels, complete.species).stack()
    assert dict(crosstab.set_index(["cluster", "species"]).n_rows) == dict(expected)
    np.testing.assert_allclose(crosstab.groupby("species").species_share.sum(), 1)


def test_cluster_grid_matches_brute_force(spark, messy, flowers):
    model = fit_kmeans(load_table(spark, messy, FLOWERS), THREE, 3)
    grid = clusters.flower_cluster_grid(spark, messy).toPandas()
    assert_cluster_grid(grid, flowers, "sepal_width", "petal_width", "species", model)
