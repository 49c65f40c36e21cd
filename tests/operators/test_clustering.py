import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from segmentry.functions.columns import SchemaError
from segmentry.operators.clustering import kmeans
from segmentry.operators.clustering.kmeans import (
    KMeansSettings,
    fit_kmeans,
    fit_kmeans_by_group,
    fit_kmeans_range,
    refine_kmeans,
)
from segmentry.operators.clustering.model import Segmentation
from segmentry.operators.clustering.reports import (
    find_elbow,
    cluster_crosstab,
    cluster_overlay,
    cluster_profile,
    compare_labels,
    predict_by_group,
    predict_for_each_k,
    add_silhouette_scores,
)
from tests.brute_force import assert_good_centres, lloyd, squared_distances
from tests.support import NAN, assert_same_rows, collect_rows, collect_values

XY = ["x", "y.z"]
SCHEMA = "x double, `y.z` double"
TWO_CENTRE_MODEL = Segmentation(["x"], [[0.0], [10.0]])


def make_blobs(n, seed=0):
    rng = np.random.default_rng(seed)
    return np.array([[0, 0], [6, 1], [3, 7]])[rng.integers(3, size=n)] + rng.normal(
        size=(n, 2)
    )


def points_table(table, points):
    return table(SCHEMA, [tuple(point) for point in points])


def test_transform_assigns_ties_to_lowest_cluster_and_null_to_missing_values(table):
    predictions_df = TWO_CENTRE_MODEL.transform(
        table("x double", [5, 6, None, NAN]), distance="d"
    ).drop("x")
    assert collect_rows(predictions_df) == [
        (0, 25),
        (1, 16),
        (None, None),
        (None, None),
    ]


def test_transform_raises_on_missing_feature_column(table):
    with pytest.raises(SchemaError, match="Unknown columns"):
        TWO_CENTRE_MODEL.transform(table("other double", []))


def test_each_k_converges_near_optimum_with_exact_statistics(table):
    points = make_blobs(8000)
    df = table(SCHEMA, [*map(tuple, points), (NAN, 1.0), (1.0, None)])
    for k, model in fit_kmeans_range(df, XY, [1, 3, 6]).items():
        labels = assert_good_centres(points, model.centres)
        assert model.k == k and model.centres == sorted(model.centres)
        assert model.sizes == np.bincount(labels).tolist()
        assert model.inertia == pytest.approx(
            squared_distances(points, model.centres).min(1).sum()
        )


def test_inertia_is_comparable_to_mllib(table):
    df = points_table(table, make_blobs(3000)).toDF("x", "y")
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        df
    )
    mllib_cost = KMeans(k=3, seed=1).fit(features_df).summary.trainingCost
    assert fit_kmeans(df, ["x", "y"], 3).inertia <= 1.005 * mllib_cost


def test_fit_is_independent_of_row_order_and_partitioning(table):
    points = make_blobs(8000)
    baseline_model = fit_kmeans(points_table(table, points).coalesce(1), XY, 4)
    reordered_model = fit_kmeans(
        points_table(table, points[::-1]).repartition(7), XY, 4
    )
    assert baseline_model.sizes == reordered_model.sizes
    np.testing.assert_allclose(baseline_model.centres, reordered_model.centres)


def test_fit_finds_heavily_duplicated_point_and_tiny_distant_cluster(table):
    points = (
        np.vstack([make_blobs(10_000), [[20, 20]] * 5000, [[5000, 5000], [5001, 5000]]])
        + 1e9
    )
    assert fit_kmeans(points_table(table, points), XY, 3).sizes == [10_000, 5000, 2]


def test_extreme_outlier_does_not_mask_smaller_outliers(table):
    points = np.vstack([make_blobs(30_000), [[2e9, 0], [0, 3e5], [-2000, 0]]])
    model = fit_kmeans(points_table(table, points), XY, 6)
    assert sorted(model.sizes)[:4] == [1, 1, 1, pytest.approx(10_000, rel=0.05)]


def test_no_empty_clusters_when_coreset_misses_points(table):
    points = (
        [(0.0, 0.0)] * 3000 + [(100.0, 0.0)] * 3000 + [(0.0, 0.001), (100.0, 0.001)]
    )
    model = fit_kmeans(table(SCHEMA, points), XY, 4, KMeansSettings(coreset_size=2))
    assert sorted(model.sizes) == [1, 1, 3000, 3000]


def test_fewer_distinct_points_than_clusters(table):
    model = fit_kmeans(table(SCHEMA, [(0.1, 0.7)] * 3 + [(0.3, 0.7)]), XY, 4)
    assert (model.k, sorted(model.sizes), model.inertia) == (4, [0, 0, 1, 3], 0)


def test_fit_without_valid_rows_yields_no_centres_and_null_labels(table):
    df = table(SCHEMA, [(NAN, 1.0)])
    model = fit_kmeans(df, XY, 3)
    assert model.centres == []
    assert collect_values(model.transform(df), "cluster") == [None]


def test_fits_one_model_per_group(table):
    groups = {"large": make_blobs(9000), "small": make_blobs(30, seed=1) * 100}
    rows = [(name, *point) for name, points in groups.items() for point in points]
    df = table(f"g string, {SCHEMA}", [*rows, ("other", 1.0, 1.0), (None, 1.0, 1.0)])
    models = fit_kmeans_by_group(df, XY, 3, "g", ["absent", "large", "small"])
    assert list(models) == ["large", "small"]
    expected = [
        assert_good_centres(groups[name], model.centres)
        for name, model in models.items()
    ]
    labels = collect_values(predict_by_group(df, "g", models), "cluster")
    assert labels == [*np.concatenate(expected), None, None]


def test_refine_preserves_cluster_ids_and_centres_of_empty_clusters(table):
    df = table(SCHEMA, [(0, 0), (0, 2), (10, 0), (10, 2)])
    refined_model = refine_kmeans(df, Segmentation(XY, [[10, 0], [99, 99], [0, 0]]))
    assert refined_model == Segmentation(
        XY, [[10, 1], [99, 99], [0, 1]], [2, 0, 2], [2, 0, 2], 2, True
    )
    profile_df = cluster_profile(refined_model.transform(df), XY)
    assert_same_rows(profile_df, [(0, 2, 10.0, 1.0), (2, 2, 0.0, 1.0)])


def test_statistics_match_final_centres_at_max_iterations(table):
    points = np.round(make_blobs(300) * 10)
    initial_centres = [[0, 0], [1, 0], [2, 0]]
    refined_model = refine_kmeans(
        points_table(table, points), Segmentation(XY, initial_centres), max_iterations=2
    )
    centres, _ = lloyd(points, initial_centres, max_iterations=2)
    assert (refined_model.n_iterations, refined_model.centres) == (2, centres.tolist())
    assert refined_model.inertia == pytest.approx(
        squared_distances(points, centres).min(1).sum()
    )


def test_finds_elbow_of_inertia_curve():
    assert find_elbow({1: 100, 2: 60, 3: 20, 4: 17, 5: 15, 6: 14}) == 3
    assert find_elbow({1: 1000, 2: 100, 3: 30, 4: 10, 5: 9, 6: 8.5, 7: 8}) == 4
    assert find_elbow({1: 0, 2: 0, 3: 0}) == 1
    assert find_elbow({1: 9, 2: 0, 3: 0}) == 2


def test_predict_for_each_k_labels_every_row_with_every_model(table):
    models = {1: Segmentation(["x"], [[3.0]]), 2: TWO_CENTRE_MODEL}
    predictions_df = predict_for_each_k(
        table("id int, x double", [(7, 9.0), (8, None)]), ["id"], models
    )
    assert_same_rows(predictions_df, [(7, 1, 0), (7, 2, 1), (8, 1, None), (8, 2, None)])


def test_crosstabs_include_zero_count_pairs(table):
    df = table(
        "x double, kind string",
        [(0, "a"), (1, "a"), (9, "a"), (9, "b"), (0, None), (NAN, "c")],
    )
    assert_same_rows(
        cluster_crosstab(df, TWO_CENTRE_MODEL, "kind"),
        [
            (0, "a", 2, 3, 2 / 3),
            (1, "a", 1, 3, 1 / 3),
            (0, "b", 0, 1, 0.0),
            (1, "b", 1, 1, 1.0),
        ],
    )
    labels_df = table("a int, b int", [(0, 1), (0, 1), (None, 0)])
    assert_same_rows(
        compare_labels(labels_df, {"a": 1, "b": 2}), [(0, 0, 0), (0, 1, 2)]
    )


def test_overlay_samples_large_clusters_and_keeps_all_rows_of_small_clusters(spark):
    df = spark.range(20_003).selectExpr("id", "IF(id < 3, 9D, id / 20000) AS x")
    overlay_pdf = (
        cluster_overlay(df, TWO_CENTRE_MODEL, "id").toPandas().sort_values("slot")
    )
    large_pdf, small_pdf = (overlay_pdf[overlay_pdf.cluster == i] for i in (0, 1))
    assert (list(large_pdf.slot), list(small_pdf.slot)) == (
        list(range(101)),
        list(range(4)),
    )
    assert (set(large_pdf.n_rows), set(small_pdf.n_rows)) == ({20_000}, {3})
    assert list(small_pdf.x) == [10, 9, 9, 9] and large_pdf.id.nunique() == 100
    assert large_pdf.id.mean() == pytest.approx(10_000, abs=2000)


def test_final_centres_are_computed_from_all_rows_not_coreset(table, monkeypatch):
    points = make_blobs(4000)
    initializations = []
    original_best_start = kmeans.best_start
    monkeypatch.setattr(
        kmeans,
        "best_start",
        lambda *args: initializations.append(original_best_start(*args))
        or initializations[-1],
    )
    lenient_settings = KMeansSettings(coreset_size=64, tolerance=10, min_gain=1)
    model = fit_kmeans(points_table(table, points), XY, 3, lenient_settings)
    expected_centres, _ = lloyd(points, initializations[-1].centres, max_iterations=1)
    np.testing.assert_allclose(model.centres, sorted(expected_centres.tolist()))
    assert model.converged and not np.allclose(
        model.centres, sorted(initializations[-1].centres.tolist())
    )


def test_fit_reports_non_convergence_at_max_iterations(table):
    df = points_table(table, make_blobs(2000))
    one_iteration_settings = KMeansSettings(
        coreset_size=32, tolerance=0, max_iterations=1
    )
    model = fit_kmeans(df, XY, 8, one_iteration_settings)
    assert (
        not model.converged and not refine_kmeans(df, model, max_iterations=2).converged
    )


def test_sampling_by_row_key_handles_duplicate_points_without_merging(table):
    points = np.vstack([make_blobs(1500), np.full((3000, 2), 20.0)])
    df = table(f"id int, {SCHEMA}", [(i, *point) for i, point in enumerate(points)])
    row_key_settings = KMeansSettings(coreset_size=256, row_key="id")
    assert_good_centres(points, fit_kmeans(df, XY, 4, row_key_settings).centres)
    single_point_model = fit_kmeans(df.where("x = 20"), XY, 3, row_key_settings)
    assert single_point_model.converged and single_point_model.sizes == [3000, 0, 0]


def test_silhouette_scores_with_singleton_cluster_and_only_one_cluster(table):
    scored_df = add_silhouette_scores(
        table("x double", [0, 2, 10, None]), TWO_CENTRE_MODEL
    ).drop("x")
    score_at_0 = (100 - 4) / 100
    score_at_2 = (64 - 4) / 64
    means = (score_at_0 + score_at_2) / 2, (score_at_0 + score_at_2) / 3
    expected = [
        (0, score_at_0, *means),
        (0, score_at_2, *means),
        (1, 0.0, 0.0, means[1]),
        (None,) * 4,
    ]
    assert_same_rows(scored_df, expected)
    assert collect_rows(
        add_silhouette_scores(table("x double", [1]), TWO_CENTRE_MODEL)
    ) == [(1, 0, None, None, None)]
