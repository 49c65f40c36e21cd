import numpy as np
import pytest

from segmentry.functions.columns import SchemaError
from segmentry.operators.clustering.kmeans import fit_kmeans
from segmentry.operators.clustering.model import ScaledSegmentation, Segmentation
from segmentry.operators.clustering.points import Points
from segmentry.plans.shoppers import (
    datasets,
    loading,
    profiling,
    saved_segments,
    segments,
    study,
)
from segmentry.presets import SHOPPER_MEASURES, BASELINE_SEGMENTATION
from segmentry.sources.catalog import load_table
from segmentry.sources.schemas import SHOPPER_CSV_LINES, SHOPPERS
from segmentry.sources.store import Target, save_model
from tests.brute_force import (
    assert_cluster_grid,
    assert_exact_split,
    assert_good_centres,
    assert_good_labels,
    count_cells,
    grid_bins,
    lloyd,
    min_max_scale,
    read_source,
    squared_distances,
)
from tests.support import collect_values, write_source

MEASURES = list(SHOPPER_MEASURES)


def to_pandas_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def format_measure_names(template):
    return [template.format(name) for name in MEASURES]


@pytest.fixture(scope="module")
def shoppers(messy):
    return read_source(messy, SHOPPERS).set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def points(shoppers):
    return shoppers[MEASURES].dropna()


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (loading.shopper_snapshot, 0),
        (profiling.shopper_outlier_summary, 3),
        (datasets.shopper_modeling_data, 0),
        (segments.shopper_elbow, 0),
        (segments.choose_cluster_count, 0),
        (saved_segments.refine_saved_centres, 3),
    ],
)
def test_jobs_handle_empty_source(spark, empty, job, n_rows):
    assert len(job(spark, empty).collect()) == n_rows


def test_snapshot_is_reused_until_refreshed(spark, messy, empty, target, shoppers):
    assert loading.shopper_snapshot(spark, empty, target).count() == 0
    assert loading.shopper_snapshot(spark, messy, target).count() == 0
    assert loading.shopper_snapshot(spark, messy, target, refresh=True).count() == len(
        shoppers
    )


def test_csv_ingestion_is_idempotent_and_line_counts_reconcile(spark, messy, target):
    for _ in range(2):
        loading.ingest_shopper_csv(spark, messy, target)
    output = Target(spark, target)
    lines = read_source(messy, SHOPPER_CSV_LINES).set_index("line_id")
    totals = output.read("line_counts").toPandas().sum()
    quarantine = output.read("quarantine").toPandas()
    assert (totals.n_good, totals.n_bad) == (
        output.read("shoppers").count(),
        len(quarantine),
    )
    assert totals.n_good + totals.n_bad + totals.n_skipped == len(lines)
    assert list(quarantine.raw_line) == list(lines.raw_line[quarantine.line_id])


def test_exploration_and_modeling_use_same_train_split(spark, messy, target, shoppers):
    modeling = to_pandas_by_customer(datasets.shopper_modeling_data(spark, messy))
    exploration = to_pandas_by_customer(
        datasets.shopper_exploration_data(spark, messy, target)
    )
    train = shoppers[modeling.split == "train"]
    assert_exact_split(modeling.split)
    assert list(exploration.in_train) == list(modeling.split == "train")
    assert to_pandas_by_customer(Target(spark, target).read("train")).equals(train)
    assert list(modeling.is_female) == list(shoppers.gender == "Female")
    np.testing.assert_allclose(
        modeling[format_measure_names("{}_scaled")],
        min_max_scale(shoppers[MEASURES], train[MEASURES]),
    )


def test_imputation_uses_only_train_statistics(spark, messy, shoppers):
    imputed = to_pandas_by_customer(datasets.impute_shoppers_from_train(spark, messy))
    train = shoppers[imputed.split == "train"]
    assert_exact_split(imputed.split)
    assert imputed[MEASURES].equals(shoppers[MEASURES].fillna(train[MEASURES].median()))
    assert imputed.gender.equals(shoppers.gender.fillna(train.gender.mode()[0]))
    assert list(imputed.n_gaps) == list(shoppers.isna().sum(axis=1))


@pytest.mark.parametrize("column", ["spending_score", "gender"])
def test_stratified_split_is_exact_per_stratum(spark, messy, shoppers, column):
    labelled = to_pandas_by_customer(
        datasets.stratified_split_shoppers(spark, messy, stratify_by=column)
    )
    assert labelled[column].equals(shoppers[column])
    for _, stratum in labelled.groupby(column, dropna=False):
        assert_exact_split(stratum.split)


def test_one_hot_encoding_matches_stored_indicator_names(
    spark, messy, target, shoppers
):
    encoded = to_pandas_by_customer(datasets.one_hot_shoppers(spark, messy, target))
    levels = sorted(set(shoppers.gender.dropna()))[1:]
    names_df = Target(spark, target).read("indicator_names").orderBy("indicator_no")
    assert collect_values(names_df, "indicator_name") == [
        f"gender_{level}" for level in levels
    ]
    expected = [
        [int(gender == level) for level in levels] for gender in shoppers.gender
    ]
    assert [list(row) for row in encoded.indicators] == expected


def test_segmentation_outputs_centres_and_saved_model_reproduces_labels(
    spark, messy, target, shoppers, points
):
    labelled = to_pandas_by_customer(segments.segment_shoppers(spark, messy, target))
    output = Target(spark, target)
    centres = output.read("centres").orderBy("cluster").toPandas()[MEASURES].to_numpy()
    labels = assert_good_centres(points, centres)
    assert list(labelled.cluster.dropna().items()) == list(zip(points.index, labels))
    np.testing.assert_array_equal(
        labelled[format_measure_names("centre_{}")].dropna(), centres[labels]
    )
    assert collect_values(output.read("coverage"), "n_lacking_feature") == [
        len(shoppers) - len(points)
    ]
    rescored_df = saved_segments.assign_to_saved_centres(
        spark, messy, model=output.location("segmentation")
    )
    assert to_pandas_by_customer(rescored_df).cluster.equals(labelled.cluster)


def test_scaled_model_is_saved_with_scaler_ranges(spark, messy, target, shoppers):
    labelled = to_pandas_by_customer(
        segments.segment_shoppers_scaled(spark, messy, target)
    )
    scaled = min_max_scale(shoppers[MEASURES])
    np.testing.assert_allclose(labelled[format_measure_names("{}_scaled")], scaled)
    assert_good_labels(scaled.dropna(), labelled.cluster.dropna(), 3)
    model = Target(spark, target).load("segmentation", ScaledSegmentation)
    rescored_df = model.transform(load_table(spark, messy, SHOPPERS))
    assert to_pandas_by_customer(rescored_df).cluster.equals(labelled.cluster)


def test_scaling_effect_cross_tabulates_raw_and_scaled_clusters(
    spark, messy, shoppers, points
):
    result = segments.segment_scaling_effect(spark, messy)
    crosstab = result.orderBy("raw_cluster", "scaled_cluster").toPandas()
    raw_labels = assert_good_centres(points, crosstab.raw_centre[::3])
    scaled_labels = assert_good_centres(
        min_max_scale(shoppers[MEASURES]).dropna(), crosstab.scaled_centre[:3]
    )
    assert list(crosstab.n_rows) == list(
        np.bincount(3 * raw_labels + scaled_labels, minlength=9)
    )
    assert set(crosstab.n_total) == {len(points)}


def test_z_scores_and_segment_profiles_match_pandas(spark, messy, shoppers, points):
    measures = shoppers[MEASURES]
    z_scores = (measures - measures.mean()) / measures.std(ddof=0)
    np.testing.assert_allclose(
        to_pandas_by_customer(datasets.standard_scale_shoppers(spark, messy)), z_scores
    )
    profiles = (
        segments.standardized_segment_profiles(spark, messy)
        .orderBy("cluster")
        .toPandas()
    )
    labels = assert_good_centres(z_scores.dropna(), profiles.centre)
    np.testing.assert_allclose(
        profiles[format_measure_names("mean_{}")], points.groupby(labels).mean()
    )
    is_female = shoppers.gender[points.index] == "Female"
    np.testing.assert_allclose(profiles.female_share, is_female.groupby(labels).mean())


def test_elbow_curve_and_k_sweep_produce_valid_clusters(spark, messy, shoppers, points):
    curve = segments.shopper_elbow(spark, messy).collect()
    assert [(row.k, row.n_rows) for row in curve] == [
        (k, len(points)) for k in range(2, 12)
    ]
    for row in curve:
        assert_good_centres(points, row.centres)
        assert row.inertia == pytest.approx(
            squared_distances(points.to_numpy(), row.centres).min(1).sum()
        )
    sweep = to_pandas_by_customer(segments.shopper_k_sweep(spark, messy))
    for k in range(2, 6):
        assert list(sweep.index[sweep.k == k]) == list(shoppers.index)
        assert_good_labels(points, sweep.cluster[sweep.k == k].dropna(), k)


def test_segment_grid_matches_brute_force(spark, messy, shoppers):
    model = fit_kmeans(load_table(spark, messy, SHOPPERS), MEASURES, 3)
    grid = segments.shopper_segment_grid(spark, messy).toPandas()
    assert_cluster_grid(
        grid, shoppers, "annual_income", "spending_score", "gender", model
    )


def test_scaled_segment_grid_matches_brute_force(spark, messy, shoppers, points):
    grid = segments.scaled_segment_grid(spark, messy).toPandas()
    centres = grid.groupby("cluster").centre.first()
    cells = shoppers.loc[points.index, ["gender"]].assign(
        cluster=assert_good_centres(
            min_max_scale(shoppers[MEASURES]).dropna(), centres
        ),
        x_bin=grid_bins(points.annual_income, shoppers.annual_income),
        y_bin=grid_bins(points.spending_score, shoppers.spending_score),
    )
    assert count_cells(grid[cells.columns], grid.n_rows) == count_cells(cells)
    assert set(grid.n_total) == {len(points)}


def test_silhouette_scores_match_pairwise_computation(spark, messy, shoppers, points):
    scored = to_pandas_by_customer(saved_segments.segment_silhouettes(spark, messy))
    labels = squared_distances(points.to_numpy(), BASELINE_SEGMENTATION.centres).argmin(
        axis=1
    )
    is_member = labels[:, None] == np.arange(3)
    distance_sums = squared_distances(points.to_numpy(), points.to_numpy()) @ is_member
    mean_distances = distance_sums / (is_member.sum(axis=0) - is_member)
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    scores = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    cluster_scores = (scores @ is_member / is_member.sum(axis=0))[labels]
    expected = np.column_stack(
        [labels, scores, cluster_scores, np.full(len(scores), scores.mean())]
    )
    np.testing.assert_allclose(scored.loc[points.index], expected)
    assert len(scored) == len(shoppers) and scored.drop(points.index).isna().all(
        axis=None
    )


def test_model_fits_on_train_split_and_scores_all_rows(spark, messy, target, shoppers):
    scored = to_pandas_by_customer(study.train_and_score_segments(spark, messy, target))
    assert scored.split.equals(
        to_pandas_by_customer(datasets.shopper_modeling_data(spark, messy)).split
    )
    in_train = scored.split == "train"
    imputed = shoppers[MEASURES].fillna(shoppers[MEASURES][in_train].median())
    scaled = min_max_scale(imputed, imputed[in_train])
    centres = scored.groupby("cluster").centre.first()
    assert_good_centres(scaled[in_train], centres)
    distances = squared_distances(scaled.to_numpy(), centres)
    np.testing.assert_allclose(scored[format_measure_names("{}_scaled")], scaled)
    np.testing.assert_allclose(scored.squared_distance, distances.min(axis=1))
    assert list(scored.cluster) == list(distances.argmin(axis=1))
    metrics_df = (
        Target(spark, target)
        .read("fit")
        .orderBy("split", "cluster")
        .drop("split", "cluster")
    )
    expected = scored.groupby(["split", "cluster"]).squared_distance.agg(
        ["size", "mean"]
    )
    np.testing.assert_allclose(metrics_df.toPandas(), expected)


def test_scores_are_null_when_train_feature_is_all_null(spark, tmp_path):
    source = write_source(tmp_path, shoppers=[(i, None, None, i, i) for i in range(10)])
    scored = to_pandas_by_customer(study.train_and_score_segments(spark, source))
    assert len(scored) == 10 and scored.drop(columns="split").isna().all(axis=None)


@pytest.mark.parametrize("n_planted", [2, 4, 6])
def test_choose_cluster_count_recovers_true_k(spark, tmp_path, n_planted):
    centres = [
        (20, 20, 20),
        (80, 80, 20),
        (80, 20, 80),
        (20, 80, 80),
        (80, 20, 20),
        (20, 20, 80),
    ]
    noise = np.random.default_rng(0).integers(-4, 5, (600, 3))
    rows = [(i, None, *(centres[i % n_planted] + noise[i])) for i in range(600)]
    labelled = to_pandas_by_customer(
        segments.choose_cluster_count(spark, write_source(tmp_path, shoppers=rows))
    )
    assert set(labelled.k) == {n_planted}
    assert len(set(zip(labelled.index % n_planted, labelled.cluster))) == n_planted


def test_saved_model_with_unknown_feature_raises_schema_error(spark, messy, target):
    save_model(spark, Segmentation(["height"], [[1.0]]), target)
    with pytest.raises(SchemaError, match="height"):
        saved_segments.assign_to_saved_centres(spark, messy, model=target)


def test_refinement_matches_brute_force_and_resumes_after_interruption(
    spark, messy, target, points, monkeypatch
):
    centres, n_iterations = lloyd(points.to_numpy(), BASELINE_SEGMENTATION.centres)
    original_tally, calls = Points.tally, []

    def fail_on_third_call(self, candidates):
        calls.append(candidates)
        if len(calls) == 3:
            raise InterruptedError
        return original_tally(self, candidates)

    monkeypatch.setattr(Points, "tally", fail_on_third_call)
    with pytest.raises(InterruptedError):
        saved_segments.refine_saved_centres(spark, messy, target)
    refined = saved_segments.refine_saved_centres(spark, messy, target).toPandas()
    assert len(calls) == n_iterations + 1
    assert set(refined.n_rounds) == {n_iterations}
    np.testing.assert_array_equal(refined[format_measure_names("centre_{}")], centres)
    assert refined.inertia.sum() == pytest.approx(
        squared_distances(points.to_numpy(), centres).min(1).sum()
    )
    rerun_df = saved_segments.refine_saved_centres(spark, messy, target)
    assert rerun_df.first().n_rounds == n_iterations
