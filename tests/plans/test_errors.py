import numpy as np
import pytest

from segmentry.plans.errors import comparisons, correlations, distributions, study
from segmentry.plans.parcels.acquisition import load_acquired
from segmentry.plans.statements import expand_placeholders
from segmentry.presets import AREA
from segmentry.sources.schemas import ROLL, TRANSACTIONS
from segmentry.sources.store import Target
from tests.brute_force import (
    assert_exact_split,
    assert_good_centres,
    assert_near_quantile,
    gaussian_density,
    min_max_scale,
    read_source,
)
from tests.support import assert_matches_sql, collect_values


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (study.explore_properties, 0),
        (comparisons.error_anova, 2),
        (comparisons.property_cluster_error_tests, 0),
        (correlations.county_error_correlations, 6),
        (correlations.age_error_partial_correlation, 1),
        (distributions.property_histograms, 0),
        (distributions.error_scatter_grid, 0),
    ],
)
def test_jobs_handle_empty_source(spark, empty, job, n_rows):
    assert len(job(spark, empty).collect()) == n_rows


def test_explore_properties_computes_statistics_on_train_split(spark, messy, target):
    result = study.explore_properties(spark, messy, target)
    expected_sql = "SELECT parcelid, county_code_bin, logerror FROM ${prepared_parcels} WHERE is_complete"
    assert_matches_sql(
        result.select("parcelid", "county_code_bin", "logerror"),
        expand_placeholders(expected_sql),
        messy,
    )

    parcels = result.toPandas()
    train = parcels[parcels.split == "train"]
    assert_exact_split(parcels.split)
    np.testing.assert_allclose(parcels.train_mean, train.logerror.mean())
    np.testing.assert_allclose(parcels.train_r, train.logerror.corr(train[AREA]))
    zip_means = train.groupby("regionidzip").logerror.mean()
    np.testing.assert_allclose(
        parcels.zip_train_mean, parcels.regionidzip.map(zip_means)
    )
    assert parcels.zip_train_mean.isna().any()

    output = Target(spark, target)
    count_cols = {
        "fips_counts": "n_rows",
        "county_boxes": "n_values",
        "zip_boxes": "n_values",
    }
    for report, count_col in count_cols.items():
        assert sum(collect_values(output.read(report), count_col)) == len(train)
    assert set(parcels.train_p) == set(
        collect_values(output.read("area_correlation"), "p_value")
    )


def test_cluster_ttests_compare_errors_to_overall_mean(spark, messy, target):
    result = comparisons.property_cluster_error_tests(spark, messy, target)
    ttests = result.orderBy("cluster").toPandas()
    parcels = (
        load_acquired(spark, messy).toPandas().dropna(subset=["yearbuilt", "logerror"])
    )
    labels = assert_good_centres(
        min_max_scale(parcels[["latitude", "longitude", "yearbuilt"]]), ttests.centre
    )
    errors = parcels.logerror.groupby(labels)
    assert list(ttests.n_parcels) == list(errors.size()) and set(ttests.n_total) == {
        len(parcels)
    }
    np.testing.assert_allclose(
        ttests.t_stat, (errors.mean() - parcels.logerror.mean()) / errors.sem()
    )
    stored_df = (
        Target(spark, target).read("parcel_clusters").select("parcelid", "cluster")
    )
    assert dict(stored_df.collect()) == dict(zip(parcels.parcelid, labels))


def test_approx_density_matches_exact_kde_within_tolerance(spark, any_source):
    errors = read_source(any_source, TRANSACTIONS).logerror.dropna()
    curve = (
        distributions.approx_error_density(spark, any_source)
        .orderBy("point_no")
        .toPandas()
    )
    expected = gaussian_density(errors, np.linspace(errors.min(), errors.max(), 200))
    assert set(curve.n_values) == {len(errors)}
    np.testing.assert_allclose(
        curve.density, expected, rtol=0, atol=0.001 * expected.max()
    )


def test_approx_zip_quartiles_cover_all_geocoded_transactions(
    spark, any_source, no_broadcasts
):
    properties = read_source(any_source, ROLL)
    geocoded = properties.dropna(subset=["latitude", "longitude"]).sort_values("id")
    joined = read_source(any_source, TRANSACTIONS).merge(
        geocoded.drop_duplicates("parcelid")
    )
    errors = (
        joined.dropna(subset="logerror").groupby(np.trunc(joined.regionidzip)).logerror
    )
    zip_rows = distributions.approx_zip_error_quartiles(spark, any_source).collect()
    assert {row.zip: row.n_transactions for row in zip_rows} == dict(errors.size())
    for row in zip_rows:
        values = errors.get_group(row.zip)
        assert (row.min_logerror, row.max_logerror) == (values.min(), values.max())
        for probability, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert_near_quantile(values, probability, estimate, 0.01)
