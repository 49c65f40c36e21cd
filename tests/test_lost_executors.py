"""Test that multi-pass jobs return the same rows when executor state is lost between passes."""

import pytest

from segmentry.plans.errors.distributions import log_error_histogram
from segmentry.plans.roll.profiling import sort_properties_by_value
from segmentry.plans.shoppers.segments import shopper_k_sweep
from tests.support import assert_same_rows, collect_rows


def lose_executor_state(spark):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [shopper_k_sweep, sort_properties_by_value, log_error_histogram]
)
def test_result_is_unchanged_after_executor_loss(spark, messy, monkeypatch, job):
    baseline_df = job(spark, messy)
    expected = collect_rows(baseline_df)
    original_collect = type(baseline_df).collect

    def collect_after_executor_loss(df):
        lose_executor_state(spark)
        return original_collect(df)

    monkeypatch.setattr(type(baseline_df), "collect", collect_after_executor_loss)
    assert_same_rows(job(spark, messy), expected)
