"""Test that the plan check detects operators that no longer appear in the result's query plan."""

from pyspark.sql.functions import percentile

from segmentry.sources.scratch import materialize
from tests.event_log import recorded
from tests.support import get_physical_plan


def test_detects_unscalable_operators_hidden_by_materialization(spark):
    with recorded(spark) as metrics:
        joined_df = materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
        joined_df.agg(percentile("id", 0.5)).collect()
    assert "Join" not in get_physical_plan(joined_df)
    assert metrics.unscalable_steps == {"NestedLoopJoin", "percentile("}
    assert metrics.n_jobs > 1 and metrics.n_shuffled > 0
