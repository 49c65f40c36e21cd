import pytest
from pyspark.errors import StreamingQueryException

from segmentry.sources.schemas import SHOPPERS
from segmentry.sources.store import Target
from segmentry.streaming.runner import run_queries


def test_query_failure_stops_other_running_queries(spark, inbox, target):
    stream = inbox.deliver(SHOPPERS, [{"customer_id": 1}])

    def fail(batch_df, batch_id):
        raise InterruptedError("storage is full")

    healthy = stream.writeStream.format("noop")
    failing = stream.writeStream.foreachBatch(fail)
    with pytest.raises(StreamingQueryException, match="storage is full"):
        run_queries(Target(spark, target), "1 second", healthy=healthy, failing=failing)
    assert spark.streams.active == []
