"""File stream source, sinks, and a runner for streaming queries."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from segmentry.sources.literal import literal_table
from segmentry.sources.schemas import declared_schema
from segmentry.sources.store import Target, current_version, read_table, write_table

FILES_PER_BATCH = 1000


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


class AppendOnlyTable:
    """An append-only Parquet sink with exactly-once semantics."""

    def __init__(self, stream: DataFrame, location: str) -> None:
        self._stream, self._location = stream, location

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that appends rows to the table."""
        return self._stream.writeStream.format("parquet").option("path", self._location)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self._stream.sparkSession.read.schema(self._stream.schema).parquet(
            self._location
        )


class StreamingReport:
    """A small streaming aggregate, written as a new version after every micro-batch."""

    def __init__(self, aggregate: DataFrame, location: str) -> None:
        self._aggregate = aggregate
        self._location = location

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that maintains the aggregation state and writes the result."""
        complete_writer = self._aggregate.writeStream.outputMode("complete")
        return complete_writer.foreachBatch(
            lambda report, _: write_table(report, self._location)
        )

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame before the first micro-batch."""
        spark = self._aggregate.sparkSession
        if current_version(spark, self._location) is None:
            return literal_table(spark, [], self._aggregate.schema)
        return read_table(spark, self._location)


def run_queries(out: Target, interval: str | None, **writers: DataStreamWriter) -> None:
    """Run queries concurrently, each checkpointed under its name. If one fails, stop them all.

    Without a trigger ``interval``, queries terminate after processing the data available at start.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as cleanup:
        running = []
        for name, writer in writers.items():
            checkpoint = out.location(f"checkpoints/{name}")
            running.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )
            cleanup.callback(running[-1].stop)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
