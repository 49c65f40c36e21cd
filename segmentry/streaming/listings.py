"""Streaming jobs for property listings."""

from pyspark.sql import DataFrame

from segmentry.operators.profile import null_counts
from segmentry.presets import COUNTY_CODE, ROW_ID
from segmentry.sources.store import Target
from segmentry.streaming.runner import StreamingReport, run_queries


def stream_missing_by_column(
    listings: DataFrame, target: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Track the number of missing values in each column, grouped by county code.

    Writes the ``missing_values`` report after every micro-batch.
    """
    out = Target(listings.sparkSession, target)
    missing_counts = null_counts(listings.drop(ROW_ID), by=[COUNTY_CODE])
    report = StreamingReport(missing_counts, out.location("missing_values"))
    run_queries(out, every, missing_values=report.writer())
    return report.read()
