"""Snapshots: fetch a table once and serve later runs from the saved copy."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmentry.sources.csv import read_csv, write_csv
from segmentry.sources.schemas import conform_to_schema
from segmentry.sources.store import current_version, commit_version, next_version


def cached_table(
    spark: SparkSession,
    location: str,
    fetch: Callable[[], DataFrame],
    schema: StructType,
    *,
    refresh: bool = False,
    file_format: Literal["parquet", "csv"] = "parquet",
) -> DataFrame:
    """Read the snapshot at ``location``, creating it from ``fetch()`` if none exists.

    ``fetch`` is only called if there is no committed snapshot or ``refresh`` is set. Snapshots
    never expire, and partial writes from interrupted runs are ignored. The result is always read
    from the saved files, so the first call returns the same data as later calls.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"A snapshot is 'parquet' or 'csv', not {file_format!r}")
    version_path = None if refresh else current_version(spark, location)
    if version_path is None:
        version_path = next_version(spark, location)
        fetched_df = conform_to_schema(fetch(), schema, "The fetched table")
        if file_format == "csv":
            write_csv(fetched_df, version_path)
        else:
            fetched_df.write.parquet(version_path)
        commit_version(spark, version_path)
    if file_format == "csv":
        return read_csv(spark, version_path, schema)
    return spark.read.schema(schema).parquet(version_path)
