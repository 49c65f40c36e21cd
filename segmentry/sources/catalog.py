"""Load source tables by name.

A source is one of:

* a directory that holds each table as ``<name>.parquet``, either a file or a directory of files;
* ``catalog:<namespace>``, for tables registered in Spark's catalog;
* ``database:<name>``, for a SQL database defined in the Spark config.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segmentry.session import run_concurrently
from segmentry.sources.database import Database
from segmentry.sources.schemas import check_schema, declared_schema
from segmentry.sources.scratch import materialize

CATALOG_SOURCE = "catalog:"
DATABASE_SOURCE = "database:"


def open_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with all stored columns and validate it against its declared schema."""
    schema = declared_schema(name)
    if source.startswith(CATALOG_SOURCE):
        df = spark.table(f"{source.removeprefix(CATALOG_SOURCE)}.{name}")
    elif source.startswith(DATABASE_SOURCE):
        # Jobs make several passes, so materialize the table to avoid re-reading the database.
        database = Database.from_settings(spark, source.removeprefix(DATABASE_SOURCE))
        df = materialize(database.read_table(spark, name, schema.names[0], schema))
    else:
        df = spark.read.parquet(f"{source}/{name}.parquet")
    check_schema(df, schema, f"Table {name}")
    return df


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Open a source table once and select its declared columns. NaN values are preserved."""
    df = open_table(spark, source, name)
    columns = declared_schema(name).names
    return df if df.columns == columns else df.select(*columns)


def load_tables(
    spark: SparkSession, source: str, names: Iterable[str]
) -> list[DataFrame]:
    """Load several source tables concurrently."""
    return run_concurrently(
        spark, *(partial(load_table, spark, source, name) for name in names)
    )
