"""Load and profile the flower measurements."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.profile import column_info, describe_numeric
from segmentry.presets import FLOWER_MEASURES
from segmentry.sources.catalog import load_table
from segmentry.sources.csv import import_csv
from segmentry.sources.schemas import FLOWERS, SCHEMAS


def import_flowers_csv(spark: SparkSession, export: str) -> DataFrame:
    """Load an external CSV export of flowers, inferring types and naming columns by position."""
    return import_csv(spark, export, SCHEMAS[FLOWERS])


def flower_column_info(spark: SparkSession, source: str) -> DataFrame:
    """List the flower table's columns with their data types and non-null counts."""
    return column_info(load_table(spark, source, FLOWERS))


def describe_flowers(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles of the four measurements."""
    return describe_numeric(load_table(spark, source, FLOWERS), FLOWER_MEASURES)
