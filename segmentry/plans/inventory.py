"""Schema validation and shape report for all source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from segmentry.operators.profile import table_shape
from segmentry.operators.projection import union_tables
from segmentry.session import run_concurrently
from segmentry.sources.catalog import open_table
from segmentry.sources.schemas import SCHEMAS


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Validate each source table against its schema and report its shape and column names."""

    def get_shape(name: str) -> DataFrame:
        df = open_table(spark, source, name)
        return table_shape(df).select(
            lit(name).alias("table_name"),
            "*",
            lit(",".join(df.columns)).alias("column_names"),
        )

    return union_tables(
        *run_concurrently(spark, *(partial(get_shape, name) for name in SCHEMAS))
    )
