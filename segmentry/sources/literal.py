"""Small DataFrames built from Python values, such as fitted statistics and category levels."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_POSITIONS_PER_TASK = 1_000_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def range_table(spark: SparkSession, count: int, name: str) -> DataFrame:
    """Return a single-column DataFrame of the integers from 0 to ``count`` (exclusive).

    Union it with an aggregation's input to get a result for every index, even those with no rows.
    """
    range_df = spark.range(count, numPartitions=count // _POSITIONS_PER_TASK + 1)
    return range_df.selectExpr(f"int(id) AS {name}")
