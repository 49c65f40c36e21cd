"""Size checks that decide whether a table can be broadcast.

The planner's estimate is based on file size, and compressed data can be a thousand times larger
once decoded. A table with a small estimate is therefore measured before it is treated as
broadcastable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from segmentry.functions.columns import quote_identifier
from segmentry.operators.projection import union_tables
from segmentry.sources.files import parquet_row_groups

BROADCAST_BYTES_KEY = "spark.segmentry.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. Defaults to -1 (disabled) if auto-broadcast is off."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = -1 if auto_broadcast_disabled else DEFAULT_BROADCAST_BYTES
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(default)))


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's estimate is within the limit. Unknown sizes count as large."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= broadcast_limit(df.sparkSession)


def check_broadcastable(dfs: Sequence[DataFrame]) -> list[bool]:
    """Return whether each table's estimated and decoded sizes are both within the limit.

    Tables that pass the estimate but not the Parquet footer check are measured in a single task.
    """
    estimated_to_fit = [is_estimated_broadcastable(df) for df in dfs]
    row_size_dfs = [
        _row_sizes(df, table_no)
        for table_no, df in enumerate(dfs)
        if estimated_to_fit[table_no] and not _is_broadcastable_by_footer(df)
    ]
    if not row_size_dfs:
        return estimated_to_fit
    row_sizes_df = union_tables(*row_size_dfs)
    sizes = [0] * len(dfs)
    # A LocalRelation (rows built from Python values) can be collected without a Spark job.
    is_local = (
        row_sizes_df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"
    )
    for table_no, size in (
        row_sizes_df if is_local else _total_sizes(row_sizes_df.coalesce(1))
    ).collect():
        sizes[table_no] += size
    limit = broadcast_limit(row_sizes_df.sparkSession)
    return [
        estimate_fits and size <= limit
        for estimate_fits, size in zip(estimated_to_fit, sizes)
    ]


def is_measured_broadcastable(df: DataFrame) -> bool:
    """Return whether the decoded size is within the limit, ignoring the planner's estimate."""
    size = sum(total for _, total in _total_sizes(_row_sizes(df, 0)).collect())
    return size <= broadcast_limit(df.sparkSession)


def _is_broadcastable_by_footer(df: DataFrame) -> bool:
    """Return whether ``df`` scans a single Parquet file whose worst-case size is within the limit.

    The worst case assumes that each row is as large as its entire row group.
    """
    is_scan = df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    files = df.inputFiles() if is_scan else []
    if len(files) != 1 or not files[0].endswith(".parquet"):
        return False
    row_groups = parquet_row_groups(df.sparkSession, files[0])
    max_bytes = sum(
        n_rows * (n_bytes + 8 * len(df.columns)) for n_rows, n_bytes in row_groups
    )
    return max_bytes <= broadcast_limit(df.sparkSession)


def _row_sizes(df: DataFrame, table_no: int) -> DataFrame:
    return df.selectExpr(f"{table_no} AS number", f"{_row_bytes_sql(df)} AS width")


def _total_sizes(row_sizes_df: DataFrame) -> DataFrame:
    return row_sizes_df.groupBy("number").sum("width")


def _row_bytes_sql(df: DataFrame) -> str:
    """Build SQL for a row's in-memory size: eight bytes per column plus variable-length data."""

    def variable_length_sql(field: StructField) -> str:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            return (
                f" + coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
        return ""

    return f"{8 * len(df.columns)}L" + "".join(map(variable_length_sql, df.schema))
