"""Shared test helpers for SparkSession setup, sample data and DataFrame assertions."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from segmentry.session import build_session
from segmentry.sources.schemas import SCHEMAS

NAN = float("nan")

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local SparkSession that writes all its files under ``base_dir``."""
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return spark


def sample_source(size: str) -> str:
    """Return the path to the sample dataset of the given size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {size}",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def write_rows(path: Path, table_name: str, rows: Iterable[dict | Sequence]) -> None:
    """Write rows to one Parquet file using a source table's schema. Dict rows may omit columns."""
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_source(source_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all source tables to ``source_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[column] for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows are equal, ignoring order. Floats are compared with a relative tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same source."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall(), tolerance=1e-8)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected
