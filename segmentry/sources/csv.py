"""Read and write CSV files with a header row, where embedded quotes are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from segmentry.functions.columns import col
from segmentry.operators.projection import nan_to_null, rename_columns

# Multiline CSV files are not splittable (one task per file), so keep files small.
ROWS_PER_FILE = 1_000_000

# Without charToEscapeQuoteEscaping, the parser drops NUL characters in quoted fields.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls, NaNs and empty strings become empty fields."""
    nan_to_null(df).write.options(
        **_DIALECT,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # With one column, an unquoted empty field would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, inferring the schema from all rows if none is given.

    A malformed row, or a header that differs from the schema, fails the job. Pass
    ``multiline=False`` if no field contains a newline, so that large files are read in parallel.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def import_csv(
    spark: SparkSession,
    path: str,
    columns: StructType | Sequence[str],
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read external CSV files with schema inference and rename their columns by position.

    If ``columns`` is a schema, the inferred columns are also cast to its types. Its string columns
    are preserved verbatim even if they look numeric.
    """
    inferred_df = read_csv(spark, path, multiline=multiline)
    if not isinstance(columns, StructType):
        return nan_to_null(rename_columns(inferred_df, columns))
    renamed_df = rename_columns(inferred_df, columns.names)
    read_schema = StructType(
        [
            (
                StructField(inferred.name, StringType())
                if expected.dataType == StringType()
                else inferred
            )
            for inferred, expected in zip(inferred_df.schema, columns)
        ]
    )
    if read_schema != inferred_df.schema:
        renamed_df = read_csv(spark, path, read_schema, multiline=multiline).toDF(
            *columns.names
        )
    cast_columns = [
        col(field.name).cast(field.dataType).alias(field.name) for field in columns
    ]
    return nan_to_null(renamed_df.select(*cast_columns))
