"""Helpers for the document columns shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64

# Up to this many rows per doc_id cause no significant task skew.
_HOT_ID_THRESHOLD = 100


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def has_skewed_id(docs: DataFrame) -> bool:
    """Check whether any ``doc_id``, including null, is common enough to skew a ``row_key`` join.

    Only ``doc_id`` is read. Use this to choose an execution plan; it must never affect results.
    """
    id_counts_df = docs.groupBy(col("doc_id").cast("bigint")).count()
    return id_counts_df.filter(col("count") > _HOT_ID_THRESHOLD).count() > 0


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    remaining_cols = dict(result_cols)
    row_cols = [
        remaining_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(value.alias(name) for name, value in remaining_cols.items())
    )
