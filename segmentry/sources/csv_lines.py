"""Strict parsing of raw CSV lines against a schema, with a validation status for every line.

Spark's CSV parser tolerates stray quotes and rejects integers written as ``34.0``. Ingesting an
export needs the opposite behaviour in both cases, and must report why a line was rejected.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from segmentry.functions.columns import col, quote_identifiers, require_columns

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
SKIPPED = "skipped"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"


def parse_csv_lines(
    df: DataFrame, line_column: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Add ``status`` and the schema's fields, which are null unless the status is ``ok``.

    * ``skipped``: the line is empty or is the header.
    * ``bad_shape``: the line has the wrong number of fields or malformed quoting.
    * ``bad_value``: a ``required`` field is empty, or a field cannot be cast to its type.

    Whitespace is not trimmed, and an empty field is null whether it is quoted or not.
    """
    require_columns(df, [line_column])
    line = col(line_column)
    split_df = df.withColumn("_fields", _split_fields(line))
    unquoted_df = split_df.withColumns(
        {f"_text{i}": _unquote(get("_fields", i)) for i in range(len(schema))}
    )
    typed_df = unquoted_df.withColumns(
        {
            f"_value{i}": _try_cast(col(f"_text{i}"), field.dataType)
            for i, field in enumerate(schema)
        }
    )
    invalid_conditions = [
        isnull(f"_value{i}") & (isnotnull(f"_text{i}") | lit(name in required))
        for i, name in enumerate(schema.names)
    ]
    status = (
        when(line.isNull() | line.isin("", ",".join(schema.names)), SKIPPED)
        .when(~array_size("_fields").eqNullSafe(len(schema)), BAD_SHAPE)
        .when(reduce(or_, invalid_conditions), BAD_VALUE)
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    fields = [
        when(is_ok, col(f"_value{i}")).alias(name)
        for i, name in enumerate(schema.names)
    ]
    return typed_df.withColumn("status", status).select(
        *quote_identifiers(df.columns), "status", *fields
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1),
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1))
    return text.try_cast(data_type)
