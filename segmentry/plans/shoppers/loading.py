"""Ingest shoppers from a cached snapshot of the source table or from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from segmentry.presets import CUSTOMER
from segmentry.sources.catalog import load_table
from segmentry.sources.csv_lines import (
    BAD_SHAPE,
    BAD_VALUE,
    OK,
    SKIPPED,
    parse_csv_lines,
)
from segmentry.sources.schemas import SCHEMAS, SHOPPER_CSV_LINES, SHOPPERS
from segmentry.sources.scratch import materialize
from segmentry.sources.snapshot import cached_table
from segmentry.sources.store import Target


def shopper_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    refresh: bool = False
) -> DataFrame:
    """Load the shoppers from a CSV snapshot, reading the source only if no snapshot exists.

    Writes ``shopper_snapshot``; ``refresh`` reloads the source and overwrites it. CSV does not
    distinguish empty strings from nulls, so both are read back as null.
    """
    return cached_table(
        spark,
        Target(spark, target).location("shopper_snapshot"),
        lambda: load_table(spark, source, SHOPPERS),
        SCHEMAS[SHOPPERS],
        refresh=refresh,
        file_format="csv",
    )


def ingest_shopper_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse shopper CSV exports, loading valid records and quarantining invalid lines.

    Returns each line with its status, excluding headers and empty lines. Writes ``shoppers``
    (typed records), ``quarantine`` (invalid lines with raw text) and per-file ``line_counts``.
    """
    schema = SCHEMAS[SHOPPERS]
    lineage_columns = ["line_id", "file_name"]
    status = col("status")
    is_valid = status == OK
    is_invalid = status.isin(BAD_SHAPE, BAD_VALUE)
    is_skipped = status == SKIPPED
    lines_df = load_table(spark, source, SHOPPER_CSV_LINES)
    validated_df = parse_csv_lines(lines_df, "raw_line", schema, required=[CUSTOMER])
    parsed_df = materialize(
        validated_df.withColumn("raw_line", when(is_invalid, col("raw_line")))
    )
    Target(spark, target).write_all(
        shoppers=parsed_df.filter(is_valid).select(*schema.names),
        quarantine=parsed_df.filter(is_invalid).select(
            *lineage_columns, "raw_line", "status"
        ),
        line_counts=parsed_df.groupBy("file_name").agg(
            count_if(is_valid).alias("n_good"),
            count_if(is_invalid).alias("n_bad"),
            count_if(is_skipped).alias("n_skipped"),
        ),
    )
    return parsed_df.filter(~is_skipped).select(
        *lineage_columns, "status", *schema.names
    )
