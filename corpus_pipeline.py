"""Pipeline that converts a raw corpus into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are materialized to Parquet, so
losing an executor recomputes at most part of one stage. Every stage except the last preserves its
input columns, regardless of their names. Texts are never truncated, and every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from segmentry.llm.exact_dedup import drop_exact_duplicates
from segmentry.llm.language import fit_language_model, filter_by_language_score
from segmentry.llm.near_dedup import drop_near_duplicates
from segmentry.llm.packing import pack_documents
from segmentry.llm.pii import sanitise_texts
from segmentry.llm.queries import (
    END_ID,
    MULTILINGUAL_RANKS,
    WORD_TOKENIZER,
    read_corpus_table,
)
from segmentry.llm.vocabularies import resolve_tokenizer_path
from segmentry.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop low-confidence texts.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. Rows
    without ``lang`` are excluded from training but still scored. Duplicate rows get the same score.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null text is treated as empty, null ids rank last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words require an exact match, with null treated as empty. Null ids rank last, and
    duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and recompute the counts for modified texts.

    All rows are kept, including duplicates. Rows without PII are unchanged, including their nulls.
    """
    return sanitise_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 4,096-token sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with a null
    id are packed normally, and ties go to the earliest sequence.
    """
    packed_df = pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID)
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
