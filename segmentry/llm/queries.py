"""Jobs that run each corpus operator with production settings on a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
    try_element_at,
)

from segmentry.llm.bpe import decode_ids, encode_texts
from segmentry.llm.exact_dedup import mark_exact_duplicates
from segmentry.llm.language import fit_language_model, identify_languages
from segmentry.llm.line_dedup import remove_repeated_chunks
from segmentry.llm.mentions import PII_ENTITY_TYPES
from segmentry.llm.near_dedup import cluster_near_duplicates
from segmentry.llm.packing import (
    PackingConfig,
    tokenize_into_pieces,
    estimate_piece_count,
    pack_pieces,
)
from segmentry.llm.pii import GENERALISED, REMOVED, sanitise
from segmentry.llm.salting import salted_join
from segmentry.llm.search import build_index, search
from segmentry.llm.sharding import assign_shards
from segmentry.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_templates,
    classify_urls,
    url_path,
)
from segmentry.llm.vocabularies import TOKEN_ID_BYTES, resolve_tokenizer_path

# Pretrained tokenizer files, and the end-of-document token id used for packing.
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1

N_SHARDS = 64

# Static allow/block rules for hosts and paths. These take precedence over learned templates.
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB reference query equivalent to exact_copies.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(
    spark: SparkSession, source: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, source)
    max_piece_length = PackingConfig().longest_piece
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID, max_piece_length
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, estimate_piece_count(docs, max_piece_length))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 matches for each document whose id is a multiple of 100."""
    docs = read_corpus_table(spark, source)
    queries = docs.filter(col("doc_id") % 100 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(docs), queries, k=10)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, source))


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Remove multi-line chunks that already occur earlier in the corpus from each text."""
    return remove_repeated_chunks(read_corpus_table(spark, source))


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    return assign_shards(read_corpus_table(spark, source), range(N_SHARDS))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Mark exact duplicates, flagging the document with the largest id in each group as kept."""
    return mark_exact_duplicates(read_corpus_table(spark, source), keep="largest")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return the spans of PII in each document and of terms that could indirectly disclose it."""
    sanitised = sanitise(read_corpus_table(spark, source).select("doc_id", "text"))
    kinds = [kind.name for kind in PII_ENTITY_TYPES]
    return sanitised.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(kinds), 256).alias("base_sha256"),
        _format_spans([*kinds, GENERALISED, REMOVED]).alias("spans"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked by the static rules, falling back to its template.

    The last number in a page's path is the id of the document it serves. The page is labelled bad
    if that document is labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    labels = (
        read_corpus_table(spark, source, "labels")
        .filter("doc_id >= 0")
        .groupBy("doc_id")
    )
    labels = labels.agg(expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    path_numbers = regexp_extract_all(url_path(col("url")), lit("[0-9]+"), 0)
    doc_id = coalesce(try_element_at(path_numbers, lit(-1)).try_cast("bigint"), lit(-1))
    labelled = salted_join(
        pages.withColumn("doc_id", doc_id), labels, ["doc_id"], "page_id", "left"
    )
    return classify_urls(pages, fit_templates(labelled), URL_RULES).drop("url")


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    return decode_ids(
        encode_texts(read_corpus_table(spark, source), ranks_path), ranks_path
    ).selectExpr(
        "doc_id",
        f"length(ids) div {TOKEN_ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, source).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 3 <=> 1"))
    model = fit_language_model(
        docs.filter("NOT held_out"), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


JOBS = (
    packed_pieces,
    similar_documents,
    near_duplicates,
    texts_without_repeats,
    sharded_documents,
    exact_copies,
    personal_data,
    url_verdicts,
    token_round_trip,
    document_languages,
)


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``kinds`` order and then by start."""
    spans = concat(*map(_filter_spans_by_kind, kinds))
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
