"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition, so document texts are never shuffled. Scoring uses the global
document count, mean length and document frequencies, so merging the top-k hits of every shard gives
the exact global top k.

Queries are broadcast in blocks of bounded size. Shards are searched in waves that grow by a factor
of eight, and each wave uses the k-th best score so far as its initial threshold. Later shards
therefore prune more aggressively, and the number of shuffled hits is logarithmic in corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    spark_partition_id,
)

from segmentry.llm.documents import select_id_and_text
from segmentry.llm.postings import MAX_SHARD_BYTES, SHARD_SCHEMA, Shard, ShardSearcher
from segmentry.llm.workers import Batches, map_batches, slice_batches
from segmentry.sources.literal import literal_table
from segmentry.sources.scratch import materialize, scratch_path

_HITS_SCHEMA = "query int, query_id bigint, doc_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, doc_id bigint, score double"
_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized shards, each tagged with its partition id (``part``), and corpus statistics."""

    shards: DataFrame
    term_counts: DataFrame
    n_parts: int
    n_docs: int
    mean_length: float


@dataclass(frozen=True)
class _QueryBlock:
    """Queries encoded as term ids into a shared vocabulary, with their scoring parameters."""

    query_ids: pa.Array
    queries: list[np.ndarray]
    terms: pa.Array
    idf: np.ndarray
    mean_length: float
    bm25: Bm25Params
    k: int


def build_index(docs: DataFrame, shard_bytes: int = MAX_SHARD_BYTES) -> InvertedIndex:
    """Build an inverted index over the full texts, tokenized into lowercase alphanumeric terms.

    A null or empty text counts as a document with no terms. Duplicate rows and rows with a null id
    are indexed like any other document. Other columns are ignored.
    """
    shards = materialize(
        _build_shards(select_id_and_text(docs), shard_bytes).withColumn(
            "part", spark_partition_id()
        )
    )
    term_counts = (
        shards.select(inline(arrays_zip("terms", "doc_counts")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("doc_counts").alias("n_docs"))
    )
    n_parts, n_docs, n_words = shards.selectExpr(
        "coalesce(max(part) + 1, 0)",
        "coalesce(sum(size(lengths)), 0)",
        "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)",
    ).first()
    return InvertedIndex(
        shards, materialize(term_counts), n_parts, n_docs, n_words / max(n_docs, 1)
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Return the top ``k`` hits for each query as ``query_id, rank, doc_id, score``.

    ``queries`` must have ``query_id`` and ``text`` columns. Each distinct query term counts once,
    regardless of query length, with IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))`` for a term found in
    ``n`` of ``N`` documents. Ranks start at 1, and ties are broken by ascending id, nulls last. A
    hit must match at least one term, so a null or empty query returns no rows. Duplicate queries
    each get their own results.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = queries.sparkSession
    output_path = scratch_path(queries.sparkSession)
    literal_table(spark, [], _RESULT_SCHEMA).write.parquet(output_path)
    for block_df in _iter_query_blocks(queries, block_bytes):
        hits = _search_query_block(index, _load_query_block(index, block_df, bm25, k))
        hits.select("query_id", "rank", "doc_id", "score").write.mode("append").parquet(
            output_path
        )
    return spark.read.schema(_RESULT_SCHEMA).parquet(output_path)


def _build_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    if not 0 < shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"A shard or block holds up to {MAX_SHARD_BYTES} bytes, not {shard_bytes}"
        )
    return map_batches(texts, partial(_index_batches, shard_bytes), SHARD_SCHEMA)


def _index_batches(shard_bytes: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", shard_bytes):
        yield Shard.of_texts(batch["doc_id"], batch["text"]).to_row()


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Yield single-row DataFrames, each indexing up to ``block_bytes`` of queries plus one query."""
    texts = materialize(
        select_id_and_text(queries.selectExpr("query_id AS doc_id", "text"))
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    repartitioned = texts.repartition(math.ceil(n_bytes / block_bytes))
    blocks = materialize(
        _build_shards(repartitioned, block_bytes).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    for (block_id,) in blocks.select("block").collect():
        yield blocks.filter(col("block") == block_id)


def _load_query_block(
    index: InvertedIndex, block_df: DataFrame, bm25: Bm25Params, k: int
) -> _QueryBlock:
    """Collect a query block to the driver and compute the corpus-wide IDF of its terms."""
    block = Shard.from_row(block_df.toArrow(), 0)
    query_terms = broadcast(
        block_df.select(posexplode("terms").alias("number", "term"))
    )
    doc_freqs = (
        index.term_counts.join(query_terms, "term").select("number", "n_docs").toArrow()
    )
    n_docs = doc_freqs["n_docs"].to_numpy()
    idf = np.zeros(len(block.terms))
    idf[doc_freqs["number"].to_numpy()] = np.log1p(
        (index.n_docs - n_docs + 0.5) / (n_docs + 0.5)
    )
    queries = block.terms_by_document()
    return _QueryBlock(
        block.doc_ids, queries, block.terms, idf, index.mean_length, bm25, k
    )


def _search_query_block(index: InvertedIndex, block: _QueryBlock) -> DataFrame:
    """Search all shards for one query block and return the ranked top-k hits."""
    spark = index.shards.sparkSession
    broadcast_block = spark.sparkContext.broadcast(block)
    thresholds = np.zeros(len(block.queries))
    top_hits = literal_table(spark, [], f"{_HITS_SCHEMA}, rank int")
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    start = 0
    end = spark.sparkContext.defaultParallelism
    while start < index.n_parts:
        for query_idx, score in (
            top_hits.filter(col("rank") == block.k).select("query", "score").collect()
        ):
            thresholds[query_idx] = score
        wave_shards = index.shards.filter(col("part").between(start, end - 1))
        hits = map_batches(
            wave_shards,
            partial(_search_shards, broadcast_block, thresholds.copy()),
            _HITS_SCHEMA,
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_hits = materialize(ranked.filter(col("rank") <= block.k))
        start, end = end, end * _WAVE_GROWTH_FACTOR
    broadcast_block.destroy()
    return top_hits


def _search_shards(
    shared: Broadcast, known_floors: np.ndarray, batches: Batches
) -> Batches:
    block: _QueryBlock = shared.value
    thresholds = known_floors.copy()
    for shard in (
        Shard.from_row(batch, row) for batch in batches for row in range(len(batch))
    ):
        shard_term_ids = pc.index_in(block.terms, shard.terms).fill_null(-1).to_numpy()
        searcher = ShardSearcher(shard, _posting_scores(shard, block, shard_term_ids))
        hits = []
        for query_idx, term_ids in enumerate(
            shard_term_ids[terms] for terms in block.queries
        ):
            docs, scores = searcher.top(
                term_ids[term_ids >= 0], block.k, thresholds[query_idx]
            )
            if len(docs) == block.k:
                thresholds[query_idx] = scores[-1]
            hits.append((np.full(len(docs), query_idx, np.int32), docs, scores))
        query_indices, docs, scores = map(np.concatenate, zip(*hits))
        yield pa.record_batch(
            {
                "query": query_indices,
                "query_id": block.query_ids.take(query_indices),
                "doc_id": shard.doc_ids.take(docs),
                "score": scores,
            }
        )


def _posting_scores(
    shard: Shard, block: _QueryBlock, shard_term_ids: np.ndarray
) -> np.ndarray:
    """Compute each posting's BM25 contribution, or 0 if no query in the block contains its term."""
    k1, b = block.bm25.k1, block.bm25.b
    idf = np.zeros(len(shard.terms))
    idf[shard_term_ids[shard_term_ids >= 0]] = block.idf[shard_term_ids >= 0]
    length_norm = k1 * (1 - b + b * shard.lengths / (block.mean_length or 1))
    saturation = shard.frequencies / (shard.frequencies + length_norm[shard.postings])
    return np.repeat(idf * (k1 + 1), shard.doc_counts) * saturation
