"""Inverted index shards and block-max WAND top-k retrieval (Ding and Suel, 2011).

Pivot selection is vectorized instead of advancing one cursor at a time. A document's score upper
bound is its exact score from the query's short posting lists, where each posting is its own block,
plus the block maximum of each long list. Only documents whose upper bound reaches the threshold
become pivots, and the long lists are probed only for those documents. Pivots are scored in
descending order of upper bound, so the threshold rises early and prunes the remaining candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.llm.words import expand_ranges, split_words
from segmentry.llm.workers import ROW_BYTES

SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, terms array<string>, doc_counts array<int>, "
    "postings binary, frequencies binary"
)

# Each row counts as at least ROW_BYTES, so this limit keeps document indices within 16 bits.
MAX_SHARD_BYTES = 2**16 * ROW_BYTES

# Documents per block. A posting list is long if it averages at least one posting per block.
BLOCK_DOCS = 8

# Quantize term scores to this unit so that sums are exact and identical texts tie in any shard.
_SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class Shard:
    """An index shard whose ``postings`` hold ``doc_counts[i]`` consecutive entries per term ``i``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    doc_counts: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: pa.Array, texts: pa.Array) -> "Shard":
        """Build a shard, sorting documents by length so that scores within a block are similar."""
        words = split_words(texts)
        order = np.argsort(words.counts, kind="stable")
        doc_indices = np.repeat(np.argsort(order).astype(np.uint16), words.counts)
        term_doc_pairs, frequencies = np.unique(
            words.codes.astype(np.int64) << 16 | doc_indices, return_counts=True
        )
        return cls(
            doc_ids.take(order),
            words.counts[order].astype(np.int32),
            words.distinct,
            np.bincount(term_doc_pairs >> 16).astype(np.int32),
            term_doc_pairs.astype("<u2"),
            frequencies.astype(np.min_scalar_type(frequencies.max(initial=0))),
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> "Shard":
        """Deserialize a shard from one row of ``SHARD_SCHEMA``."""
        postings = np.frombuffer(batch["postings"][row_index].as_py(), "<u2")
        frequencies = batch["frequencies"][row_index].as_py()
        itemsize = len(frequencies) // len(postings) if len(postings) else 1
        return cls(
            batch["doc_ids"][row_index].values,
            batch["lengths"][row_index].values.to_numpy(),
            batch["terms"][row_index].values,
            batch["doc_counts"][row_index].values.to_numpy(),
            postings,
            np.frombuffer(frequencies, f"<u{itemsize}"),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard to one row of ``SHARD_SCHEMA``."""
        list_cols = {
            name: pa.ListArray.from_arrays(
                [0, len(getattr(self, name))], getattr(self, name)
            )
            for name in ("doc_ids", "lengths", "terms", "doc_counts")
        }
        binary_cols = {
            name: [getattr(self, name).tobytes()]
            for name in ("postings", "frequencies")
        }
        return pa.record_batch(list_cols | binary_cols)

    def terms_by_document(self) -> list[np.ndarray]:
        """Return the distinct term ids of each document."""
        term_ids = np.repeat(
            np.arange(len(self.terms), dtype=np.int32), self.doc_counts
        )
        end_offsets = np.cumsum(np.bincount(self.postings, minlength=len(self.lengths)))
        return np.split(
            term_ids[np.argsort(self.postings, kind="stable")], end_offsets[:-1]
        )


class ShardSearcher:
    """Top-k search over one shard, using precomputed posting scores and list and block maxima."""

    def __init__(self, shard: Shard, scores: np.ndarray) -> None:
        self.n_scored = 0
        self._postings = shard.postings.astype(np.intp)
        self._sizes = shard.doc_counts
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._scores = np.ceil(scores / _SCORE_UNIT) * _SCORE_UNIT
        self._list_maxima = np.maximum.reduceat(self._scores, self._starts)
        self._id_order = pc.rank(shard.doc_ids, tiebreaker="first").to_numpy()

        n_blocks = -(-len(shard.lengths) // BLOCK_DOCS)
        long_terms = np.flatnonzero(self._sizes >= max(n_blocks, BLOCK_DOCS))
        self._long_row = np.full(len(self._sizes), -1)
        self._long_row[long_terms] = np.arange(len(long_terms))
        self._long_scores = np.zeros((len(long_terms), n_blocks * BLOCK_DOCS))
        posting_idx = expand_ranges(self._starts[long_terms], self._sizes[long_terms])
        rows = np.repeat(np.arange(len(long_terms)), self._sizes[long_terms])
        self._long_scores[rows, self._postings[posting_idx]] = self._scores[posting_idx]
        self._block_maxima = self._long_scores.reshape(
            len(long_terms), n_blocks, BLOCK_DOCS
        ).max(axis=2)

    def top(
        self, term_ids: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` matches scoring at least ``min_score``."""
        top_docs = np.empty(0, np.intp)
        top_scores = np.empty(0)
        threshold = max(min_score, _SCORE_UNIT)
        if self._list_maxima[term_ids].sum() < threshold:
            return top_docs, top_scores
        rows = self._long_row[term_ids]
        short_terms = term_ids[rows < 0]
        rows = rows[rows >= 0]
        posting_idx = expand_ranges(self._starts[short_terms], self._sizes[short_terms])
        n_slots = self._long_scores.shape[1]
        short_scores = np.bincount(
            self._postings.take(posting_idx), self._scores.take(posting_idx), n_slots
        )
        upper_bounds = short_scores + np.repeat(
            self._block_maxima.take(rows, axis=0).sum(axis=0), BLOCK_DOCS
        )

        pivots = np.flatnonzero(upper_bounds >= threshold)
        batch_size = 2 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            docs = pivots[:batch_size]
            pivots = pivots[batch_size:]
            long_scores = self._long_scores.take(rows[:, None] * n_slots + docs)
            scores = short_scores[docs] + long_scores.sum(axis=0)
            self.n_scored += len(docs)
            if (meets_threshold := scores >= threshold).any():
                top_docs = np.concatenate([top_docs, docs[meets_threshold]])
                top_scores = np.concatenate([top_scores, scores[meets_threshold]])
                order = np.lexsort((self._id_order[top_docs], -top_scores))[:k]
                top_docs = top_docs[order]
                top_scores = top_scores[order]
                threshold = top_scores[-1] if len(top_docs) == k else threshold
                pivots = pivots[upper_bounds[pivots] >= threshold]
            batch_size *= 8
        return top_docs, top_scores
