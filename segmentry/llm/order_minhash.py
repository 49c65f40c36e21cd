"""Order MinHash sketches of word sequences (Marçais et al., 2019) and pairwise similarity tests.

Each k-mer is labelled with its number of earlier occurrences, so repeated k-mers stay distinct.
Each hash table of a sketch ranks the k-mers by its own random permutation, samples the lowest few
and hashes them in text order. Two texts agree in a table only if they have the same sampled k-mers
in the same order, so agreement tracks edit similarity rather than just shared content.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from segmentry.llm.alignment import banded_edit_distance
from segmentry.llm.words import split_words
from segmentry.llm.workers import as_list

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANKS_PER_BATCH = 2**20

# Below this word count, the allowed edits too often leave fewer than two full-length k-mers intact.
_SHORT_TEXT_WORDS = 64


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and similarity tests for near-duplicate detection.

    A sketch has ``n_tables`` hash tables, each sampling ``n_minima`` k-mers of ``shingle_words``
    words. Two texts are near duplicates if their sketches agree in at least ``min_agreements``
    tables and ``1 - word edit distance / length of the longer text`` is at least ``similarity``.

    The defaults are derived from the similarity threshold. With 20% of the words replaced at
    random, a table agrees with probability about 1/26, so requiring one agreement in 128 tables
    gives over 90% recall on such pairs. Short texts use word bigrams in the last quarter of the
    tables.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_minima: int = 2
    n_tables: int = 128
    min_agreements: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        counts_positive = (
            min(self.shingle_words, self.n_minima, self.min_agreements) >= 1
        )
        if (
            not counts_positive
            or self.min_agreements > self.n_tables
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(f"These settings can match nothing: {self}")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per table, used to permute the 32-bit k-mer hashes."""
        names = (f"table {table}".encode() for table in range(self.n_tables))
        return np.array(
            [xxhash.xxh32_intdigest(name, self.seed) | 1 for name in names], np.uint32
        )

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Return one key per table, or an empty array if there are no words.

        A text shorter than a k-mer is treated as a single k-mer.
        """
        if not len(words):
            return np.empty(0, np.int64)
        tables = np.arange(self.n_tables, dtype=np.uint64)
        keys = self._keys(words, self.shingle_words, tables)
        if len(words) < _SHORT_TEXT_WORDS and (n_bigram_tables := self.n_tables // 4):
            keys[-n_bigram_tables:] = self._keys(
                words, min(self.shingle_words, 2), tables[-n_bigram_tables:]
            )
        return keys

    def _keys(self, words: np.ndarray, k: int, tables: np.ndarray) -> np.ndarray:
        kmers = _hash_labelled_kmers(words, min(k, len(words)))
        multipliers = self._multipliers[tables]
        hashes = (kmers >> 32).astype(np.uint32)
        batch_size = max(1, _RANKS_PER_BATCH // len(kmers))
        sampled_indices = np.concatenate(
            [
                _bottom_k_indices(
                    multipliers[start : start + batch_size, None] * hashes,
                    self.n_minima,
                )
                for start in range(0, len(tables), batch_size)
            ]
        )
        keys = tables
        for kmer in kmers[np.sort(sampled_indices, axis=1).T]:
            keys = _mix_hash(keys, kmer)
        return keys.view(np.int64)

    def most_edits(self, n_words: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed, given the word count of the longer text."""
        return np.floor((1 - self.similarity) * n_words + 1e-6)

    def aligns(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two word sequences meet the edit similarity threshold."""
        max_edits = int(self.most_edits(max(len(a), len(b))))
        for _ in range(2):
            a, b = (suffix[::-1] for suffix in _strip_common_prefix(a, b))
        return banded_edit_distance(a.tolist(), b.tolist(), max_edits) is not None


def hash_word_sequences(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words (lower-cased runs of letters and digits)."""
    words = split_words(texts)
    distinct_words = as_list(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return np.split(hashes[words.codes], words.offsets[1:-1])


def word_profile(words: np.ndarray) -> np.ndarray:
    """Return a histogram of the low bytes of the word hashes."""
    return np.bincount(words.astype(np.uint8), minlength=256).astype(np.int32)


def edit_distance_lower_bound(
    a: np.ndarray, b: np.ndarray, length_diff: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on edit distance from word profiles.

    The bound holds because each edit adds at most one word and removes at most one.
    """
    return (np.abs(a - b).sum(axis=-1) + np.abs(length_diff)) / 2


def _strip_common_prefix(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remove the common prefix from both sequences, which preserves their edit distance."""
    min_length = min(len(a), len(b))
    prefix_length = np.append(a[:min_length] != b[:min_length], True).argmax()
    return a[prefix_length:], b[prefix_length:]


def _mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    mixed = (state + value) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 29)


def _hash_labelled_kmers(words: np.ndarray, k: int) -> np.ndarray:
    """Hash each k-mer together with its number of earlier occurrences."""
    n_kmers = len(words) - k + 1
    kmers = np.zeros(n_kmers, np.uint64)
    for offset in range(k):
        kmers = _mix_hash(kmers, words[offset : offset + n_kmers])
    sorted_kmers = np.sort(kmers)
    labels = np.zeros(n_kmers, np.uint64)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        occurrence_indices = np.arange(n_kmers) - np.searchsorted(
            sorted_kmers, sorted_kmers
        )
        labels[np.argsort(kmers, kind="stable")] = occurrence_indices
    return _mix_hash(_mix_hash(kmers, labels), kmers)


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest ranks in each row, overwriting those ranks in place."""
    rows, indices = np.arange(len(ranks)), []
    for _ in range(min(k, ranks.shape[1])):
        indices.append(ranks.argmin(axis=1))
        ranks[rows, indices[-1]] = np.iinfo(np.uint32).max
    return np.transpose(indices)
