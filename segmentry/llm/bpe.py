"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: two concatenated strings can be encoded from their individual encodings by
re-merging only the tokens near the boundary. Each piece of text is therefore split in half
recursively down to small leaves, whose encodings are joined bottom-up.

The join is exact. A token sequence is the encoding of its bytes if and only if every adjacent pair,
encoded in isolation, yields the same two tokens; the first merge across any boundary would also
occur within that pair. Once a re-encoded window starts and ends with its original tokens, every
adjacent pair comes from a valid encoding, so no token outside the window can change.
"""

import heapq
import struct
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from segmentry.llm.documents import select_id_and_text
from segmentry.llm.vocabularies import TOKEN_ID_DTYPE, read_ranks
from segmentry.llm.workers import (
    Batches,
    BoundedCache,
    map_batches,
    lazy_per_worker,
    slice_batches,
)

Tokens = tuple[bytes, ...]

# Pre-tokenization pattern of the published byte-level vocabularies. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 6
_LEAF_IDS = 512
_MAX_CACHE_ENTRIES = 300_000


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each text, returning ``doc_id`` and ``ids`` packed as little-endian uint32 values.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. Every input
    row produces one output row, including duplicates and rows with a null id. Null or empty texts
    produce no token ids, texts are never truncated, and other columns are ignored.
    """
    codec = lazy_per_worker(docs.sparkSession, Codec, read_ranks(ranks_path), pattern)
    return map_batches(
        select_id_and_text(docs),
        partial(_encode_batches, codec),
        "doc_id bigint, ids binary",
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The output is binary because a token sequence may end in the middle of a multi-byte character.
    Null ``ids`` decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    codec = lazy_per_worker(encoded_df.sparkSession, Codec, read_ranks(ranks_path))
    return map_batches(
        encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        partial(_decode_batches, codec),
        "doc_id bigint, ids binary, decoded binary",
    )


def _encode_batches(codec: Callable[[], "Codec"], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        ids = [codec().encode(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
        )


def _decode_batches(codec: Callable[[], "Codec"], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids"):
        id_arrays = (
            np.frombuffer(ids or b"", TOKEN_ID_DTYPE)
            for ids in batch["ids"].to_pylist()
        )
        decoded = pa.array([codec().decode(ids) for ids in id_arrays], pa.binary())
        yield batch.append_column("decoded", decoded)


class Codec:
    """BPE codec for individual texts. Leaves and boundary windows recur, so they are cached."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._piece_ids = BoundedCache(self._encode_piece, _MAX_CACHE_ENTRIES)
        self._merged = BoundedCache(self.merge, _MAX_CACHE_ENTRIES)

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        return b"".join(map(self._piece_ids.__getitem__, self._pattern.findall(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes by recursively decoding and concatenating each half."""
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = (data,) if data in self._ranks else self.reduce(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def reduce(self, data: bytes) -> Tokens:
        """Tokenize bytes by recursively encoding each half and joining the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, doubling each side of the re-encoded window until it is stable."""
        n_left = n_right = 1
        while True:
            window = self._merged[b"".join(left[-n_left:] + right[:n_right])]
            left_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the leftmost lowest-rank pair."""
        size = len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := self._ranks.get(data[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            boundary = end_by_start.get(start)
            if end_by_start.get(boundary) != end:
                continue
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            if start > 0:
                push_candidate(start_by_end[start], end)
            if end < size:
                push_candidate(start, end_by_start[end])
        return self._shared([data[start:end] for start, end in end_by_start.items()])

    def _shared(self, tokens: Sequence[bytes]) -> Tokens:
        """Intern tokens against the vocabulary so that caching them stores no extra copies."""
        return tuple(self._tokens[self._ranks[token]] for token in tokens)
