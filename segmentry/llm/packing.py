"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are placed in decreasing order of length. Each goes to the open
sequence with the best residual score among those where it fits within all three capacities.

Pieces are randomly partitioned into groups of a few thousand that are packed independently. Each
group therefore follows the corpus's length distribution, and packing it separately wastes less
than one sequence.
"""

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from segmentry.llm.documents import (
    unpack_row,
    select_id_and_text,
    pack_row,
    text_or_empty,
)
from segmentry.llm.vocabularies import TOKEN_ID_BYTES, TOKEN_ID_DTYPE
from segmentry.llm.words import split_on_whitespace
from segmentry.llm.workers import (
    Batches,
    as_list,
    map_batches,
    lazy_per_worker,
    slice_batches,
)
from segmentry.session import shuffle_partitions

PIECES_PER_GROUP = 8192

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_REMEMBERED_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 128
_SEPARATOR = "~"
_SEQUENCES_PER_TASK = 2**40


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing a sequence for each piece.

    ``attention`` defaults to the cost of one full-length piece. Residuals are normalised by the
    capacities and weighted by ``weights``. ``residual_norm`` minimises the squared norm of the
    capacity left after placement, and ``dot_product`` minimises the dot product of the piece's
    demand and the remaining capacity.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choose_by: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or self.choose_by not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                f"Capacities must be positive and the choice a known one: {self}"
            )

    @property
    def limits(self) -> np.ndarray:
        """The capacities in tokens, documents and attention cost."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], float)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(int(self.limits[2])))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenise, split and pack all documents. See ``tokenize_into_pieces`` and ``pack_pieces``."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, end_id, capacity.longest_piece)
    return pack_pieces(
        pieces, estimate_piece_count(docs, capacity.longest_piece), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, longest: int
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the token ids into pieces.

    Returns ``doc_id, piece, start, length, ids``. Documents of more than ``longest`` tokens are
    split, never truncated, and only the last piece can be shorter than ``longest``. A null or empty
    text yields just ``end_id``. Duplicate rows and rows with a null id are treated like any other
    document, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = lazy_per_worker(docs.sparkSession, _Encoder, tokenizer_json)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_id_and_text(docs),
        partial(_tokenize_batches, encoder, end_id, longest),
        schema,
    )


def estimate_piece_count(docs: DataFrame, longest: int) -> int:
    """Estimate the number of pieces without tokenising, by assuming one token per byte."""
    pieces_per_doc = floor(octet_length(text_or_empty()) / longest) + 1
    return docs.agg(F.sum(pieces_per_doc)).first()[0] or 0


def pack_pieces(
    pieces: DataFrame,
    expected_pieces: int,
    capacity: PackingConfig = PackingConfig(),
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to a DataFrame with a ``length`` column.

    ``expected_pieces`` only sets the number of tasks. All input columns are preserved, except those
    named like the output columns. Ties go to the earliest sequence and each task sorts its pieces
    first, so task retries are deterministic. A piece that fits in no sequence raises an error.
    """
    n_groups = max(1, math.ceil(expected_pieces / group_pieces))
    n_tasks = min(n_groups, shuffle_partitions(pieces.sparkSession))
    # Hashing the input partition id spreads duplicate rows and is stable across task retries.
    row_hash = xxhash64("row", spark_partition_id())
    partitioned = (
        pieces.select(pack_row())
        .withColumn("task", pmod(row_hash, lit(n_tasks)).cast("int"))
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions(xxhash64("row"))
    )
    output_schema = partitioned.selectExpr(
        "row", "0L AS sequence_id", "0L AS offset"
    ).schema
    packed = map_batches(
        partitioned, partial(_pack_batches, capacity, group_pieces), output_schema
    )
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and its offset within that sequence."""
    if not ((lengths > 0) & (lengths <= capacity.longest_piece)).all():
        raise ValueError(f"Every piece must have 1 to {capacity.longest_piece} tokens")
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits**2
    demands = lengths[:, None].astype(float) ** [1, 0, 2]
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        feasible = np.flatnonzero(
            (residuals[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if not len(feasible):
            chosen, n_open = n_open, n_open + 1
        elif capacity.choose_by == "dot_product":
            chosen = feasible[np.argmin((scale * demand) @ residuals[:, feasible])]
        else:
            chosen = feasible[
                np.argmin(scale @ (residuals[:, feasible] - demand[:, None]) ** 2)
            ]
        sequences[piece], offsets[piece] = (
            chosen,
            capacity.tokens - residuals[0, chosen],
        )
        residuals[:, chosen] -= demand
    return sequences, offsets


def _pack_batches(
    capacity: PackingConfig, group_pieces: int, batches: Batches
) -> Batches:
    n_sequences = 0
    for group in _rebatch(batches, group_pieces):
        rows = group["row"].combine_chunks()
        sequences, offsets = pack_best_fit(
            rows.field("length").fill_null(0).to_numpy(), capacity
        )
        first_id = group["task"][0].as_py() * _SEQUENCES_PER_TASK + n_sequences
        n_sequences += int(sequences.max()) + 1
        packed = pa.record_batch(
            {"row": rows, "sequence_id": first_id + sequences, "offset": offsets}
        )
        for indices in np.array_split(np.lexsort((offsets, sequences)), 16):
            yield packed.take(indices)


def _rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows, followed by one with any remaining rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
        pending = rows.to_batches() if len(rows) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _tokenize_batches(
    encoder: Callable[[], "_Encoder"], end_id: int, longest: int, batches: Batches
) -> Batches:
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in slice_batches(batches, "text"):
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder().encode(batch["text"])
        ):
            ids += end_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // TOKEN_ID_BYTES, longest)
            ):
                piece_ids = ids[
                    start * TOKEN_ID_BYTES : (start + longest) * TOKEN_ID_BYTES
                ]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        len(piece_ids) // TOKEN_ID_BYTES,
                        piece_ids,
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), _PIECES_SCHEMA)


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self._drops_space = self._ids("a b\n\nc") == b"".join(map(self._ids, "abc"))
        self._divider_ids = np.frombuffer(self._ids(_SEPARATOR), TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, serialised as bytes."""
        if not self._drops_space or len(self._divider_ids) != 1:
            return [self._ids(text) for text in as_list(texts)]
        words = split_on_whitespace(texts)
        ids_by_word = self._look_up(words.distinct).take(words.codes)
        return as_list(
            pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids_by_word), b"")
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        positions = pc.index_in(self._known["word"], words)
        is_new = np.ones(len(words), bool)
        hit_indices = positions.drop_null().to_numpy()
        is_new[hit_indices] = False
        new_words, new_ids = words.filter(is_new), []
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            new_ids += self._ids_by_word(
                as_list(new_words[start : start + _WORDS_PER_CALL])
            )
        new_entries = pa.table([new_words, new_ids], schema=_WORD_CACHE_SCHEMA)
        ids = [
            *self._known["ids"].filter(positions.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]

        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        cache_batches = [*self._known.to_batches(), *new_entries.to_batches()]
        while sum(batch.nbytes for batch in cache_batches) > _REMEMBERED_BYTES:
            cache_batches = cache_batches[: len(cache_batches) // 2]
        self._known = pa.Table.from_batches(cache_batches, _WORD_CACHE_SCHEMA)
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        return pa.chunked_array(ids, pa.binary()).combine_chunks().take(order)

    def _ids(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _ids_by_word(self, words: list[str]) -> list[bytes]:
        """Encode many words in one tokenizer call, with a separator after each.

        Falls back to one call per word if any word contains the separator token.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        is_separator = np.frombuffer(ids, TOKEN_ID_DTYPE) == self._divider_ids
        ends = (np.flatnonzero(is_separator) * TOKEN_ID_BYTES).tolist()
        if len(ends) != len(words):
            return [self._ids(word) for word in words]
        return [
            ids[prev_end + TOKEN_ID_BYTES : end]
            for prev_end, end in zip([-TOKEN_ID_BYTES, *ends], ends)
        ]
