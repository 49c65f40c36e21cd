"""Vectorised marginalisation over all segmentations of words into vocabulary pieces.

The forward algorithm advances all words by one byte per step. It stores the ratios of successive
forward sums instead of the sums themselves, so long words do not underflow.
"""

from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from segmentry.llm.words import expand_ranges
from segmentry.llm.workers import as_list, split_ranges_by_size, byte_lengths

# Longer words are split into consecutive parts of this many bytes, which are scored separately.
MAX_PART_LENGTH = 1024

# Batch size limit, measured as the number of bytes times the number of models.
_MAX_CELLS = 250_000


class _Edges(NamedTuple):
    """Lattice edges over the same byte span of several words, with their forward-sum terms."""

    start: int
    words: np.ndarray
    pieces: np.ndarray
    flow: np.ndarray


class Lattice:
    """A vocabulary stored as a trie of reversed pieces. It must contain every single byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if sum(len(piece) == 1 for piece in set(pieces)) < 256:
            raise ValueError("The vocabulary must hold every single byte")
        self.n_pieces = len(pieces)
        # One nibble per transition keeps the table small. Node 0 is the dead state; 1 is the root.
        transitions = array("i", [0] * 32)
        terminal_nodes = []
        for piece in pieces:
            node = 1
            for nibble in (
                nibble for byte in reversed(piece) for nibble in divmod(byte, 16)
            ):
                if not transitions[16 * node + nibble]:
                    transitions[16 * node + nibble] = len(transitions) // 16
                    transitions.extend([0] * 16)
                node = transitions[16 * node + nibble]
            terminal_nodes.append(node)
        self._steps = np.asarray(transitions, np.int32)
        self._piece_at = np.full(len(transitions) // 16, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each space-prefixed word's log-likelihood per column of ``probabilities``."""
        result = np.zeros((len(words), probabilities.shape[1]))
        for word_ids, byte_columns in _batch_by_position(
            words, _MAX_CELLS // probabilities.shape[1]
        ):
            log_probs = np.zeros((len(word_ids), probabilities.shape[1]))
            for ratios, _ in self._forward(byte_columns, probabilities):
                log_probs[: len(ratios)] += np.log(ratios)
            np.add.at(result, word_ids, log_probs)
        return result

    def expected_counts(
        self, words: pa.Array, weights: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations of the weighted words."""
        counts = np.zeros(self.n_pieces)
        for word_ids, byte_columns in _batch_by_position(words, _MAX_CELLS):
            forward_steps = list(self._forward(byte_columns, probabilities[:, None]))
            # start_weights[i]: total weight of the segmentations in which a piece starts at byte i.
            start_weights = [np.zeros(len(column)) for column in [*byte_columns, ()]]
            for position, (ratios, edges) in reversed(list(enumerate(forward_steps))):
                next_weights = start_weights[position + 1]
                end_weights = np.concatenate(
                    [next_weights, weights[word_ids[len(next_weights) : len(ratios)]]]
                )
                scaled_weights = end_weights / ratios[:, 0]
                for start, rows, piece_ids, edge_probs in edges:
                    edge_counts = scaled_weights[rows] * edge_probs[:, 0]
                    start_weights[start][rows] += edge_counts
                    np.add.at(counts, piece_ids, edge_counts)
        return counts

    def _forward(
        self, byte_columns: list[np.ndarray], probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[_Edges]]]:
        """Yield the ratios of successive forward sums and their edges at each byte position."""
        inverse_ratios: list[np.ndarray] = []
        for position, column in enumerate(byte_columns):
            shape = (len(column), probabilities.shape[1])
            rows = np.arange(len(column))
            nodes = np.ones(len(column), np.int32)
            ratios = np.zeros(shape)
            prefix_probs = np.ones(shape)
            edges = []
            for start in range(position, -1, -1):
                byte_values = byte_columns[start].take(rows)
                nodes = self._steps.take(16 * nodes + (byte_values >> 4))
                nodes = self._steps.take(16 * nodes + (byte_values & 15))
                active = np.flatnonzero(nodes)
                if not len(active):
                    break
                if len(active) < len(nodes):
                    rows = rows[active]
                    nodes = nodes[active]
                    prefix_probs = prefix_probs.take(active, axis=0)
                if start < position:
                    prefix_probs *= inverse_ratios[start].take(rows, axis=0)
                piece_ids = self._piece_at.take(nodes)
                matched = np.flatnonzero(piece_ids >= 0)
                matched_rows = rows[matched]
                piece_ids = piece_ids[matched]
                edge_probs = prefix_probs.take(matched, axis=0) * probabilities.take(
                    piece_ids, axis=0
                )
                ratios[matched_rows] = ratios.take(matched_rows, axis=0) + edge_probs
                edges.append(_Edges(start, matched_rows, piece_ids, edge_probs))
            inverse_ratios.append(1 / ratios)
            yield ratios, edges


def _batch_by_position(
    words: pa.Array, max_bytes: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Group space-prefixed words into batches of about ``max_bytes`` bytes, longest first.

    Yields the word indices and, for each position, the bytes of the words long enough to reach it.
    """
    data = np.frombuffer(" ".join(["", *as_list(words)]).encode(), np.uint8)
    word_sizes = byte_lengths(words).astype(np.int64) + 1
    n_parts = -(-word_sizes // MAX_PART_LENGTH)
    word_ids = np.repeat(np.arange(len(words)), n_parts)
    part_offsets = expand_ranges(np.zeros_like(n_parts), n_parts) * MAX_PART_LENGTH
    starts = (np.cumsum(word_sizes) - word_sizes)[word_ids] + part_offsets
    lengths = np.minimum(word_sizes[word_ids] - part_offsets, MAX_PART_LENGTH)
    order = np.argsort(-lengths, kind="stable")
    for batch in (
        order[rows] for rows in split_ranges_by_size(lengths[order], max_bytes)
    ):
        active_counts = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
        batch_starts = starts[batch]
        yield word_ids[batch], [
            data.take(batch_starts[:n] + position)
            for position, n in enumerate(active_counts)
        ]
