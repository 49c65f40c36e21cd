"""Batch word tokenization with dictionary encoding, so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.llm.workers import byte_lengths

LETTERS = r"\pL\pM"
LETTERS_AND_DIGITS = r"\pL\pM\pN"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each entry in ``codes``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(
    texts: pa.Array, char_class: str = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of ``char_class`` characters. Texts must not be null."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[^{char_class} ]+", " "
    )
    return split_on_whitespace(normalized)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts)
    is_word = byte_lengths(token_lists.values) > 0
    words = token_lists.values.filter(is_word).dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), offsets - n_empty_before
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))
