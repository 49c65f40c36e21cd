"""Banded edit distance and a cheaper lower bound based on the longest common subsequence (LCS)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


def banded_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if above ``max_distance``.

    An alignment with at most ``max_distance`` edits stays within ``max_distance + 1`` diagonals, so
    only that band is computed. Each column of the band is stored as two bit vectors, the positive
    and negative vertical deltas, and updated in a few integer operations (Myers, 1999;
    Hyyrö, 2003).
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > max_distance:
        return None
    upper_width = (max_distance - distance) // 2
    lower_width = upper_width + distance
    last_row_bit = 1 << (upper_width + lower_width)
    final_diag_bit = 1 << lower_width
    band_mask = 2 * last_row_bit - 1
    vert_neg = (1 << upper_width) - 1
    vert_pos = band_mask ^ vert_neg

    # Maps each item of a to (start row, bitmask of its recent rows relative to that start).
    match_masks: dict[Hashable, tuple[int, int]] = {}
    for row in range(lower_width + len(b)):
        first_row = row - upper_width - lower_width
        if row < len(a):
            start, mask = match_masks.get(a[row], (row, 0))
            if start < first_row:
                mask >>= first_row - start
                start = first_row if mask else row
            match_masks[a[row]] = (start, mask | 1 << (row - start))
        if row < lower_width:
            continue
        start, mask = match_masks.get(b[row - lower_width], (row, 0))
        matches = (
            mask >> (first_row - start)
            if start < first_row
            else mask << (start - first_row)
        )
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > max_distance:
                return None
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (
            (horiz_neg | ~(diag_zero | horiz_pos)) & band_mask
        ) >> 1 | last_row_bit
        vert_neg = (diag_zero & horiz_pos & band_mask) >> 1
    return distance


def lcs_lower_bounds(a: bytes, candidates: Iterable[bytes]) -> Iterator[int]:
    """Yield a lower bound on the edit distance between ``a`` and each candidate.

    Every byte of the longer input that is not in the LCS requires an edit. The LCS length is
    computed with four integer operations per byte (Crochemore et al., 2001).
    """
    match_masks = [0] * 256
    full_mask = (1 << len(a)) - 1
    for position, byte in enumerate(a):
        match_masks[byte] |= 1 << position
    for b in candidates:
        unmatched = full_mask
        for byte in b:
            matched = unmatched & match_masks[byte]
            unmatched = (unmatched + matched) | (unmatched - matched)
        yield (unmatched & full_mask).bit_count() + max(len(b) - len(a), 0)
