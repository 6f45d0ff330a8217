"""Bit-parallel edit distance (Myers, 1999) for one pattern of any length, or a batch of patterns of up to 64 symbols."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

WORD_BITS = 64

BitVector = int | np.ndarray


def iter_edit_distances(
    matches: Iterable[BitVector], length: BitVector, anywhere: bool
) -> Iterator[BitVector]:
    """Yield the edit distance between a non-empty pattern and the text prefix ending at each symbol.

    ``matches`` holds one bitmask per text symbol, marking its positions in the pattern. With ``anywhere``, the match may
    start at any text position at no cost. Values are Python integers, or ``uint64`` arrays with one lane per pattern.
    """
    top_bit = length - 1
    mask = (((1 << top_bit) - 1) << 1) | 1
    vert_pos = mask
    vert_neg = mask ^ mask
    distance = length
    for match in matches:
        diag_zero = (((match & vert_pos) + vert_pos) ^ vert_pos) | match | vert_neg
        horiz_pos = vert_neg | ((diag_zero | vert_pos) ^ mask)
        horiz_neg = diag_zero & vert_pos
        distance = (
            distance + ((horiz_pos >> top_bit) & 1) - ((horiz_neg >> top_bit) & 1)
        )
        horiz_pos = horiz_pos << 1 if anywhere else (horiz_pos << 1) | 1
        vert_pos = ((horiz_neg << 1) | ((diag_zero | horiz_pos) ^ mask)) & mask
        vert_neg = diag_zero & horiz_pos & mask
        yield distance


def build_pattern_bitmasks(pattern: str) -> dict[str, int]:
    """Map each character in the pattern to a bitmask of its positions."""
    bitmasks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        bitmasks[character] |= 1 << position
    return dict(bitmasks)


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text."""
    if pattern in text:
        return 0
    bitmasks = build_pattern_bitmasks(pattern)
    matches = (bitmasks.get(character, 0) for character in text)
    return min(
        iter_edit_distances(matches, len(pattern), anywhere=True), default=len(pattern)
    )
