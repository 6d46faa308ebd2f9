"""Bit-parallel minimum edit distance between a pattern and any substring of a text (Myers, JACM 1999).

Each column of the edit distance matrix is stored as two bit vectors, `vp` and `vn`, marking the rows with
positive and negative vertical deltas. `hp` and `hn` mark the horizontal deltas.
"""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np

from playmart.llm.words import text_to_codes

WORD_BITS = 64

# Characters are compared by code point modulo this size. Collisions can only underestimate a distance.
_ALPHABET = 128
Bits = TypeVar("Bits", int, np.ndarray)


def best_match(pattern: str, text: str) -> tuple[int, str]:
    """Return the minimum edit distance and its substring, breaking ties by earliest end, then shortest length."""
    if pattern in text:
        return 0, pattern
    distance, end = min(zip(_edit_distances(pattern, text), range(len(text) + 1)))
    reverse_distances = _edit_distances(pattern[::-1], text[:end][::-1])
    length = next(
        length
        for length, reverse_distance in enumerate(reverse_distances)
        if reverse_distance == distance
    )
    return distance, text[end - length : end]


class ShortPatterns:
    """Vectorized matcher for patterns of up to 64 characters, using one machine word per pattern."""

    def __init__(self, patterns: list[str]):
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._places = np.zeros((len(patterns), _ALPHABET), np.uint64)
        bits = np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)
        for char_masks, pattern in zip(self._places, patterns):
            np.bitwise_or.at(
                char_masks, text_to_codes(pattern) % _ALPHABET, bits[: len(pattern)]
            )

    def lower_bounds(
        self, pattern_ids: np.ndarray, codes: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a lower bound on each pattern's distance to any substring of the `width` characters at its start."""
        distance = self.lengths[pattern_ids].astype(np.uint64)
        min_distance = distance.copy()
        last_row = distance - 1
        vp = ~np.zeros_like(distance)
        vn = np.zeros_like(distance)
        for offset in range(width):
            match_mask = self._places[
                pattern_ids, codes.take(starts + offset, mode="clip") % _ALPHABET
            ]
            vp, vn, hp, hn = _next_column(match_mask, vp, vn)
            distance += (hp >> last_row & 1) - (hn >> last_row & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance.view(np.int64)


def _edit_distances(pattern: str, text: str) -> Iterator[int]:
    """Yield the minimum distance to a substring ending at offset 0, 1, 2, ... Supports patterns of any length."""
    char_masks: dict[str, int] = {}
    for row, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << row
    distance = len(pattern)
    last_row = len(pattern) - 1
    row_mask = (1 << len(pattern)) - 1
    vp, vn = row_mask, 0
    yield distance
    for character in text:
        vp, vn, hp, hn = _next_column(char_masks.get(character, 0), vp & row_mask, vn)
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        yield distance


def _next_column(match_mask: Bits, vp: Bits, vn: Bits) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance by one character, given the pattern rows it matches. Return the new `vp`, `vn`, `hp` and `hn`."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = hp << 1
    return hn << 1 | ~(diagonal_zero | hp_shifted), hp_shifted & diagonal_zero, hp, hn
