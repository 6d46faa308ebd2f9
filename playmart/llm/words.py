"""Vectorized character mapping, word tokenization and hashing for batches of text."""

import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    splitmix64,
)

SPACE = ord(" ")
_HASH_BASE = 0xD1342543DE82EF95
_HASH_BATCH_SIZE = 1 << 18


class CharacterTable:
    """Lookup table that applies a per-character function to arrays of code points.

    The function must return a positive integer. Values are computed on first use and cached.
    """

    def __init__(self, function: Callable[[str], int], dtype: type):
        self._function = function
        self._values = np.zeros(sys.maxunicode + 1, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self._values[codes]
        if values.all():
            return values
        for code in np.unique(codes[values == 0]).tolist():
            self._values[code] = self._function(chr(code))
        return self._values[codes]


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and each text's offsets into it."""
    return text_to_codes(str(from_binary_array(texts)[0], "utf-8")), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def text_to_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def codes_to_text(codes: np.ndarray) -> str:
    return str(codes, "utf-32-le")


def _casefold_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return SPACE
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


# Case-folds letters, marks and digits, and maps all other characters to a space.
casefold_table = CharacterTable(_casefold_char, np.uint32)


class Words:
    """Spans of space-delimited words. Text `i` has the words from index `bounds[i]` up to `bounds[i + 1]`."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        is_word_char = codes != SPACE
        continues_word = np.zeros(len(codes) + 1, bool)
        continues_word[1:-1] = is_word_char[1:] & is_word_char[:-1]
        continues_word[offsets] = False
        self.codes = codes
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize texts into case-folded runs of letters, marks and digits."""
        codes, offsets = code_points(texts)
        return cls(casefold_table(codes), offsets)

    def joined(self) -> list[str]:
        """Join the words of each text with single spaces."""
        keep_mask = np.append(self.codes != SPACE, False)
        continues_text = np.ones(len(self.starts) + 1, bool)
        continues_text[self.bounds] = False
        keep_mask[self.ends[continues_text[1:]]] = True
        offsets = lengths_to_offsets(self.ends - self.starts + continues_text[1:])[
            self.bounds
        ].tolist()
        text = codes_to_text(self.codes[keep_mask[:-1]])
        return [text[start:end] for start, end in zip(offsets, offsets[1:])]

    def hashes(self) -> np.ndarray:
        return SpanHasher(self.codes)(self.starts, self.ends)


class SpanHasher:
    """64-bit polynomial rolling hash of arbitrary character spans, computed from prefix sums."""

    def __init__(self, codes: np.ndarray):
        self._powers = np.cumprod(np.full(len(codes) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[-1 - starts]
            * self._unshift
        )


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize with `Words.of` in batches, and return a flat array of word hashes and each text's offsets into it."""
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for batch_slice in batch_slices(
        pc.binary_length(texts).to_numpy(), _HASH_BATCH_SIZE
    ):
        words = Words.of(texts[batch_slice])
        hashes.append(words.hashes())
        lengths.append(np.diff(words.bounds))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-token indices and hashes of the n-grams within each text, for n from 1 to `max_n`."""
    positions = np.arange(len(tokens)) - bounds[parent_indices(bounds)]
    hashes = np.zeros_like(tokens)
    for context_length in range(max_n):
        hashes = splitmix64(np.roll(hashes, 1) + tokens)
        end_indices = np.flatnonzero(positions >= context_length)
        yield end_indices, hashes[end_indices]
