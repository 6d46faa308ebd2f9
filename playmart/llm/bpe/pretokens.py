r"""Vectorized pre-tokenization: split texts into pre-tokens, which BPE merges never cross.

The boundaries match those of the byte-level regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends on only a few neighbouring characters, so array comparisons find them all at once.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.arrays import to_binary_array, from_binary_array
from playmart.llm.words import SPACE, CharacterTable, code_points

# Contraction suffixes that form one pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _SYMBOL, _WHITE = range(1, 5)


def _classify_char(character: str) -> int:
    """Classify a character with the tokenizer's own regex engine, since engines differ in Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


_char_classes = CharacterTable(_classify_char, np.uint8)


def pre_tokenize(
    texts: pa.StringArray, special_tokens: Collection[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as dictionary-encoded bytes, and each text's offsets into them.

    A special token is a single pre-token, and the text on each side of it is split independently.
    """
    codes, offsets = code_points(texts)
    special_spans = _find_special_token_spans(texts, offsets, special_tokens)
    hard_boundaries = np.zeros(len(codes) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True
    boundaries = _pre_token_boundaries(codes, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False

    data, byte_offsets = from_binary_array(texts)
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_token_start = np.zeros_like(is_char_start)
    is_token_start[is_char_start] = boundaries
    token_offsets = np.flatnonzero(is_token_start)
    return to_binary_array(data, token_offsets).dictionary_encode(), np.searchsorted(
        token_offsets, byte_offsets
    )


def _find_special_token_spans(
    texts: pa.StringArray, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    joined = str(from_binary_array(texts)[0], "utf-8")
    spans = []
    if present := sorted(
        (token for token in special_tokens if token in joined), key=len, reverse=True
    ):
        pattern = re.compile("|".join(map(re.escape, present)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(joined, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _pre_token_boundaries(codes: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a pre-token. Matching never looks across `hard_boundaries`."""
    classes = _char_classes(codes)
    is_whitespace = classes == _WHITE
    boundaries = hard_boundaries.copy()
    # A change of character class starts a pre-token, unless a preceding space already started it.
    boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (codes[:-1] != SPACE)
    # Split off the last character of a whitespace run if more text follows.
    boundaries[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]

    apostrophes = np.flatnonzero((codes == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[codes[starts + offset] == ord(letter)]
        boundaries[starts + 1] = False
        boundaries[starts + 1 + len(suffix)] = True
    return boundaries
