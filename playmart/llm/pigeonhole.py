"""Multi-pattern approximate string matching with a pigeonhole filter.

An item that allows `k` edits is split into `k + 1` pieces, so every match contains at least one piece exactly.
A single Aho-Corasick pass finds all pieces. Short pieces produce false positives, so the pigeonhole principle
is applied again (Navarro and Baeza-Yates, 1999): pieces are grouped into small sections, one of which must have
fewer edits than pieces. The full item is verified only where the section around a hit passes this filter.
"""

from collections.abc import Iterator
from itertools import chain
from math import ceil

import ahocorasick
import numpy as np

from playmart.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges
from playmart.llm.myers import WORD_BITS, ShortPatterns, best_match
from playmart.llm.words import text_to_codes

_PIECES_PER_SECTION = 4
_CANDIDATES_PER_BATCH = 1 << 15


class PieceIndex:
    """An index of item pieces that allows `error_rate` edits per character. Items must be non-empty."""

    def __init__(self, items: list[str], error_rate: float):
        self._items = items
        self._budgets = [int(len(item) * error_rate) for item in items]
        sections, patterns, postings = [], [], {}
        for item_idx, (item, max_edits) in enumerate(zip(items, self._budgets)):
            for offsets in _section_piece_offsets(len(item), max_edits + 1):
                for start, end in zip(offsets, offsets[1:]):
                    postings.setdefault(item[start:end], []).append(
                        (len(sections), end - 1 - offsets[0])
                    )
                sections.append((item_idx, offsets[0], len(offsets) - 2))
                patterns.append(item[offsets[0] : offsets[-1]][:WORD_BITS])

        self._sections = ShortPatterns(patterns)
        self._item_of, self._start_in_item, self._allowed = np.array(
            sections, np.int64
        ).T
        # Postings for each distinct piece: the section it occurs in and its end offset within that section.
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._section_of, self._lead = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).T
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, texts: list[str]) -> list[dict[int, tuple[int, str]]]:
        """For each text, map the index of every matched item to its best match's edit distance and passage."""
        joined = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        alignments: dict[tuple[int, int], set[int]] = {}
        for hits, item, item_starts in self._candidates(joined):
            row = np.searchsorted(offsets, hits, "right") - 1
            for *key, start in zip(
                row.tolist(), item.tolist(), (item_starts - offsets[row]).tolist()
            ):
                alignments.setdefault(tuple(key), set()).add(start)

        matches: list[dict[int, tuple[int, str]]] = [{} for _ in texts]
        for (row, item_idx), starts in alignments.items():
            item, max_edits = self._items[item_idx], self._budgets[item_idx]
            best = min(
                best_match(item, texts[row][low:high])
                for low, high in _candidate_windows(starts, len(item), max_edits)
            )
            if best[0] <= max_edits:
                matches[row][item_idx] = best
        return matches

    def _candidates(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (hit position, item index, implied item start) for hits that pass the section filter."""
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        first_posting = self._use_offsets[piece_ids]
        n_postings = self._use_offsets[piece_ids + 1] - first_posting
        codes = text_to_codes(text)
        for chunk in batch_slices(n_postings, _CANDIDATES_PER_BATCH):
            hits = np.repeat(ends[chunk], n_postings[chunk])
            postings = concat_ranges(first_posting[chunk], n_postings[chunk])
            sections = self._section_of[postings]
            starts = hits - self._lead[postings]
            max_edits = self._allowed[sections]
            width = (self._sections.lengths[sections] + 2 * max_edits).max()
            is_candidate = (
                self._sections.lower_bounds(sections, codes, starts - max_edits, width)
                <= max_edits
            )
            sections = sections[is_candidate]
            yield hits[is_candidate], self._item_of[sections], starts[
                is_candidate
            ] - self._start_in_item[sections]


def _section_piece_offsets(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield the piece offsets for each section of an item, sizing pieces and sections as evenly as possible."""
    offsets = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    n_sections = ceil(n_pieces / _PIECES_PER_SECTION)
    for section in range(n_sections):
        yield offsets[
            n_pieces * section // n_sections : n_pieces * (section + 1) // n_sections
            + 1
        ]


def _candidate_windows(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the windows that must contain any match starting near one of `starts`, merging overlaps."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([max(start - max_edits, 0), 0])
        windows[-1][1] = start + length + max_edits
    return windows
