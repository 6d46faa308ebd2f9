"""Vectorized BPE merging of many pre-tokens using a pair occurrence index.

The pre-tokens are concatenated into one linked list. Each merge rank that occurs is applied once, at all
of its positions, and only the adjacent pairs are looked up again. The cost is therefore roughly linear
in the number of bytes, regardless of the length of any single pre-token.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
)
from playmart.llm.bpe.vocabulary import NO_RANK, Vocabulary

# Sentinel that separates pre-tokens and replaces symbols merged into their left neighbour.
_GAP = -1


class _PairIndex:
    """Maps each merge rank to the positions of its pair. Later merges may leave some entries stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = ((ranks.astype(np.int64) << 32) | positions)[ranks != NO_RANK]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        runs = run_offsets(ranks)
        for rank, start, end in zip(
            ranks[runs[:-1]].tolist(), runs.tolist(), runs[1:].tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield each active rank with its positions, lowest first, including ranks added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


def merge(pre_tokens: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each pre-token."""
    data, offsets = from_binary_array(pre_tokens)
    symbols = np.insert(vocabulary.byte_ids[data], offsets, _GAP)
    nodes = np.arange(len(symbols), dtype=np.int32)
    next_pos, prev_pos = nodes + 1, nodes - 1
    index = _PairIndex()
    index.add(nodes[:-1], vocabulary.ranks(symbols[:-1], symbols[1:]))

    for rank, positions in index.drain():
        left_id, right_id, merged_id = vocabulary.merges[rank].tolist()
        positions = positions[
            (symbols[positions] == left_id) & (symbols[next_pos[positions]] == right_id)
        ]
        if not len(positions):
            continue
        if left_id == right_id:
            positions = _drop_overlaps(np.unique(positions), next_pos)
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        symbols[positions], symbols[right_positions] = merged_id, _GAP
        next_pos[positions], prev_pos[successors] = successors, positions
        affected = np.concatenate([prev_pos[positions], positions])
        index.add(
            affected, vocabulary.ranks(symbols[affected], symbols[next_pos[affected]])
        )

    is_token = symbols != _GAP
    return to_list_array(
        symbols[is_token],
        lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
    )


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting with the first, so merges do not overlap."""
    indices = np.arange(len(positions))
    overlaps_previous = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
