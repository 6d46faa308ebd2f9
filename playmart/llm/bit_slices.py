"""Bit-sliced Hamming distance search over 64-bit values, with 64 comparisons per machine word.

Values are transposed into bit planes: plane `b` of a block holds bit `b` of 64 values, one per lane.
Distances from a value to a whole block use the same layout, with one word per counter bit, and a
carry-save adder adds two planes at a time. The counters are initialized to overflow as soon as the
distance exceeds the radius, and a block's comparison stops early once all its lanes have overflowed.
"""

from collections.abc import Iterator

import numpy as np

from playmart.llm.arrays import batch_slices, concat_ranges

_LANES = 64
_ALL_LANES = np.uint64((1 << _LANES) - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 15


def find_close_pairs(
    values: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs with `i < j < ends[i]` whose values differ in at most `radius` bits."""
    planes = _bit_planes(values)
    rows = np.flatnonzero(ends > np.arange(len(values)) + 1)
    first_block = (rows + 1) // _LANES
    n_blocks = (ends[rows] - 1) // _LANES - first_block + 1
    for batch in batch_slices(n_blocks, _COMPARISON_BATCH_SIZE):
        row_idx = np.repeat(rows[batch], n_blocks[batch])
        block_idx = concat_ranges(first_block[batch], n_blocks[batch])
        lane_masks = _low_lanes_mask(
            ends[row_idx] - block_idx * _LANES
        ) & ~_low_lanes_mask(row_idx + 1 - block_idx * _LANES)
        matches, match_masks = _within_radius(
            values[row_idx], block_idx, lane_masks, planes, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(match_masks))
        yield row_idx[matches[match_idx]], block_idx[
            matches[match_idx]
        ] * _LANES + lane_idx


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, _LANES)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into uint64 values. Inverse of `unpack_bits`."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def _bit_planes(values: np.ndarray) -> np.ndarray:
    return pack_bits(unpack_bits(np.pad(values, (0, -len(values) % _LANES))).T).reshape(
        _LANES, -1
    )


def _low_lanes_mask(n_lanes: np.ndarray) -> np.ndarray:
    return ~(_ALL_LANES << n_lanes.clip(0, _LANES).astype(np.uint64))


def _within_radius(
    values: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    planes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each value with the selected lanes of its block. Return the indices and lane masks of the matches."""
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(values), _ALL_LANES if initial_count >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    active_idx = np.arange(len(values))
    for bit in range(0, _LANES, 2):
        first_diff, second_diff = (
            planes[plane][block_idx] ^ -(values >> plane & 1)
            for plane in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        counters[0], carry = counters[0] ^ partial_sum, (first_diff & second_diff) | (
            counters[0] & partial_sum
        )
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lane_masks)
            active_idx, values, block_idx, lane_masks, *counters = (
                state[remaining]
                for state in (active_idx, values, block_idx, lane_masks, *counters)
            )
            if not len(active_idx):
                break
    return active_idx, lane_masks
