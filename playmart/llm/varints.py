"""Varint encoding for lists of unsigned integers, using seven data bits per byte to store small values compactly."""

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        has_more = values >= _CONTINUATION_BIT
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    data[starts[1:] - 1] ^= _CONTINUATION_BIT
    return to_binary_array(data, starts[offsets])


def unpack(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(packed)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for bytes_read in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > bytes_read)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - bytes_read] ^ _CONTINUATION_BIT
        )
    return values, np.searchsorted(ends, offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode lists and pack them as varints. Each list must be sorted and non-empty."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(packed)
    prefix_sums = np.cumsum(deltas)
    starts = offsets[:-1]
    return (
        prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], np.diff(offsets)),
        offsets,
    )
