"""A pair of Bloom filters for detecting potentially duplicate hashes.

Inserting a hash sets a few bits of one 64-bit word in the `once` filter; any that were already set are
also set in the `twice` filter. A duplicate hash therefore always has all its bits in `twice`. A unique
hash matches only if other hashes set the same bits, a false positive rate of about 1 in 200. Filter pairs
merge word by word, so each task builds its own sparse pair and no machine needs a full filter to merge them.
"""

from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from playmart.llm.arrays import run_offsets, splitmix64
from playmart.operators.joins import skew_join
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import materialize, get_shuffle_partitions

_HASHES_PER_WORD = 4
_BITS_PER_HASH = 6
_WORDS_PER_SHARD = 1 << 17
_FILTER_SCHEMA = "word long, once long, twice long"


class DuplicateBloomFilter:
    """Merged Bloom filters over the `hash` column of `rows`, sized for its `n_rows` rows."""

    def __init__(self, rows: DataFrame, n_rows: int):
        ship_package(rows.sparkSession)
        self._length = length = n_rows // _HASHES_PER_WORD + 1
        self.size_in_bytes = 8 * length

        def build_partial_filters(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_idx, masks = _places(batch["hash"].to_numpy(), length)
                yield from _merged(word_idx, masks, np.zeros_like(masks)).to_batches()

        def merge_shard(shard: pa.Table) -> pa.Table:
            return _merged(
                *(shard[name].to_numpy() for name in ("word", "once", "twice"))
            )

        n_shards = max(
            length // _WORDS_PER_SHARD, get_shuffle_partitions(rows.sparkSession)
        )
        partial_filters = (
            rows.select("hash")
            .mapInArrow(build_partial_filters, _FILTER_SCHEMA)
            .withColumn("shard", col("word") % n_shards)
        )
        self._merged = partial_filters.groupBy("shard").applyInArrow(
            merge_shard, _FILTER_SCHEMA
        )

    def broadcast(
        self, filter_name: Literal["once", "twice"] = "twice"
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast one filter and return a membership test for use in tasks.

        Check `size_in_bytes` first, since every executor gets a copy.
        """
        length = self._length
        words = self._words(filter_name).toArrow()
        dense_filter = np.zeros(length, np.int64)
        dense_filter[words["word"].to_numpy()] = words[filter_name].to_numpy()
        broadcast_filter = self._merged.sparkSession.sparkContext.broadcast(
            dense_filter
        )

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            word_idx, masks = _places(hashes, length)
            return broadcast_filter.value[word_idx] & masks == masks

        return might_contain

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return rows whose `hash` may be a duplicate. Uses a join, so it works for filters of any size."""
        with_positions = rows.withColumn("place", self._place("hash")).select(
            *rows.columns, "place.*"
        )
        joined = skew_join(with_positions, materialize(self._words("twice")), ["word"])
        return joined.where(col("twice").bitwiseAND(col("bits")) == col("bits")).select(
            *rows.columns
        )

    def _words(self, filter_name: str) -> DataFrame:
        return self._merged.where(col(filter_name) != 0).select("word", filter_name)

    def _place(self, col_name: str) -> Column:
        length = self._length

        @arrow_udf("word long, bits long")
        def compute_bit_positions(hashes: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _places(hashes.to_numpy(), length), ["word", "bits"]
            )

        return compute_bit_positions(col_name)


def _places(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bitmask in a filter of `length` words."""
    mixed_hashes = splitmix64(hashes.view(np.uint64))
    masks = np.zeros_like(mixed_hashes)
    for i in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << (mixed_hashes >> 6 * i & 63)
    return hashes % length, masks.view(np.int64)


def _merged(word: np.ndarray, once: np.ndarray, twice: np.ndarray) -> pa.Table:
    """Merge to one row per word index using a pairwise reduction that halves each word's rows on every pass."""
    sort_indices = np.argsort(word)
    word = word[sort_indices]
    once = once[sort_indices]
    twice = twice[sort_indices]
    runs = run_offsets(word)
    row_idx = np.arange(len(word))
    run_ends = np.repeat(runs[1:], np.diff(runs))
    stride = 1
    idx_in_run = row_idx - np.repeat(runs[:-1], np.diff(runs))
    while len(
        left := np.flatnonzero(
            (idx_in_run % (2 * stride) == 0) & (row_idx + stride < run_ends)
        )
    ):
        right = left + stride
        twice[left] |= twice[right] | (once[left] & once[right])
        once[left] |= once[right]
        stride *= 2
    return pa.table({"word": word, "once": once, "twice": twice}).take(runs[:-1])
