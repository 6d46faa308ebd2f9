"""Perplexity scoring using an n-gram language model with stupid backoff (Brants et al., EMNLP 2007).

The model is as large as the corpus, so it is never collected. Scoring runs as a distributed join:

1. Documents are hashed into blocks, and each block is exploded into its distinct n-grams and their counts.
2. The n-grams are hash-partitioned. Each partition aggregates them into its shard of the count table
   and joins the totals to the n-grams it received.
3. The totals are shuffled back to their source blocks, where log scores are summed per document.

Shuffling one row per n-gram would take about 20 times the size of the text, so everything a block sends to
one partition is packed into a single row. Even a frequent n-gram appears once per block, which avoids hot keys.

Above roughly 400 GB, there are so many partitions that each packed row would hold only a few n-grams, so the
shuffle runs in two stages. A block sends one row to each region (a range of adjacent partitions), where a relay
aggregates rows from many blocks and forwards them as a single block. The fan-out of each stage is the square
root of the partition count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from playmart.llm import varints
from playmart.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from playmart.llm.tasks import MEGABYTE, iter_text_blocks, text_or_empty
from playmart.llm.words import Words, ngram_hashes, word_hashes
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import get_shuffle_partitions

# Number of hash bits that identify an n-gram within a partition. At about a million n-grams per partition,
# roughly one n-gram in a few hundred million collides with another.
_KEY_BITS = 48
_EXPLODED_SCHEMA = "partition int, block int, ngrams binary, counts binary"
_JOINED_SCHEMA = "block int, partition int, totals binary"
_SCORES_SCHEMA = "n_words long, n_backoffs long, log10_score double"


def backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = 6 * MEGABYTE,
    max_fan_out: int = 100_000,
) -> DataFrame:
    """Score each document, returning `doc_id`, `n_words`, `n_backoffs`, the total `log10_score` and `perplexity`.

    Words are lowercased runs of letters and digits. A word's score is the count of the n-gram ending at that
    word divided by the count of its context. N-grams have `order` words, or fewer at the start of a text.
    For an unseen n-gram, the model backs off to the next lower order and multiplies the score by `discount`.
    Unigrams score (word count + 1) / (total words + 1).

    Counts come from all of `corpus`. If it is omitted, leave-one-out counts from `documents` are used, since
    a document would otherwise always match its own n-grams.

    Null text or text with no words gets a score of 0 and a null perplexity. Rows are deduplicated on id
    and words; a null id is treated like any other id.

    Above `max_fan_out` partitions, n-grams are shuffled in two stages via relays. Scores are unaffected.
    """
    if order < 1 or discount <= 0:
        raise ValueError("The order and the discount must be positive")
    ship_package(documents.sparkSession)
    blocks, n_blocks = _assign_blocks(documents, block_bytes)
    corpus_blocks, n_corpus_blocks = (
        (None, 0) if corpus is None else _assign_blocks(corpus, block_bytes)
    )
    model = _Model(
        order,
        discount,
        ceil((n_blocks + n_corpus_blocks) * order / 2),
        counts_itself=corpus is None,
    )
    partitions_per_region = (
        1 if model.partitions <= max_fan_out else ceil(sqrt(model.partitions))
    )

    route = _ShuffleRoute(blocks, model, partitions_per_region)
    ngrams = route.to_partitions(counted=model.counts_itself, scored=True)
    if corpus is not None:
        ngrams = ngrams.union(
            _ShuffleRoute(corpus_blocks, model, partitions_per_region).to_partitions(
                counted=True, scored=False
            )
        )
    joined = ngrams.groupBy("partition").applyInArrow(_join_count_table, _JOINED_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(
        route.to_blocks(joined).groupBy("block")
    )
    output_schema = (
        f"doc_id {blocks.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    scores = cogrouped.applyInArrow(
        lambda block, counts: model.sum_per_document(block, counts), output_schema
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    )


def _assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with compressed `words` and a `block` id, along with the number of blocks.

    The block id depends only on the row's contents, so assignment is deterministic across task retries.
    """
    total_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0]
        or 0
    )
    n_blocks = max(
        ceil(total_bytes / block_bytes), get_shuffle_partitions(documents.sparkSession)
    )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    compressed = texts.mapInArrow(
        _compress,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, words binary",
    )
    block_id = pmod(xxhash64("doc_id", "words"), lit(n_blocks)).cast("int")
    return compressed.withColumn("block", block_id).repartition("block"), n_blocks


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each document's words and deduplicate each batch, since duplicates would all shuffle to one block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = (
            text
            for block in iter_text_blocks(batch["text"])
            for text in Words.of(block).joined()
        )
        words = pa.array([compress(text.encode()) for text in texts], pa.binary())
        yield from _deduplicate(
            pa.table({"doc_id": batch["doc_id"], "words": words})
        ).to_batches()


def _deduplicate(table: pa.Table) -> pa.Table:
    return table.group_by(["doc_id", "words"], use_threads=False).aggregate([])


def _join_count_table(partition: pa.Table) -> pa.Table:
    """Sum a partition's counts by n-gram and join the totals to the n-grams being scored."""
    ngrams, offsets = varints.unpack_ascending(partition["ngrams"].combine_chunks())
    counts, _ = varints.unpack(partition["counts"].combine_chunks())
    counts[np.repeat(~partition["counted"].to_numpy(), np.diff(offsets))] = 0
    _, inverse = np.unique(ngrams, return_inverse=True)
    count_table = np.bincount(inverse, counts)
    joined = partition.select(["block", "partition"]).append_column(
        "totals", varints.pack(count_table[inverse], offsets)
    )
    return joined.filter(partition["scored"])


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, keys_per_row: int, block_id: pa.Scalar
) -> pa.Table:
    """Pack sorted keys and their counts into one row per non-empty key range."""
    partition_ids, local_keys = np.divmod(keys, np.uint64(keys_per_row))
    offsets = run_offsets(partition_ids)
    return pa.table(
        {
            "partition": partition_ids[offsets[:-1]].astype(np.int32),
            "block": pa.repeat(block_id, len(offsets) - 1),
            "ngrams": varints.pack_ascending(local_keys, offsets),
            "counts": varints.pack(counts, offsets),
        }
    )


class _ShuffleRoute:
    """Shuffles n-grams from blocks to partitions and back. Relays are skipped if each region has one partition."""

    def __init__(self, blocks: DataFrame, model: "_Model", partitions_per_region: int):
        self._is_direct = partitions_per_region == 1
        self._keys_per_partition = model.keys_per_partition
        self._keys_per_region = keys_per_region = (
            partitions_per_region * model.keys_per_partition
        )
        self._sent = blocks.groupBy("block").applyInArrow(
            lambda block: model.explode(block, keys_per_region), _EXPLODED_SCHEMA
        )
        if not self._is_direct:
            # Each relay handles as many blocks as there are regions, so it receives about one block's worth of n-grams.
            first_block = col("block") - col("block") % ceil(
                model.partitions / partitions_per_region
            )
            self._sent = self._sent.withColumn(
                "relay", first_block + col("partition")
            ).repartition("relay")

    def to_partitions(self, counted: bool, scored: bool) -> DataFrame:
        keys_per_region = self._keys_per_region
        keys_per_partition = self._keys_per_partition

        def aggregate_relay_counts(relay_rows: pa.Table) -> pa.Table:
            local_keys, inverse = np.unique(
                varints.unpack_ascending(relay_rows["ngrams"].combine_chunks())[0],
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, varints.unpack(relay_rows["counts"].combine_chunks())[0]
            )
            keys = local_keys + np.uint64(
                relay_rows["partition"][0].as_py() * keys_per_region
            )
            return _pack_counts(
                keys, counts, keys_per_partition, relay_rows["relay"][0]
            )

        ngrams = (
            self._sent
            if self._is_direct
            else self._sent.groupBy("relay").applyInArrow(
                aggregate_relay_counts, _EXPLODED_SCHEMA
            )
        )
        return ngrams.withColumns({"counted": lit(counted), "scored": lit(scored)})

    def to_blocks(self, joined: DataFrame) -> DataFrame:
        def join_relay_totals(relay_rows: pa.Table, relay_totals: pa.Table) -> pa.Table:
            ngrams, offsets = varints.unpack_ascending(
                relay_rows["ngrams"].combine_chunks()
            )
            totals, _ = varints.unpack(
                relay_totals.sort_by("partition")["totals"].combine_chunks()
            )
            _, inverse = np.unique(ngrams, return_inverse=True)
            return relay_rows.select(["block", "partition"]).append_column(
                "totals", varints.pack(totals[inverse], offsets)
            )

        if self._is_direct:
            return joined
        return (
            self._sent.groupBy("relay")
            .cogroup(joined.groupBy("block"))
            .applyInArrow(join_relay_totals, _JOINED_SCHEMA)
        )


@dataclass(frozen=True)
class _Model:
    """N-gram counting and scoring for a block of documents."""

    order: int
    discount: float
    partitions: int
    counts_itself: bool

    @property
    def keys_per_partition(self) -> int:
        return min(1 << _KEY_BITS, ((1 << 64) - 1) // self.partitions)

    def explode(self, block: pa.Table, keys_per_row: int) -> pa.Table:
        """Return a block's distinct n-grams and their counts, packed into one row per partition or region."""
        return _pack_counts(
            *self._counted(*_block_word_hashes(_deduplicate(block))),
            keys_per_row,
            block["block"][0],
        )

    def sum_per_document(self, block: pa.Table, joined: pa.Table) -> pa.Table:
        """Score each document in a block. Relies on the totals following the key order produced by `explode`."""
        block = _deduplicate(block)
        words, doc_offsets = _block_word_hashes(block)
        doc_indices = parent_indices(doc_offsets)
        totals, _ = varints.unpack(
            joined.sort_by("partition")["totals"].combine_chunks()
        )
        count_table = self._counted(words, doc_offsets)[0], totals.view(np.int64)

        ngrams = self._ngrams(words, doc_offsets)
        lower_order_counts = self._look_up(next(ngrams)[1], doc_indices, *count_table)
        total_words = (
            int(totals[0]) - self.counts_itself * np.diff(doc_offsets)[doc_indices]
        )
        scores = (lower_order_counts + 1) / (total_words + 1)
        backoffs = np.zeros(len(words), np.int32)
        for positions, keys in ngrams:
            counts = np.zeros_like(lower_order_counts)
            counts[positions] = self._look_up(
                keys, doc_indices[positions], *count_table
            )
            seen = np.flatnonzero(counts)
            backoffs[positions] += 1
            scores[seen], backoffs[seen] = (
                counts[seen] / np.maximum(lower_order_counts[seen - 1], counts[seen]),
                0,
            )
            lower_order_counts = counts

        log_scores = np.log10(scores) + backoffs * np.log10(self.discount)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(doc_offsets),
                "n_backoffs": np.diff(lengths_to_offsets(backoffs)[doc_offsets]),
                "log10_score": np.bincount(doc_indices, log_scores, len(block)).astype(
                    float
                ),
            }
        )

    def _ngrams(
        self, words: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and keys of the n-grams of each order. Key 0 is reserved."""
        for positions, hashes in ngram_hashes(words, doc_offsets, self.order):
            yield positions, hashes % np.uint64(
                self.partitions * self.keys_per_partition - 1
            ) + 1

    def _counted(
        self, words: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their counts. Key 0, the empty n-gram, holds the total word count."""
        keys = np.concatenate(
            [
                np.zeros(1, np.uint64),
                *(keys for _, keys in self._ngrams(words, doc_offsets)),
            ]
        )
        keys.sort()
        runs = run_offsets(keys)
        return keys[runs[:-1]], np.append(len(words), np.diff(runs[1:]))

    def _look_up(
        self,
        keys: np.ndarray,
        doc_indices: np.ndarray,
        table_keys: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's total, subtracting occurrences in its own document if those were counted."""
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        runs = run_offsets(keys, doc_indices[sort_indices])
        in_doc_counts = np.diff(runs)
        counts = np.empty(len(keys), np.int64)
        counts[sort_indices] = np.repeat(
            totals[table_keys.searchsorted(keys[runs[:-1]])]
            - self.counts_itself * in_doc_counts,
            in_doc_counts,
        )
        return counts


def _block_word_hashes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return word_hashes(
        pa.array(
            [decompress(words) for words in block["words"].to_pylist()], pa.string()
        )
    )
