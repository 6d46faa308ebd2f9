"""Batch nearest-neighbour search over posting lists.

The lists are concatenated and split into equal-sized shards to avoid skew: even a list with a third of all
vectors is spread over many tasks. Each query is routed to every shard that overlaps a list it probes. A task
holds one shard in memory and streams the queries against it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from playmart.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from playmart.llm.neighbours.cosine import Vectors, best, nearest, filter_valid_vectors
from playmart.llm.neighbours.index import PostingIndex
from playmart.llm.neighbours.probing import ProbeConfig, tune_probing
from playmart.llm.tasks import MEGABYTE
from playmart.operators.ranking import top_per_group
from playmart.sources.workspace import get_shuffle_partitions

_SHARD_BYTES = 32 * MEGABYTE
# Each shard adds one query copy and `k` results per query. Below this size, that overhead dominates the search.
_MIN_SHARD_POSTINGS = 1024
_QUERIES_PER_BATCH = 256
_VALUES_PER_BATCH = 1 << 21
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    index: PostingIndex,
    queries: DataFrame,
    k: int = 5,
    probing: ProbeConfig | None = None,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), or all if there are fewer.

    Output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision cosine similarity
    of the original vectors. Ties go to the smaller id, and a query never matches its own id. Queries with invalid
    vectors produce no rows. Rows that share an id are deduplicated, keeping the highest score. If `probing` is
    omitted, `tune_probing` selects it from measured recall.
    """
    queries = filter_valid_vectors(queries)
    probing = probing or tune_probing(index, queries, k)
    n_postings = int(index.list_lengths.sum())
    dimensions = index.dimensions
    target_size = max(
        ceil(n_postings / get_shuffle_partitions(queries.sparkSession)),
        _MIN_SHARD_POSTINGS,
    )
    layout = _ShardLayout(
        lengths_to_offsets(index.list_lengths),
        max(min(target_size, _SHARD_BYTES // (8 * dimensions)), 1),
    )

    rows = _shard_postings(index, layout, k).unionByName(
        _shard_queries(index, queries, probing, layout, k)
    )
    partitioned = rows.repartition("shard").sortWithinPartitions("shard", "is_query")
    matches = partitioned.mapInArrow(
        lambda batches: _scan_shards(batches, dimensions, k), _RESULT_SCHEMA
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class _ShardLayout:
    """The offsets of the concatenated posting lists and the number of postings per shard."""

    offsets: np.ndarray
    size: int

    def of_postings(self, list_ids: np.ndarray, vec_ids: np.ndarray) -> np.ndarray:
        hashes = splitmix64(vec_ids.view(np.uint64)).view(np.int64)
        return (
            self.offsets[list_ids] + hashes % np.diff(self.offsets)[list_ids]
        ) // self.size

    def spanned_by(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first shard and shard count. The lists must be non-empty."""
        first_shard = self.offsets[list_ids] // self.size
        return (
            first_shard,
            (self.offsets[list_ids + 1] - 1) // self.size - first_shard + 1,
        )


def _shard_postings(index: PostingIndex, layout: _ShardLayout, k: int) -> DataFrame:
    """Assign each candidate vector in the index to the shards of its posting lists."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids, offsets = from_list_array(batch["lists"])
            rows = parent_indices(offsets)
            yield _replicate_to_shards(
                batch,
                rows,
                layout.of_postings(list_ids, batch["vec_id"].to_numpy()[rows]),
                list_ids,
            )

    candidates = index.contenders(k)
    return candidates.mapInArrow(assign_shards, _sharded_schema(candidates)).withColumn(
        "is_query", lit(False)
    )


def _shard_queries(
    index: PostingIndex,
    queries: DataFrame,
    probing: ProbeConfig,
    layout: _ShardLayout,
    k: int,
) -> DataFrame:
    """Route each query to the shards of the posting lists it probes."""
    graph = index.graph
    lengths = index.list_lengths
    dimensions = index.dimensions
    min_postings = index.postings_for(k + 1)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH)
        ):
            rows, list_ids = probing.lists(
                Vectors.of(batch, dimensions), graph.value, lengths, min_postings
            )
            first_shard, n_shards = layout.spanned_by(list_ids)
            for chunk in batch_slices(
                n_shards, max(_VALUES_PER_BATCH // dimensions, 1)
            ):
                shard_ids = concat_ranges(first_shard[chunk], n_shards[chunk])
                yield _replicate_to_shards(
                    batch,
                    rows[chunk].repeat(n_shards[chunk]),
                    shard_ids,
                    list_ids[chunk].repeat(n_shards[chunk]),
                )

    return queries.mapInArrow(route_queries, _sharded_schema(queries)).withColumn(
        "is_query", lit(True)
    )


def _sharded_schema(vectors: DataFrame) -> str:
    return f"{vectors.select('vec_id', 'embedding').schema.toDDL()}, shard long, lists array<int>"


def _replicate_to_shards(
    batch: pa.RecordBatch, rows: np.ndarray, shard_ids: np.ndarray, list_ids: np.ndarray
) -> pa.RecordBatch:
    """Replicate each row's vector once per assigned shard, along with its list ids in that shard."""
    order = np.lexsort((shard_ids, rows))
    runs = run_offsets(rows[order], shard_ids[order])
    replicas = batch.select(["vec_id", "embedding"]).take(rows[order[runs[:-1]]])
    sharded = replicas.append_column("shard", pa.array(shard_ids[order[runs[:-1]]]))
    return sharded.append_column(
        "lists", to_list_array(list_ids[order].astype(np.int32), runs)
    )


def _scan_shards(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _split_by_shard_and_kind(batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        posting_batches, shard = [], None
        for batch in shard_batches:
            if not batch["is_query"][0].as_py():
                posting_batches.append(batch)
            elif posting_batches:
                shard = shard or _InvertedLists(
                    pa.concat_batches(posting_batches), dimensions
                )
                yield from _search_shard(_InvertedLists(batch, dimensions), shard, k)


def _split_by_shard_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = run_offsets(
            batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
        )
        yield from (batch[start:end] for start, end in zip(runs, runs[1:]))


class _InvertedLists:
    """A batch of vectors with an inverted index from list id to row indices."""

    def __init__(self, batch: pa.RecordBatch, dimensions: int):
        list_ids, offsets = from_list_array(batch["lists"])
        order = np.argsort(list_ids, kind="stable")
        runs = run_offsets(list_ids[order])
        self.vectors = Vectors.of(batch, dimensions)
        self.by_list = dict(
            zip(
                list_ids[order[runs[:-1]]].tolist(),
                np.split(parent_indices(offsets)[order], runs[1:-1]),
            )
        )


def _search_shard(
    queries: _InvertedLists, shard: _InvertedLists, k: int
) -> Iterator[pa.RecordBatch]:
    matches = []
    for list_id in queries.by_list.keys() & shard.by_list.keys():
        query_rows = queries.by_list[list_id]
        candidates = shard.vectors[shard.by_list[list_id]]
        for query_idx, match_idx, scores in nearest(
            queries.vectors[query_rows], candidates, k
        ):
            matches.append(
                (
                    queries.vectors.ids[query_rows[query_idx]],
                    candidates.ids[match_idx],
                    scores,
                )
            )
    if matches:
        columns = [np.concatenate(column) for column in zip(*matches)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"]).take(
            best(*columns, k)
        )
