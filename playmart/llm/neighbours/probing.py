"""Select the posting lists to probe for each query, and tune the selection against brute-force search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playmart.llm.arrays import from_list_array, parent_indices
from playmart.llm.neighbours.centroids import CentroidGraph
from playmart.llm.neighbours.cosine import Vectors, nearest, filter_valid_vectors
from playmart.llm.neighbours.index import PostingIndex, sample_vectors
from playmart.operators.ranking import top_per_group

_INITIAL_WIDTH = 32
# The ratio is derived from one neighbour's distance; pad it so rounding error cannot exclude that neighbour.
_MARGIN = 1.001


@dataclass(frozen=True)
class ProbeConfig:
    """Probe settings: of the `width` nearest centroids, keep those within `ratio` times the smallest distance.

    A query near a cluster's centre therefore probes few lists, while one near a cluster boundary probes many.
    """

    width: int
    ratio: float

    def lists(
        self,
        queries: Vectors,
        graph: CentroidGraph,
        list_lengths: np.ndarray,
        min_postings: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, list id) pairs to probe, covering at least `min_postings` per query if available."""
        min_width = np.searchsorted(np.cumsum(np.sort(list_lengths)), min_postings) + 1
        centroid_ids, distances = graph.nearest(
            queries.directions(), max(self.width, min_width)
        )
        sizes = list_lengths[centroid_ids]
        is_required = sizes.cumsum(axis=1) - sizes < min_postings
        is_probed = ((distances <= self.ratio * distances[:, :1]) | is_required) & (
            sizes > 0
        )
        return np.nonzero(is_probed)[0], centroid_ids[is_probed]


def tune_probing(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_size: int = 256,
) -> ProbeConfig:
    """Return a probe config that reaches the target `recall` at `k` on a sample of at most `sample_size` queries.

    Ground truth comes from comparing the sample with every indexed vector. The beam width is doubled until it
    covers the lists of nearly all true neighbours, then the smallest ratio that meets the target is chosen.
    """
    queries = filter_valid_vectors(queries)
    sample = Vectors.of(
        sample_vectors(queries, queries.count(), sample_size), index.dimensions
    )
    ground_truth = _exact_neighbours(index, sample, k)
    graph = index.graph.value
    width = _INITIAL_WIDTH
    if not len(ground_truth):
        return ProbeConfig(width, 1.0)
    list_ids, offsets = from_list_array(ground_truth["lists"].combine_chunks())
    query_idx = ground_truth["query"].to_numpy()[parent_indices(offsets)]
    while True:
        centroid_ids, distances = graph.nearest(sample.directions(), width)
        ratios = np.full((len(sample), len(graph)), np.inf)
        np.put_along_axis(ratios, centroid_ids, distances / distances[:, :1], axis=1)
        min_ratios = np.minimum.reduceat(ratios[query_idx, list_ids], offsets[:-1])
        if np.isfinite(min_ratios).mean() >= (1 + recall) / 2 or width >= len(graph):
            return ProbeConfig(
                width,
                _MARGIN * float(np.quantile(min_ratios, recall, method="inverted_cdf")),
            )
        width *= 2


def _exact_neighbours(index: PostingIndex, sample: Vectors, k: int) -> pa.Table:
    """Return the exact top-`k` neighbours and their `lists` for each `query` (an index into the sample)."""
    dimensions = index.dimensions

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_idx, match_idx, scores in nearest(
                sample, Vectors.of(batch, dimensions), k
            ):
                columns = [
                    query_idx,
                    scores,
                    batch["vec_id"].take(match_idx),
                    batch["lists"].take(match_idx),
                ]
                yield pa.record_batch(columns, ["query", "score", "vec_id", "lists"])

    scored = index.vectors.mapInArrow(
        score_batches, "query long, score double, vec_id long, lists array<int>"
    )
    return top_per_group(scored, ["query"], [desc("score"), "vec_id"], k).toArrow()
