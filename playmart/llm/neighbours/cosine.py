"""Dense vector batches and exact k-nearest-neighbour search by cosine similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull

from playmart.llm.arrays import from_list_array, run_offsets

# Rounding error in a matrix product varies by position. Candidates within this tolerance of the top k are
# rescored with a fixed order of operations, so that identical vectors tie.
_ROUNDING_TOLERANCE = 1e-12
_CELLS_PER_BATCH = 1 << 20


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, nonzero vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows_with_id = df.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id")
    )
    return rows_with_id.where(is_finite & is_nonzero)


@dataclass(frozen=True)
class Vectors:
    """Float64 row vectors with their `ids` and `norms`, each scaled by a power of two so squaring cannot overflow."""

    ids: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimensions: int) -> "Vectors":
        """Build from Arrow data. Vectors of differing lengths are treated as zero-padded to the longest."""
        values, offsets = from_list_array(pa.table(table)["embedding"].combine_chunks())
        lengths = np.diff(offsets)
        rows = np.zeros((len(table), lengths.max(initial=dimensions)))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        return cls(
            table["vec_id"].to_numpy(),
            rows[:, :dimensions],
            np.sqrt((rows * rows).sum(axis=1)),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, index: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[index], self.rows[index], self.norms[index])

    def directions(self) -> np.ndarray:
        """Return unit vectors in single precision, which is sufficient for selecting posting lists."""
        return (self.rows / self.norms[:, None]).astype(np.float32)


def nearest(
    queries: Vectors, candidates: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, candidate indices, scores) for each query's top `k`, excluding its own id."""
    batch_size = max(_CELLS_PER_BATCH // len(candidates), 1)
    # Widen the shortlist, since each duplicate id can push another candidate down one rank.
    shortlist_size = min(
        k + len(candidates) - len(np.unique(candidates.ids)), len(candidates)
    )
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        approx_scores = (
            batch.rows @ candidates.rows.T / np.outer(batch.norms, candidates.norms)
        )
        is_self_match = batch.ids[:, None] == candidates.ids
        approx_scores[is_self_match] = -np.inf
        threshold = (
            np.partition(approx_scores, -shortlist_size, axis=1)[
                :, -shortlist_size, None
            ]
            - _ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= threshold) & ~is_self_match
        )
        scores = _cosine_similarities(batch, query_idx, candidates, candidate_idx)
        top_k = best(query_idx, candidates.ids[candidate_idx], scores, k)
        yield start + query_idx[top_k], candidate_idx[top_k], scores[top_k]


def best(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` highest-scoring distinct ids. Ties go to the smaller id."""
    order = np.lexsort((-scores, ids, query_idx))
    order = order[run_offsets(query_idx[order], ids[order])[:-1]]
    order = order[np.lexsort((-scores[order], query_idx[order]))]
    offsets = run_offsets(query_idx[order])
    return order[np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k]


def _cosine_similarities(
    left: Vectors, left_idx: np.ndarray, right: Vectors, right_idx: np.ndarray
) -> np.ndarray:
    dot_products = np.empty(len(left_idx))
    batch_size = max(_CELLS_PER_BATCH // left.rows.shape[1], 1)
    for start in range(0, len(dot_products), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            left.rows[left_idx[batch]] * right.rows[right_idx[batch]]
        ).sum(axis=1)
    return dot_products / (left.norms[left_idx] * right.norms[right_idx])
