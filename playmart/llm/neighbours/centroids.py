"""Posting list centroids and the proximity graph used to search them.

All vectors here have unit length, and distances are cosine distances (one minus cosine similarity).
"""

import numpy as np

from playmart.operators.clusters import balanced_centroids

__all__ = ["CentroidGraph", "balanced_centroids"]

_GRAPH_DEGREE = 20
_NUM_CANDIDATES = 64
# Prune a link if an already selected neighbour is closer to its target by this factor.
_PRUNING_ALPHA = 1.2
# Skip link offsets, in tree order, that make every centroid reachable from every other.
_SKIPS = (1, 8, 64, 512)
_NUM_ENTRY_POINTS = 16
_VALUES_PER_BATCH = 1 << 22
# Smaller distances are indistinguishable in single precision.
_MIN_DISTANCE = 1e-6


class CentroidGraph:
    """A proximity graph linking each centroid to diverse near neighbours and a few distant centroids."""

    def __init__(self, centroids: np.ndarray):
        count = len(centroids)
        self.centroids = centroids
        step = max(
            _VALUES_PER_BATCH // (count + 2 * _NUM_CANDIDATES * centroids.shape[1]), 1
        )
        neighbours = [
            _select_diverse_neighbours(centroids, ids)
            for ids in np.split(np.arange(count), range(step, count, step))
        ]
        self._links = np.hstack(
            [np.vstack(neighbours), (np.arange(count)[:, None] + _SKIPS) % count]
        )
        self._entry_points = np.arange(_NUM_ENTRY_POINTS) * count // _NUM_ENTRY_POINTS

    def __len__(self) -> int:
        return len(self.centroids)

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `width` nearest centroids found by beam search, closest first, and their distances."""
        width = min(width, len(self))
        n_expand = max(width // 8, 1)
        step = max(
            _VALUES_PER_BATCH
            // (
                min(n_expand * self._links.shape[1], len(self)) * vectors.shape[1]
                + len(self)
            ),
            1,
        )
        results = [
            self._search(vectors[start : start + step], width, n_expand)
            for start in range(0, len(vectors), step)
        ]
        return np.vstack([beam for beam, _ in results]), np.vstack(
            [distances for _, distances in results]
        )

    def closure(
        self, vectors: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroids and a mask of the posting lists it is assigned to.

        Every vector goes in its nearest list. Boundary vectors are replicated to lists within `ratio` times that
        distance, skipping any list that is closer to an already assigned one, since those are searched together.
        """
        list_ids, distances = self.nearest(vectors, max(4 * max_replicas, 16))
        assigned = distances <= ratio * distances[:, :1]
        for rank in range(list_ids.shape[1] - 1):
            rows = np.flatnonzero(
                assigned[:, rank] & (assigned[:, : rank + 1].sum(axis=1) < max_replicas)
            )
            for later_rank in range(rank + 1, list_ids.shape[1]):
                active = rows[assigned[rows, later_rank]]
                separation = _cosine_distances(
                    self.centroids[list_ids[active, rank]],
                    self.centroids[list_ids[active, later_rank]],
                )
                assigned[active, later_rank] = (
                    _PRUNING_ALPHA * separation >= distances[active, later_rank]
                )
        return list_ids, assigned & (assigned.cumsum(axis=1) <= max_replicas)

    def _search(
        self, vectors: np.ndarray, width: int, n_expand: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched beam search, expanding each vector's `n_expand` closest unexpanded centroids per iteration."""
        shape = len(vectors), width
        beam = np.zeros(shape, np.int64)
        distances = np.full(shape, np.inf, np.float32)
        is_open = np.zeros(shape, bool)
        visited = np.zeros((len(vectors), len(self)), bool)
        active = np.arange(len(vectors))
        candidates = np.tile(self._entry_points, (len(vectors), 1))
        while len(active):
            candidates.sort(axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            row = active[np.nonzero(is_new)[0]]
            centroid = candidates[is_new]
            visited[row, centroid] = True
            candidate_distances = np.full(candidates.shape, np.inf, np.float32)
            candidate_distances[is_new] = _cosine_distances(
                vectors[row], self.centroids[centroid]
            )

            order = np.argsort(
                np.hstack([distances[active], candidate_distances]), axis=1
            )[:, :width]
            for state, new_values in (
                (beam, candidates),
                (distances, candidate_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), order, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~is_open[active], axis=1, kind="stable")[:, :n_expand],
            )
            is_open[to_expand] = False
            candidates = self._links[beam[to_expand]].reshape(
                len(active), n_expand * self._links.shape[1]
            )
        return beam, distances


def _cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(1 - np.einsum("ij,ij->i", left, right), _MIN_DISTANCE)


def _select_diverse_neighbours(
    centroids: np.ndarray, source_ids: np.ndarray
) -> np.ndarray:
    """For each source centroid, repeatedly link its nearest candidate and prune those that the new link occludes.

    Candidates are its nearest centroids plus as many evenly spaced ones, so that links can leave a dense cluster.
    """
    count = len(centroids)
    distances = 1 - centroids[source_ids] @ centroids.T
    nearest = np.argpartition(distances, min(_NUM_CANDIDATES, count - 1), axis=1)[
        :, :_NUM_CANDIDATES
    ]
    candidates = np.hstack(
        [
            nearest,
            (
                source_ids[:, None]
                + np.arange(_NUM_CANDIDATES) * count // _NUM_CANDIDATES
            )
            % count,
        ]
    )
    source_distances = np.take_along_axis(distances, candidates, axis=1)
    vectors = centroids[candidates]
    remaining_distances = np.where(
        candidates == source_ids[:, None], np.inf, source_distances
    )
    links = []
    for _ in range(_GRAPH_DEGREE):
        links.append(
            np.take_along_axis(
                candidates, remaining_distances.argmin(axis=1, keepdims=True), axis=1
            )
        )
        link_distances = 1 - np.einsum(
            "ijk,ik->ij", vectors, centroids[links[-1][:, 0]]
        )
        remaining_distances[
            (_PRUNING_ALPHA * link_distances < source_distances)
            | (candidates == links[-1])
        ] = np.inf
    return np.hstack(links)
