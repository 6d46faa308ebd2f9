"""Balanced clustering of a sample of unit vectors."""

import numpy as np

_SPLIT_ITERATIONS = 6
# A mean with a smaller norm cannot be normalized reliably in single precision.
_MIN_NORM = 1e-6


def balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of `k` equal-sized clusters by recursively bisecting the sample with 2-means."""
    if k == 1:
        mean = sample.mean(axis=0, keepdims=True)
        return mean / norm if (norm := np.linalg.norm(mean)) > _MIN_NORM else sample[:1]
    split_index = len(sample) * (k // 2) // k
    direction = sample[np.argmin(sample @ sample[0])] - sample[0]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            sample[np.argpartition(sample @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [balanced_centroids(left, k // 2), balanced_centroids(right, k - k // 2)]
    )
