"""Sparse logistic regression with a logit pairing penalty for inputs that should score alike.

Subject to non-negative weights, it minimizes

    log loss  +  sparsity * sum of the weights  +  sum over pairs of strength * (difference in log odds)^2 / 2

Few weights are non-zero at the optimum, so the solver runs coordinate descent on a small working set. It adds
the features that most violate the optimality (KKT) conditions until no violations remain.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import parent_indices
from playmart.llm.training import Indicators, logistic

_INITIAL_FEATURE_COUNT = 64
_TOLERANCE = 0.05
_SWEEPS_PER_PASS = 20
_MAX_PASSES = 500


@dataclass(frozen=True)
class Pairs:
    """Input pairs: the features unique to the first (`lost`) and second (`gained`), and the penalty `strength`."""

    lost: Indicators
    gained: Indicators
    strength: np.ndarray


def fit(
    features: Indicators,
    labels: np.ndarray,
    pairs: Pairs,
    n_columns: int,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the per-column weights and the intercept."""
    solver = _SolverState(features, labels, pairs, n_columns, sparsity)
    working_set = np.empty(0, np.int64)
    for _ in range(_MAX_PASSES):
        converged = solver.descend(working_set)
        gradient = solver.gradient()
        active = np.flatnonzero(solver.weights)
        violators = np.flatnonzero((gradient < -_TOLERANCE) & (solver.weights == 0))
        if converged and not len(violators):
            break
        ranked = violators[
            np.argsort(
                gradient[violators] / np.sqrt(solver.curvature()[violators]),
                kind="stable",
            )
        ]
        working_set = np.concatenate(
            [active, ranked[: max(len(active), _INITIAL_FEATURE_COUNT)]]
        )
    else:
        warnings.warn(
            "The classifier's weights have not settled", RuntimeWarning, stacklevel=2
        )
    return solver.weights, solver.intercept


class _SolverState:
    """The current weights, with cached per-row log odds and per-pair log-odds differences."""

    def __init__(
        self,
        features: Indicators,
        labels: np.ndarray,
        pairs: Pairs,
        n_columns: int,
        sparsity: float,
    ):
        self._features = features
        self._labels = labels
        self._pairs = pairs
        self._sparsity = sparsity
        self.weights = np.zeros(n_columns)
        self.intercept = 0.0
        self._log_odds = np.zeros(len(labels))
        self._differences = np.zeros(len(pairs.strength))

    def gradient(self) -> np.ndarray:
        size = len(self.weights)
        weighted_diffs = self._pairs.strength * self._differences
        loss_gradient = self._features.column_sums(
            logistic(self._log_odds) - self._labels, size
        )
        pair_gradient = self._pairs.lost.column_sums(
            weighted_diffs, size
        ) - self._pairs.gained.column_sums(weighted_diffs, size)
        return loss_gradient + pair_gradient + self._sparsity

    def curvature(self) -> np.ndarray:
        """Approximate the Hessian diagonal for ranking features, as frequent ones have large gradients by chance."""
        probs = logistic(self._log_odds)
        return self._features.column_sums(probs * (1 - probs), len(self.weights)) + 1

    def descend(self, working_set: np.ndarray) -> bool:
        """Run coordinate descent on the intercept and the working set, and return whether it converged."""
        matrices = self._features, self._pairs.lost, self._pairs.gained
        columns = list(
            zip(
                working_set,
                *(self._rows_by_column(matrix, working_set) for matrix in matrices),
            )
        )
        for _ in range(_SWEEPS_PER_PASS):
            if (
                max(
                    [
                        self._step_intercept(),
                        *(self._step(*column) for column in columns),
                    ]
                )
                <= _TOLERANCE
            ):
                return True
        return False

    def _rows_by_column(
        self, matrix: Indicators, selected: np.ndarray
    ) -> list[np.ndarray]:
        is_selected = np.zeros(len(self.weights), bool)
        is_selected[selected] = True
        matrix = matrix.where(is_selected[matrix.columns])
        order = np.argsort(matrix.columns, kind="stable")
        columns = matrix.columns[order]
        rows = parent_indices(matrix.offsets)[order]
        return [
            rows[start:end]
            for start, end in zip(
                columns.searchsorted(selected), columns.searchsorted(selected + 1)
            )
        ]

    def _step_intercept(self) -> float:
        """Update the intercept. Two featureless pseudo-rows, labelled 0 and 0.5, keep it finite if a class is missing."""
        probs = logistic(np.append(self._log_odds, [self.intercept] * 2))
        gradient = probs.sum() - self._labels.sum() - 0.5
        step = _newton_step(gradient, probs @ (1 - probs))
        self.intercept += step
        self._log_odds += step
        return abs(gradient)

    def _step(
        self, column: int, rows: np.ndarray, lost: np.ndarray, gained: np.ndarray
    ) -> float:
        """Update one weight and return its gradient magnitude before the update, or 0 if it is unchanged."""
        probs = logistic(self._log_odds[rows])
        gradient = (probs - self._labels[rows]).sum() + self._sparsity
        curvature = probs @ (1 - probs)
        signed_pairs = [
            (pair_idx, sign)
            for pair_idx, sign in ((lost, 1), (gained, -1))
            if len(pair_idx)
        ]
        for pair_idx, sign in signed_pairs:
            gradient += (
                sign * self._pairs.strength[pair_idx] @ self._differences[pair_idx]
            )
            curvature += self._pairs.strength[pair_idx].sum()
        if not (step := max(_newton_step(gradient, curvature), -self.weights[column])):
            return 0.0
        self.weights[column] += step
        self._log_odds[rows] += step
        for pair_idx, sign in signed_pairs:
            self._differences[pair_idx] += sign * step
        return abs(gradient)


def _newton_step(gradient: float, curvature: float) -> float:
    """Return a Newton step damped to prevent overshoot: over a step `s`, curvature grows at most `e^s`-fold."""
    return float(-np.sign(gradient) * np.log1p(abs(gradient) / (curvature + 1e-9)))
