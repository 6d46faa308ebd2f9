"""A support vector machine on naive Bayes features (Wang and Manning, ACL 2012), with calibrated scores."""

import warnings

import numpy as np

from playmart.llm.training import Indicators, logistic

_TOLERANCE = 0.02
_MAX_EPOCHS = 2000
_CALIBRATION_STEPS = 100


def fit(
    features: Indicators,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_columns: int,
    cost: float,
    min_evidence: float,
) -> tuple[np.ndarray, float]:
    """Fit on the rows selected by `train_mask`, and return the feature weights and the bias."""
    ratios = log_count_ratios(
        features, labels & train_mask, ~labels & train_mask, n_columns, min_evidence
    )
    selected_features = features.where((ratios != 0)[features.columns])
    weights, bias = dual_coordinate_descent(
        selected_features, ratios, np.where(labels, 1.0, -1.0), cost * train_mask
    )
    return weights * ratios, bias


def log_count_ratios(
    features: Indicators,
    positive: np.ndarray,
    negative: np.ndarray,
    n_columns: int,
    min_evidence: float,
) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in positive versus negative rows.

    The result is 0 unless the feature's chi-squared statistic reaches `min_evidence`. Long texts contain
    thousands of rare n-grams whose noisy ratios would together outweigh the few informative ones.
    """
    n_positive = float(positive.sum())
    n_negative = float(negative.sum())
    pos_counts = features.column_sums(positive, n_columns)
    neg_counts = features.column_sums(negative, n_columns)
    observed = np.flatnonzero(pos_counts + neg_counts)
    pos_counts = pos_counts[observed]
    neg_counts = neg_counts[observed]

    n_rows = n_positive + n_negative
    doc_freq = pos_counts + neg_counts
    deviation = pos_counts * n_negative - neg_counts * n_positive
    is_significant = (
        n_rows * deviation**2
        >= min_evidence * n_positive * n_negative * doc_freq * (n_rows - doc_freq)
    )
    ratios = np.zeros(n_columns)
    ratios[observed] = is_significant * np.log(
        (pos_counts + 1) / (n_positive + 2) * (n_negative + 2) / (neg_counts + 1)
    )
    return ratios


def dual_coordinate_descent(
    features: Indicators, scales: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias of a linear hinge-loss model on scaled indicators (Hsieh et al., ICML 2008).

    Each row has a dual variable between 0 and its cost, which is optimized with the others held fixed.
    An epoch visits only the rows that violate the KKT conditions. The bias is treated as a constant feature.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(signs))
    squared_norms = features.row_sums(scales**2) + 1
    shuffle = np.random.default_rng(0).permutation
    for _ in range(_MAX_EPOCHS):
        gradients = signs * (features.row_sums(weights * scales) + bias) - 1
        violates_kkt = ((gradients < -_TOLERANCE) & (duals < costs)) | (
            (gradients > _TOLERANCE) & (duals > 0)
        )
        if not violates_kkt.any():
            break
        for row in shuffle(np.flatnonzero(violates_kkt)).tolist():
            columns = features.row(row)
            values = scales[columns]
            gradient = signs[row] * (weights[columns] @ values + bias) - 1
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), costs[row])
            step, duals[row] = (dual - duals[row]) * signs[row], dual
            weights[columns] += step * values
            bias += step
    else:
        warnings.warn(
            "The classifier's weights have not settled", RuntimeWarning, stacklevel=2
        )
    return weights, float(bias)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds (Platt, 1999), using damped Newton steps."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # A weak prior keeps the fit well-defined when the margins are few or all equal.
    prior, l2_penalty = np.array([2.0, 0.0]), 0.1
    coefs = prior.copy()
    for _ in range(_CALIBRATION_STEPS):
        probs = logistic(inputs @ coefs)
        gradient = inputs.T @ (probs - targets) + l2_penalty * (coefs - prior)
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + l2_penalty * np.eye(2), gradient
        )
        coefs -= step / (1 + np.sqrt(gradient @ step))
    return float(coefs[0]), float(coefs[1])
