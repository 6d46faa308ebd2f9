"""A quality classifier that separates prose from junk such as menus, keyword stuffing and all-caps text.

Features are binary indicators for word n-grams and for word-shape n-grams, which generalize to other
languages. They are scaled by their naive Bayes log-count ratios and weighted by a linear support vector
machine (`nbsvm`). Scores are calibrated to probabilities using cross-validated margins.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from playmart.llm import nbsvm
from playmart.llm.arrays import parent_indices, splitmix64
from playmart.llm.tasks import map_texts
from playmart.llm.training import (
    MAX_BYTES,
    MAX_ROWS,
    Indicators,
    labelled_sample,
    load_weights,
    logistic,
    save_weights,
)
from playmart.llm.words import SPACE, CharacterTable, Words, code_points, ngram_hashes

_FEATURE_BITS = 21
_WORD_NGRAMS = 2
_SHAPE_NGRAMS = 4
_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A linear model with a log-odds weight per hashed n-gram. The weights take 8 MB regardless of corpus size."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def load(cls, path: str) -> "QualityModel":
        feature_ids, saved_weights, intercept = load_weights(path, "quality")
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[feature_ids] = saved_weights
        return cls(weights, intercept)

    def save(self, path: str) -> None:
        feature_ids = np.flatnonzero(self.weights)
        save_weights(
            path, "quality", feature_ids, self.weights[feature_ids], self.intercept
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the whole text is high quality. Null or empty texts use only the intercept."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
            text,
        )

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        return logistic(_features(texts).row_sums(self.weights) + self.intercept)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 0.02,
    min_evidence: float = 20.0,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> QualityModel:
    """Train on `labels` (`doc_id`, `label`; 1 is good), using a `labelled_sample` within `max_rows` and `max_bytes`.

    `cost` trades off hinge loss against regularization, and `min_evidence` is the chi-squared threshold for
    selecting an n-gram. If either class is missing, every text scores the smoothed fraction of positive
    examples, which is 0.5 for an empty sample.
    """
    sample = labelled_sample(documents, labels, max_rows, max_bytes)
    features, is_positive = sample.collect(
        map_texts(lambda texts: _features(texts).to_arrow(), "array<int>")
    )
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(1 << _FEATURE_BITS, np.float32),
            np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)),
        )

    def fit_subset(train_mask: np.ndarray) -> tuple[np.ndarray, float]:
        return nbsvm.fit(
            features, is_positive, train_mask, 1 << _FEATURE_BITS, cost, min_evidence
        )

    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % _FOLDS
    )
    margins = np.zeros(len(is_positive))
    for fold in range(_FOLDS):
        weights, bias = fit_subset(folds != fold)
        margins[folds == fold] = features.row_sums(weights)[folds == fold] + bias
    slope, offset = nbsvm.calibrate(margins, is_positive)
    weights, bias = fit_subset(np.ones_like(is_positive))
    return QualityModel(
        (slope * weights).astype(np.float32),
        slope * bias + offset + sample.log_odds_shift,
    )


def _char_class_bit(character: str) -> int:
    """Return the character's class bit: one per ASCII symbol, plus digit, uppercase, other letter and other."""
    if character in string.punctuation:
        return 16 << string.punctuation.index(character)
    return 1 << [
        character.isdigit(),
        character.isupper(),
        character.isalpha(),
        True,
    ].index(True)


_lower_case = CharacterTable(
    lambda c: ord(c.lower()[0]) if c.isprintable() and not c.isspace() else SPACE,
    np.uint32,
)
_char_classes = CharacterTable(_char_class_bit, np.uint64)


def _features(texts: pa.StringArray) -> Indicators:
    """Hash n-grams of whitespace-delimited words and of their shapes (character classes plus a same-as-previous flag)."""
    codes, offsets = code_points(texts)
    words = Words(_lower_case(codes), offsets)
    word_hashes = words.hashes()
    text_idx = parent_indices(words.bounds)
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    spans = np.column_stack([words.starts, words.ends]).ravel()
    shape_hashes = splitmix64(
        np.bitwise_or.reduceat(
            _char_classes(np.append(codes, np.uint32(SPACE))), spans
        )[::2]
        << 1
        | is_repeat
    )

    ngrams = [
        *ngram_hashes(word_hashes, words.bounds, _WORD_NGRAMS),
        *ngram_hashes(shape_hashes, words.bounds, _SHAPE_NGRAMS),
    ]
    ends, hashes = map(np.concatenate, zip(*ngrams))
    return Indicators.of(text_idx[ends], hashes, len(texts), _FEATURE_BITS)
