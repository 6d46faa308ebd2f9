"""Toxicity classifier trained to reduce false positives on identity terms.

Abusive text often names the group it targets, so a naive classifier learns to flag any mention of that group.
To counter this, each labelled sentence with an identity term is paired with counterfactuals about other groups,
and score differences within a pair are penalized (counterfactual logit pairing; Garg et al., AIES 2019).

Features are a text's distinct words, their prefixes of three to seven characters (which generalize across
inflections), and whether each of these repeats within a passage. Weights are non-negative, so padding abuse
with harmless text cannot lower its score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline, split

from playmart.llm import paired_logistic
from playmart.llm.arrays import parent_indices, splitmix64
from playmart.llm.identity_swaps import IDENTITY_TERMS, IdentitySwaps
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
from playmart.llm.words import SpanHasher, Words

_STEM_LENGTHS = range(3, 8)
_PASSAGE_WORDS = 500
_FEATURE_BITS = 31
_SENTENCE_END = r"[.!?\n]+"
_CHANGES_TYPE = pa.list_(
    pa.struct(
        {
            "lost": pa.list_(pa.int32()),
            "gained": pa.list_(pa.int32()),
            "share": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model over hashed `features`. Its size is bounded by the features seen in training."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        return cls(*load_weights(path, "toxicity"))

    def save(self, path: str) -> None:
        save_weights(path, "toxicity", self.features, self.weights, self.intercept)

    def score(self, text: str | Column = "text") -> Column:
        """Return the toxicity probability of the full text. Null or empty text gets the minimum score."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
            text,
        )

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        return logistic(
            _reindex_features(_features(texts), self.features).row_sums(self.weights)
            + self.intercept
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    sparsity: float = 0.5,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`; 1 is toxic) on a `labelled_sample` within the row and byte limits.

    `pairing` scales the penalty on the squared change in log odds for each sentence with an identity term;
    0 disables it. `sparsity` is the support, in documents, that a feature needs for a nonzero weight. If
    there are no toxic examples, every text gets the same score, below 0.5.
    """
    sample = labelled_sample(documents, labels, max_rows, max_bytes)
    features, is_toxic = sample.collect(
        map_texts(lambda texts: _features(texts).to_arrow(), "array<int>")
    )
    changes = _swap_feature_changes(sample.rows, IdentitySwaps(identity_terms))
    lost, gained = Indicators.from_arrow(changes["lost"]), Indicators.from_arrow(
        changes["gained"]
    )

    vocabulary = np.unique(
        np.concatenate(
            [pc.unique(matrix.columns) for matrix in (features, lost, gained)]
        )
    )
    features, lost, gained = (
        _reindex_features(matrix, vocabulary) for matrix in (features, lost, gained)
    )
    pairs = paired_logistic.Pairs(
        lost, gained, pairing * changes["sentences"].to_numpy()
    )
    weights, intercept = paired_logistic.fit(
        features, is_toxic, pairs, len(vocabulary), sparsity
    )
    return ToxicityModel(
        vocabulary[weights > 0], weights[weights > 0], intercept + sample.log_odds_shift
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold`, with all columns. Each row is scored only on its own text."""
    return documents.where(model.score() < threshold)


def _features(texts: pa.StringArray) -> Indicators:
    words = Words.of(texts)
    stems, word_idx = _stem_hashes(words)
    text_idx = parent_indices(words.bounds)[word_idx]
    repeats = np.flatnonzero(
        (stems[1:] == stems[:-1])
        & (text_idx[1:] == text_idx[:-1])
        & (np.diff(word_idx) <= _PASSAGE_WORDS)
    )
    rows = np.concatenate([text_idx, text_idx[repeats]])
    hashes = np.concatenate([stems, splitmix64(stems[repeats])])
    return Indicators.of(rows, hashes, len(texts), _FEATURE_BITS)


def _stem_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and prefixes with their word indices, sorted by hash and then index."""
    hash_spans = SpanHasher(words.codes)
    lengths = words.ends - words.starts
    # The bitwise complement distinguishes a whole word from an identical prefix of a longer word.
    word_indices = [np.arange(len(lengths))]
    hashes = [~hash_spans(words.starts, words.ends)]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        starts = words.starts[word_indices[-1]]
        hashes.append(hash_spans(starts, starts + length))
    index_mask = np.uint64((1 << 32) - 1)
    packed = np.sort(
        np.concatenate(hashes) & ~index_mask
        | np.concatenate(word_indices).view(np.uint64)
    )
    return packed & ~index_mask, (packed & index_mask).view(np.int64)


def _reindex_features(matrix: Indicators, vocabulary: np.ndarray) -> Indicators:
    """Map each column to its index in `vocabulary`, dropping out-of-vocabulary features."""
    indices = pc.index_in(matrix.columns, pa.array(vocabulary))
    reindexed = Indicators(indices.fill_null(-1).to_numpy(), matrix.offsets)
    return reindexed.where(reindexed.columns >= 0) if indices.null_count else reindexed


def _swap_feature_changes(sample_df: DataFrame, swaps: IdentitySwaps) -> pa.Table:
    """Return the distinct feature sets lost and gained by identity swaps, with a weighted count of `sentences`."""

    def iter_changes(sentence: str) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        if counterfactuals := list(swaps.counterfactuals(sentence)):
            features = _features(pa.array([sentence, *counterfactuals]))
            before, *swapped = map(features.row, range(len(features)))
            for after in swapped:
                yield np.setdiff1d(before, after, True), np.setdiff1d(
                    after, before, True
                ), 1 / len(counterfactuals)

    def compute_batch_changes(sentences: pa.StringArray) -> pa.ListArray:
        passages = map(_split_into_passages, Words.of(sentences).joined())
        return pa.array(
            [
                [change for part in parts for change in iter_changes(part)]
                for parts in passages
            ],
            _CHANGES_TYPE,
        )

    sentences_df = sample_df.select(explode(split("text", _SENTENCE_END)).alias("text"))
    changes = map_texts(
        compute_batch_changes,
        "array<struct<lost: array<int>, gained: array<int>, share: double>>",
    )
    return (
        sentences_df.select(inline(changes))
        .groupBy("lost", "gained")
        .agg(F.sum("share").alias("sentences"))
        .toArrow()
    )


def _split_into_passages(sentence: str) -> Iterator[str]:
    """Split a sentence into passages, since long unpunctuated text is expensive to reprocess for every swap."""
    words = sentence.split(" ")
    return (
        " ".join(words[start : start + _PASSAGE_WORDS])
        for start in range(0, len(words), _PASSAGE_WORDS)
    )
