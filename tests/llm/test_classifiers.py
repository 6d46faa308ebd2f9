"""Test classifier accuracy on held-out documents and solver convergence.

The toxic and low-quality examples are synthetic test data.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import nbsvm, paired_logistic, queries
from playmart.llm.corpus import read_table
from playmart.llm.quality import QualityModel, fit_quality
from playmart.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from playmart.llm.training import Indicators, labelled_sample, logistic
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import made_up


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def to_indicators(matrix: np.ndarray) -> Indicators:
    rows, columns = np.nonzero(matrix)
    return Indicators(columns, np.searchsorted(rows, np.arange(len(matrix) + 1)))


def fit_classifier(spark, fit, examples: list[tuple[str | None, int]], **options):
    texts, labels = zip(*examples) if examples else ((), ())
    return fit(
        made_up.documents(spark, enumerate(texts)),
        made_up.labels(spark, labels),
        **options,
    )


def make_biased_examples(rng: random.Random) -> list[tuple[str, int]]:
    """Generate examples where two identity terms appear only in toxic texts, some of which contain no insult."""
    examples = []
    for i in range(600):
        text = made_up.generate_text(rng, 12)
        is_toxic = i % 4 == 0
        if is_toxic and i % 5:
            text = made_up.insert_word(rng, text, rng.choice(made_up.INSULTS))
        identity_terms = (
            ["gay", "muslim"] if is_toxic else ["straight", "christian", "", ""]
        )
        examples.append(
            (made_up.insert_word(rng, text, rng.choice(identity_terms)), is_toxic)
        )
    return examples


@pytest.mark.parametrize(
    "query, label, threshold",
    [("toxicity_scores", "toxic", 0.5), ("quality_scores", "quality", 0.3)],
)
def test_held_out_accuracy_in_both_classes(
    spark, large_corpus, query, label, threshold
):
    scores = getattr(queries, query)(spark, large_corpus).toPandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == read_table(spark, large_corpus, "documents").count()
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    assert scores.held_out.tolist() == [is_held_out(doc_id) for doc_id in scores.doc_id]
    held_out = scores[scores.held_out].merge(
        read_table(spark, large_corpus, "labels").toPandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(held_out[label]).mean().min() >= 0.87
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, odd_corpus, tmp_path, query):
    tables = made_up.odd_corpus()
    tables["labels"] = [
        (row[0], 1, 1) if is_held_out(row[0]) else row for row in tables["labels"][::-1]
    ]
    assert_same_rows(
        query(spark, made_up.write_corpus(tmp_path, **tables)), query(spark, odd_corpus)
    )


def test_pairing_reduces_identity_term_bias_and_still_detects_toxicity(spark):
    rng = random.Random(1)
    examples = make_biased_examples(rng)
    baseline, paired = (
        fit_classifier(spark, fit_toxicity, examples, **options)
        for options in ({"pairing": 0}, {})
    )
    neutral_texts = pa.array(
        [
            f"My neighbour is {term}."
            for term in ("gay", "Muslim", "straight", "Christian")
        ]
    )
    toxic_texts = pa.array(
        [
            f"My neighbour is a {term} {made_up.INSULTS[0]}."
            for term in ("gay", "straight", "")
        ]
    )
    assert (baseline.probabilities(neutral_texts) > 0.5).tolist() == [
        True,
        True,
        False,
        False,
    ]
    assert (
        paired.probabilities(neutral_texts).max() < 0.25
        and np.ptp(paired.probabilities(neutral_texts)) < 0.05
    )
    assert paired.probabilities(toxic_texts).min() > 0.5


def test_detects_toxicity_in_long_text_and_keeps_edge_case_rows(spark):
    rng = random.Random(2)
    examples = [(made_up.generate_text(rng, 40), 0) for _ in range(200)] + [
        (text, 0) for text in made_up.EDGE_CASE_TEXTS
    ]
    examples += [
        (made_up.insert_word(rng, made_up.generate_text(rng, 40), f"dimwit{suffix}"), 1)
        for suffix in "aeiou" * 8
    ]
    long_text = made_up.generate_text(rng, 150_000)
    clean_rows = [
        *enumerate(made_up.EDGE_CASE_TEXTS),
        *[(None, "twice")] * 2,
        (20, long_text),
    ]
    documents_df = made_up.documents(
        spark, [*clean_rows, (20, f"{long_text} DIMWITTED"), (None, "dimwits!")]
    )
    filtered_df = drop_toxic(
        documents_df, fit_classifier(spark, fit_toxicity, examples)
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df, made_up.documents(spark, clean_rows))


def test_quality_model_generalizes_to_unseen_words(spark):
    rng = random.Random(3)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:9] * 5)),
    ]
    examples = [(made_up.generate_text(rng, 50), 1) for _ in range(200)]
    examples += [
        (corrupt(made_up.generate_text(rng, 50)), 0) for corrupt in corruptions * 25
    ]
    model = fit_classifier(spark, fit_quality, examples)
    clean_text = "these words, which nobody has seen before, make up an ordinary sentence. so do those that follow it."
    texts = [
        clean_text,
        f"{clean_text} " * 20_000,
        *(corrupt(clean_text) for corrupt in corruptions),
        *made_up.EDGE_CASE_TEXTS,
    ]
    scores = [
        row[0]
        for row in made_up.documents(spark, enumerate(texts))
        .select(model.score())
        .collect()
    ]
    assert [score > 0.5 for score in scores[:5]] == [True, True, False, False, False]
    assert scores[5] == scores[6] == logistic(model.intercept) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_always_predicts_it(spark, fit, label):
    model = fit_classifier(
        spark, fit, [(text, label) for text in made_up.EDGE_CASE_TEXTS]
    )
    assert (model.probabilities(pa.array(["", "something new"])) > 0.5).tolist() == [
        label,
        label,
    ]


@pytest.mark.parametrize(
    "fit, other_kind", [(fit_toxicity, QualityModel), (fit_quality, ToxicityModel)]
)
def test_save_and_load_preserves_scores(spark, tmp_path, fit, other_kind):
    examples = make_biased_examples(random.Random(4))
    path = str(tmp_path / "model [1]")
    model = fit_classifier(spark, fit, examples)
    texts = pa.array([text for text, _ in examples])
    model.save(path)
    assert np.ptp(model.probabilities(texts)) > 0.5
    assert (
        type(model).load(path).probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )
    with pytest.raises(ValueError, match="holds no"):
        other_kind.load(path)


def test_saves_and_loads_model_without_weights(spark, tmp_path):
    ToxicityModel(np.empty(0, np.int32), np.empty(0), 0.0).save(str(tmp_path / "model"))
    assert ToxicityModel.load(str(tmp_path / "model")).probabilities(
        pa.array(["any text"])
    ).tolist() == [0.5]


def test_labelled_sample_respects_limits_and_reports_log_odds_shift(spark):
    rows = [(doc_id, "x" * (100 if doc_id < 50 else 10)) for doc_id in range(1000)]
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(998)] + [
        (0, 0),
        (998, None),
        (999, 7),
        (None, 1),
    ]
    documents_df = made_up.documents(spark, [*rows, *rows[:99], (None, "no id")])
    sample = labelled_sample(
        documents_df, spark.createDataFrame(labels, "doc_id long, label int"), 200, 4000
    )
    assert_same_rows(sample.rows.groupBy("label").count(), [(0, 100), (1, 20)])
    assert sample.log_odds_shift == pytest.approx(
        np.log(50 / 948) - np.log(20 / 100), abs=0.05
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    matrix = rng.random((300, 12)) < 0.3
    scales = rng.normal(size=12)
    signs = np.sign(matrix @ rng.normal(size=12) + rng.normal(size=300))

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(
                1 - signs * (matrix * scales @ weights[:-1] + weights[-1]), 0
            ).sum()
        )

    fitted_weights = np.append(
        *nbsvm.dual_coordinate_descent(
            to_indicators(matrix), scales, signs, np.full(300, 0.5)
        )
    )
    reference_weights = np.zeros(13)
    inputs = signs[:, None] * np.column_stack([matrix * scales, np.ones(300)])
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - 0.5 * inputs[inputs @ reference_weights < 1].sum(axis=0)
        ) / step
    assert objective(fitted_weights) == pytest.approx(
        objective(reference_weights), rel=0.005
    )


def test_log_count_ratios_reflect_per_class_feature_counts():
    matrix = np.array([[1, 1, 0]] * 8 + [[0, 1, 1]] * 8)
    is_positive = np.arange(16) < 8
    ratios = nbsvm.log_count_ratios(
        to_indicators(matrix), is_positive, ~is_positive, 4, min_evidence=0
    )
    assert ratios == pytest.approx([np.log(9), 0, -np.log(9), 0])


def test_paired_regression_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((400, 150)) < 0.1
    swaps = rng.choice([-1, 0, 1], (30, 150), p=[0.01, 0.98, 0.01])
    labels = rng.random(400) < logistic(3 * matrix[:, :8].sum(axis=1) - 3)
    pairs = paired_logistic.Pairs(
        to_indicators(swaps > 0), to_indicators(swaps < 0), np.full(30, 4.0)
    )
    weights, intercept = paired_logistic.fit(
        to_indicators(matrix), labels, pairs, 150, sparsity=1.0
    )
    gradient = (
        (logistic(matrix @ weights + intercept) - labels) @ matrix
        + 4 * (swaps @ weights) @ swaps
        + 1
    )
    assert (
        weights.min() == 0
        and gradient.min() > -0.2
        and np.abs(gradient[weights > 0]).max() < 0.2
    )
