"""Shared helpers for model training and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, try_divide

from playmart.operators.numbering import with_running_totals
from playmart.sources.workspace import materialize_and_measure, temporary_steps


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and evaluation metrics. A metric is `None` if it is undefined for the data."""

    rows: DataFrame
    metrics: dict[str, float | None]


def fit_logistic_regression(
    training_data: DataFrame, features: Sequence[Column], label: str
) -> Column:
    """Fit a logistic regression to a boolean label and return the predicted probability as a column expression.

    Features should be log-scaled or proportions. Identical examples are collapsed into one weighted row
    to reduce the work per optimizer iteration. Unless both classes are present there is nothing
    to fit, and the Laplace-smoothed base rate is returned.
    """
    weighted_examples, counts = materialize_and_measure(
        training_data.groupBy(
            array(*features).alias("values"), col(label).cast("int").alias("label")
        ).count(),
        total=coalesce(F.sum("count"), lit(0)),
        positive=coalesce(F.sum(col("count") * col("label")), lit(0)),
    )
    if counts["positive"] in (0, counts["total"]):
        return lit((counts["positive"] + 1) / (counts["total"] + 2))
    estimator = LogisticRegression(
        maxIter=50, regParam=1e-3, tol=1e-5, weightCol="count"
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("values"))
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


@temporary_steps()
def area_under_roc(scored: DataFrame, probability: str, label: str) -> float | None:
    """Compute ROC AUC: the probability that a random positive scores above a random negative. Ties count as half."""
    counts_by_score = scored.groupBy(probability).agg(
        count_if(label).alias("positive"), count_if(~col(label)).alias("negative")
    )
    cumulative_counts = with_running_totals(
        counts_by_score, [probability], negative=col("negative")
    )
    u_statistic = F.sum(
        col("positive") * (col("negative_so_far") - col("negative") / 2)
    )
    return cumulative_counts.agg(
        try_divide(u_statistic, F.sum("positive").cast("double") * F.sum("negative"))
    ).first()[0]
