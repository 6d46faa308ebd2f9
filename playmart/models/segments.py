"""Listener segmentation by time-of-day listening profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, var_pop

from playmart.models.learning import ModelResult
from playmart.operators.concurrency import run_concurrently
from playmart.sources.workspace import materialize_and_measure

_BUCKET_HOURS = 4
SHARE_COLUMNS = {f"share_{hour:02d}": hour for hour in range(0, 24, _BUCKET_HOURS)}


def segment_listeners(
    plays: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> ModelResult:
    """Return each listener's share of plays per four-hour local time bucket, and that profile's k-means `segment`.

    K-means can converge to a poor local optimum, so the best of `num_runs` runs is kept. The metric is the
    within-cluster variance as a fraction of the profiles' total variance.
    """
    hour = F.hour("start_time")
    shares = [
        avg(hour.between(start, start + _BUCKET_HOURS - 1).cast("int")).alias(name)
        for name, start in SHARE_COLUMNS.items()
    ]
    profiles, stats = materialize_and_measure(
        plays.groupBy(col("userid").alias("user_id"))
        .agg(*shares)
        .fillna(1 / len(SHARE_COLUMNS)),
        squares=sum(var_pop(name) for name in SHARE_COLUMNS) * count("*"),
    )
    if not stats["squares"]:
        return ModelResult(
            profiles.withColumn("segment", lit(0)), {"unexplained_variance": None}
        )
    training_data = profiles.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    # Spark's default solver fails if there are fewer distinct profiles than segments.
    make_estimator = partial(
        KMeans,
        k=num_segments,
        maxIter=40,
        tol=2e-3,
        solver="row",
        predictionCol="segment",
    )
    models = run_concurrently(
        plays.sparkSession,
        *(
            partial(make_estimator(seed=seed).fit, training_data)
            for seed in range(num_runs)
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unexplained_variance = best_model.summary.trainingCost / stats["squares"]
    return ModelResult(
        best_model.transform(training_data).drop("features"),
        {"unexplained_variance": unexplained_variance},
    )
