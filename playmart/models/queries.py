"""Entry points that run the models on a landing directory. Metrics are logged and saved to the shared directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import midnight_ms
from playmart.models import churn, forecast, recommendations, segments, skips
from playmart.models.learning import ModelResult
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
)
from playmart.sources.files import Location
from playmart.sources.workspace import new_shared_path

CUTOFF = midnight_ms(date(2019, 3, 1))

_log = logging.getLogger(__name__)


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn preferences from play history and recommend ten unplayed songs to each listener."""
    plays = read_landed_plays(spark, data_dir)
    catalog = read_landed_catalog(spark, data_dir)
    return _log_metrics_and_get_rows(
        "recommendations", recommendations.recommend_songs(plays, catalog, CUTOFF)
    )


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listener's churn risk: the probability of no plays in the next four weeks."""
    return _log_metrics_and_get_rows(
        "churn", churn.predict_churn(read_landed_log(spark, data_dir), CUTOFF)
    )


def predict_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at the start of a play whether the listener will skip the song."""
    return _log_metrics_and_get_rows(
        "skips", skips.predict_skips(read_landed_plays(spark, data_dir), CUTOFF)
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen."""
    return _log_metrics_and_get_rows(
        "segments", segments.segment_listeners(read_landed_plays(spark, data_dir))
    )


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly plays four weeks ahead and return them alongside the actuals."""
    return _log_metrics_and_get_rows(
        "forecast",
        forecast.forecast_hourly_plays(read_landed_plays(spark, data_dir), CUTOFF),
    )


def _log_metrics_and_get_rows(model_name: str, result: ModelResult) -> DataFrame:
    spark = result.rows.sparkSession
    metrics_file = Location(spark, new_shared_path(spark, model_name), "metrics.json")
    metrics_file.write_note(**result.metrics)
    _log.info("%s: %s (saved as %s)", model_name, result.metrics, metrics_file.uri)
    return result.rows
