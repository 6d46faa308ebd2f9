"""Seasonal forecast of hourly play counts."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, hour, lit, weekday

from playmart.functions import clock
from playmart.models.learning import ModelResult
from playmart.sources.workspace import materialize_and_measure

_HOURS_PER_WEEK = 7 * 24


def forecast_hourly_plays(
    plays: DataFrame,
    cutoff: int,
    horizon_days: int = 28,
    zone: str = clock.DEFAULT_ZONE,
) -> ModelResult:
    """Return the `forecast` and `actual` plays for each UTC hour of the horizon. `cutoff` must be on the hour.

    The forecast is the recent hourly mean times the seasonal factor for that hour of the week. Listening
    habits follow local time, so the factors do too, including across daylight saving transitions.
    The metrics are the sums of squared errors for the forecast and for a constant baseline at the recent mean.
    """
    horizon_ms = horizon_days * clock.DAY_MS
    level, seasonal_factors = _fit_seasonal_model(
        plays.where(col("ts") < cutoff), cutoff, horizon_ms, zone
    )
    hours = plays.sparkSession.range(
        cutoff, cutoff + horizon_ms, clock.HOUR_MS, numPartitions=1
    ).toDF("hour")
    actuals = (
        plays.where(col("ts").between(cutoff, cutoff + horizon_ms - 1))
        .groupBy(clock.floor_to(col("ts"), clock.HOUR_MS).alias("hour"))
        .count()
    )
    forecast_vs_actual = hours.join(actuals, "hour", "left").select(
        clock.utc_time(col("hour")).alias("hour_utc"),
        coalesce("count", lit(0)).alias("actual"),
        lit(level * seasonal_factors)[_hour_of_week(col("hour"), zone)].alias(
            "forecast"
        ),
    )
    rows, metrics = materialize_and_measure(
        forecast_vs_actual,
        squared_error=F.sum((col("actual") - col("forecast")) ** 2),
        constant_squared_error=F.sum((col("actual") - level) ** 2),
    )
    return ModelResult(rows, metrics)


def _hour_of_week(ts: Column, zone: str) -> Column:
    local_time = clock.local_time(ts, zone)
    return weekday(local_time) * 24 + hour(local_time)


def _fit_seasonal_model(
    history: DataFrame, cutoff: int, lookback_ms: int, zone: str
) -> tuple[float, np.ndarray]:
    """Return the recent mean plays per hour and the hour-of-week seasonal factors, which average 1."""
    buckets = (
        history.groupBy(_hour_of_week(col("ts"), zone).alias("slot"))
        .agg(
            count("*").alias("plays"),
            count_if(col("ts") >= cutoff - lookback_ms).alias("recent"),
            F.min("ts").alias("first_ts"),
        )
        .dropna()
        .collect()
    )
    if not buckets:
        return 0.0, np.ones(_HOURS_PER_WEEK)
    observed_ms = min(
        lookback_ms,
        max(cutoff - min(bucket.first_ts for bucket in buckets), clock.DAY_MS),
    )
    level = sum(bucket.recent for bucket in buckets) * clock.HOUR_MS / observed_ms

    counts = np.bincount(
        [bucket.slot for bucket in buckets],
        [bucket.plays for bucket in buckets],
        _HOURS_PER_WEEK,
    )
    shares = (counts / counts.sum()).reshape(7, 24)
    # Plays are bursty, so single buckets are noisy. Smooth with the product of the weekday and hour-of-day marginals.
    smoothed_shares = np.outer(shares.sum(axis=1), shares.sum(axis=0))
    return level, (shares + smoothed_shares).ravel() / 2 * _HOURS_PER_WEEK
