"""Behaviour analytics queries that run on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.behaviour import audience, reactions, service_load, subscriptions
from playmart.maintenance.level_history import level_periods, level_sightings
from playmart.plans.landed import (
    read_all_landed_events,
    read_landed_log,
    read_landed_plays,
)
from playmart.sources.workspace import materialize


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly upgrades, downgrades and month-end paid accounts."""
    observations = materialize(level_sightings(read_landed_log(spark, data_dir)))
    return subscriptions.monthly_movements(level_periods(observations))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long accounts keep paying after an upgrade, including ongoing subscriptions."""
    events = read_all_landed_events(spark, data_dir)
    return subscriptions.survival_curve(
        level_periods(materialize(level_sightings(events))), events
    )


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners and new listeners for each day."""
    return audience.active_listeners(read_landed_plays(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listener retention by weekly cohort."""
    return audience.cohort_retention(read_landed_plays(spark, data_dir))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener: play totals, active days, longest daily streak and favourite artist."""
    return audience.listener_profiles(read_landed_plays(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer skips from the time until the next play and compute each song's skip rate."""
    return reactions.compute_skip_rates(read_landed_plays(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute likes and dislikes, which have no song reference, to the most recent play in their session."""
    return reactions.song_feedback(read_landed_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per hour for capacity planning."""
    return service_load.hourly_peak_concurrency(read_landed_plays(spark, data_dir))


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily error rate spikes relative to the preceding week and count the affected accounts."""
    return service_load.detect_error_spikes(read_landed_log(spark, data_dir))
