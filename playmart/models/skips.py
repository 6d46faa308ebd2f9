"""Predict the probability that a play is skipped, as of the time it starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, struct

from playmart.behaviour.reactions import flag_skips
from playmart.models.learning import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
)
from playmart.operators.joins import add_lookups, with_group_total
from playmart.operators.rowsets import project
from playmart.plans.catalog_match import RECORDING_KEY
from playmart.plans.events import LOG_COLUMN_MAP
from playmart.sources.workspace import materialize, materialize_and_measure

# Historical play and skip counts from which the model's features are derived.
_HISTORY_COLUMNS = ("listener_history", "song_history", "artist_history")
# Smoothing prior: each history starts with this many pseudo-plays at the global skip rate.
_PRIOR_PLAYS = 15

_PLAY_COLUMNS = ("user_id", "session_id", "ts", *RECORDING_KEY, "skipped")


def predict_skips(plays: DataFrame, cutoff: int) -> ModelResult:
    """Predict the skip `probability` of each play with a known outcome at or after the cutoff.

    The features are the skip rates of the listener, song and artist. The model is trained on plays whose
    outcome was known before the cutoff, meaning that the next play had already started.
    """
    flagged_df = (
        flag_skips(plays)
        .where(col("skipped").isNotNull())
        .withColumn("is_past", col("next_ts") < cutoff)
    )
    labelled_df, metrics = materialize_and_measure(
        project(flagged_df, [*_PLAY_COLUMNS, "is_past"], LOG_COLUMN_MAP),
        **_history_aggregates(),
    )
    base_rate = (metrics["skips"] + 1) / (metrics["plays"] + 2)
    log_odds = [
        _log_odds(col(name), base_rate).alias(name) for name in _HISTORY_COLUMNS
    ]
    features_df = materialize(
        _with_histories(labelled_df).select(*labelled_df.columns, *log_odds)
    )

    features = [col(name) for name in _HISTORY_COLUMNS]
    probability = fit_logistic_regression(
        features_df.where("is_past"), features, "skipped"
    )
    scored_df = features_df.where(col("ts") >= cutoff).select(
        *_PLAY_COLUMNS, probability.alias("probability")
    )
    return ModelResult(
        scored_df,
        {"area_under_roc": area_under_roc(scored_df, "probability", "skipped")},
    )


def _history_aggregates() -> dict[str, Column]:
    return {
        "plays": count_if("is_past"),
        "skips": count_if(col("is_past") & col("skipped")),
    }


def _with_histories(labelled_df: DataFrame) -> DataFrame:
    """Add `_HISTORY_COLUMNS`: the historical `plays` and `skips` of each play's listener, song and artist."""
    counts = struct(
        *(agg_expr.alias(name) for name, agg_expr in _history_aggregates().items())
    )
    artist_totals = struct(
        *(F.sum(f"song_history.{name}").alias(name) for name in _history_aggregates())
    )
    # A struct join key is null-safe, so rows with a null artist still match.
    keyed_df = labelled_df.withColumn("name", struct("artist", "song"))
    listener_stats = materialize(
        keyed_df.groupBy("user_id").agg(counts.alias("listener_history"))
    )
    song_stats = materialize(
        keyed_df.groupBy("artist", "name").agg(counts.alias("song_history"))
    )
    song_stats = materialize(
        with_group_total(song_stats, ["artist"], artist_totals, "artist_history").drop(
            "artist"
        )
    )
    return add_lookups(keyed_df, (listener_stats, ["user_id"]), (song_stats, ["name"]))


def _log_odds(history: Column, base_rate: float) -> Column:
    # Leave each training play out of its own history; otherwise target leakage would overfit short histories.
    is_training = col("is_past").cast("int")
    skips = (
        history["skips"]
        - is_training * col("skipped").cast("int")
        + _PRIOR_PLAYS * base_rate
    )
    plays = history["plays"] - is_training + _PRIOR_PLAYS
    return log(skips / (plays - skips))
