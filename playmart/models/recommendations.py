"""Top-k recommendations of songs that a listener has not played yet.

A song's score is the probability that the listener plays it next:

    P(artist | listener) * P(song | artist)

The first factor is the artist's share of the songs the listener has played, smoothed toward a
global popularity prior; the second is the song's share of the artist's listeners.

There is no need to score every listener-song pair. An artist's songs rank the same for every listener, as
do all songs by artists a listener has not played. The best unplayed songs are therefore near the top of the
listener's artists' charts or the overall chart, and limiting candidates to those entries gives exact results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from playmart.functions.values import all_not_null
from playmart.models.learning import ModelResult
from playmart.operators.joins import skew_join, with_group_total
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_per_group
from playmart.operators.rowsets import tagged_union
from playmart.plans.catalog_match import join_weighted_matches
from playmart.sources.workspace import materialize

# Weight of the global popularity prior, as a pseudocount of songs in the listener's own history.
PRIOR_SONGS = 20

_USER_SONG_KEY = ["user_id", "song_id"]
_OVERALL_CHART = "overall"


def recommend_songs(
    plays: DataFrame, catalog: DataFrame, cutoff: int, top_k: int = 10
) -> ModelResult:
    """Return the `top_k` unplayed songs for each listener, among those that others played before the cutoff.

    The metrics count hits (recommendations the listener played at or after the cutoff) for the model
    and for a popularity baseline that recommends the unplayed songs with the most listeners.
    """
    history = materialize(
        join_weighted_matches(plays, catalog.where(all_not_null("song_id")), "song_id")
        .groupBy(col("userid").alias("user_id"), "song_id")
        .agg(
            F.min(when(col("ts") < cutoff, col("artist"))).alias("artist"),
            F.min("ts").alias("first_ts"),
        )
    )
    training_data = history.where(col("first_ts") < cutoff)
    song_popularity = materialize(_compute_song_popularity(training_data))
    affinities = materialize(_compute_chart_affinities(training_data, song_popularity))
    candidates = _select_top_candidates(
        affinities, _rank_chart_songs(song_popularity), top_k
    )
    scored = materialize(
        _score_candidates(candidates, training_data.count()).join(
            training_data, _USER_SONG_KEY, "left_anti"
        )
    )

    recommendations = materialize(
        top_per_group(scored, ["user_id"], [desc("weight"), "song_id"], top_k)
    )
    baseline = top_per_group(scored, ["user_id"], [desc("listeners"), "song_id"], top_k)
    # Both lists exclude songs the listener played before the cutoff, so any pair found in the history is a hit.
    combined = tagged_union(
        {"model_hits": recommendations, "popularity_hits": baseline}, "metric"
    )
    hits = dict(
        combined.join(history, _USER_SONG_KEY, "left_semi")
        .groupBy("metric")
        .count()
        .collect()
    )

    score = (col("weight") / (col("heard") + PRIOR_SONGS)).alias("score")
    rows = recommendations.join(
        affinities.where(col("chart") == _OVERALL_CHART), "user_id"
    )
    metrics = {"model_hits": 0, "popularity_hits": 0, **hits}
    return ModelResult(rows.select("user_id", "position", "song_id", score), metrics)


def _compute_song_popularity(interactions: DataFrame) -> DataFrame:
    """Return each song's number of `listeners` and its two `charts`: the overall chart and its artist's."""
    charts = array(lit(_OVERALL_CHART), concat(lit("artist "), F.min("artist")))
    return interactions.groupBy("song_id").agg(
        count("*").alias("listeners"), charts.alias("charts")
    )


def _compute_chart_affinities(
    interactions: DataFrame, song_popularity: DataFrame
) -> DataFrame:
    """Count the songs each listener has played per `chart`, as the `heard` column."""
    entries = skew_join(interactions, song_popularity, ["song_id"]).withColumn(
        "chart", explode("charts")
    )
    return entries.groupBy("user_id", "chart").agg(count("*").alias("heard"))


def _score_candidates(candidates: DataFrame, num_interactions: int) -> DataFrame:
    """Compute each listener-song candidate's `weight`: its score before normalizing by the listener's total."""
    artist_affinity = when(col("chart") == _OVERALL_CHART, 0).otherwise(
        col("heard") / col("chart_listeners")
    )
    weight = col("listeners") * (
        artist_affinity + PRIOR_SONGS / max(num_interactions, 1)
    )
    return candidates.groupBy(*_USER_SONG_KEY).agg(
        F.max(weight).alias("weight"), F.max("listeners").alias("listeners")
    )


def _rank_chart_songs(song_popularity: DataFrame) -> DataFrame:
    """Compute each song's zero-based rank (`place`) per chart, without sorting a whole chart in a single task."""
    entries = song_popularity.select(
        explode("charts").alias("chart"), "song_id", "listeners"
    )
    numbered = number_rows(entries, ["chart", desc("listeners"), "song_id"], "number")
    chart_summary = struct(
        F.min("number").alias("first"), F.sum("listeners").alias("listeners")
    )
    charts = with_group_total(numbered, ["chart"], chart_summary, "whole").select(
        *entries.columns,
        (col("number") - col("whole.first")).alias("place"),
        col("whole.listeners").alias("chart_listeners"),
    )
    return materialize(charts)


def _select_top_candidates(
    affinities: DataFrame, charts: DataFrame, top_k: int
) -> DataFrame:
    """Select enough top entries per listener and chart to include `top_k` unplayed songs, joining by chart page."""
    rank_limit = col("heard") + top_k
    required_pages = affinities.withColumn(
        "page", explode(sequence(lit(0), floor((rank_limit - 1) / top_k)))
    )
    paged_charts = charts.withColumn("page", floor(col("place") / top_k))
    return skew_join(required_pages, paged_charts, ["chart", "page"]).where(
        col("place") < rank_limit
    )
