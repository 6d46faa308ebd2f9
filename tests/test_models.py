"""Tests for the models: accuracy on held-out weeks, data leakage and edge-case input."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from playmart.functions.clock import DAY_MS, HOUR_MS
from playmart.models import churn, forecast, learning, queries, recommendations, skips
from playmart.models.queries import CUTOFF
from playmart.plans.events import extract_plays
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
)
from playmart.sources.workspace import get_shared_root
from tests.comparing import assert_same_rows, fetch_reference_rows

HORIZON = range(CUTOFF, CUTOFF + 28 * DAY_MS)


@pytest.fixture(params=["large", "odd", "empty"])
def kind(request):
    """Select the dataset. Only "large" has enough rows to measure accuracy; "odd" uses large-table query plans."""
    if request.param == "odd":
        request.getfixturevalue("large_tables")
    return request.param


@pytest.fixture
def landing(request, kind):
    return request.getfixturevalue(f"{kind}_landing")


def read_latest_report(spark, model_name):
    report_paths = Path(get_shared_root(spark)).glob(f"{model_name}-*/metrics.json")
    return json.loads(
        max(report_paths, key=lambda path: path.stat().st_mtime_ns).read_text()
    )


def area_under_roc(rows, score_col, label_col):
    positive, negative = (
        np.array([row[score_col] for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return np.mean([(np.sign(score - negative).mean() + 1) / 2 for score in positive])


def test_churn(spark, kind, landing):
    plays = fetch_reference_rows(landing, "plays", "userid, ts")
    prior_plays = Counter(userid for userid, ts in plays if ts < CUTOFF)
    retained = {userid for userid, ts in plays if ts in HORIZON}
    rows = queries.predict_churn(spark, landing).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(userid, n, userid not in retained) for userid, n in prior_plays.items()],
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    if kind == "large":
        auc = area_under_roc(rows, "risk", "churned")
        assert auc >= 0.75 and read_latest_report(spark, "churn") == pytest.approx(
            {"area_under_roc": auc}, abs=1e-3
        )


def test_skips(spark, kind, landing):
    rows = queries.predict_skips(spark, landing).collect()
    labeled_plays = fetch_reference_rows(landing, "judged_plays")
    assert_same_rows(
        [row[:-1] for row in rows],
        [play for play in labeled_plays if play[2] >= CUTOFF],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if kind == "large":
        auc = area_under_roc(rows, "probability", "skipped")
        assert auc >= 0.62 and read_latest_report(spark, "skips") == pytest.approx(
            {"area_under_roc": auc}, abs=1e-3
        )


def test_recommendations(spark, kind, landing):
    songs_by_user = defaultdict(set)
    holdout_pairs = set()
    for userid, song_id, ts in fetch_reference_rows(
        landing, "join_plays_catalog", "userid, song_id, ts"
    ):
        if ts >= CUTOFF:
            holdout_pairs.add((userid, song_id))
        elif song_id is not None:
            songs_by_user[userid].add(song_id)
    listener_counts = Counter(
        song for songs in songs_by_user.values() for song in songs
    )
    popularity_ranking = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    recs_by_user = defaultdict(list)
    for row in sorted(queries.recommend_songs(spark, landing).collect()):
        recs_by_user[row.user_id].append(row)

    assert recs_by_user.keys() <= songs_by_user.keys()
    hits = {"model_hits": 0, "popularity_hits": 0}
    for userid, played in songs_by_user.items():
        songs, scores = {row.song_id for row in recs_by_user[userid]}, [
            row.score for row in recs_by_user[userid]
        ]
        baseline = list(
            islice((song for song in popularity_ranking if song not in played), 10)
        )
        assert [row.position for row in recs_by_user[userid]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(songs) == len(baseline) and all(
            song in listener_counts and song not in played for song in songs
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits["model_hits"] += sum((userid, song) in holdout_pairs for song in songs)
        hits["popularity_hits"] += sum(
            (userid, song) in holdout_pairs for song in baseline
        )
    assert read_latest_report(spark, "recommendations") == hits
    if kind == "large":
        assert hits["model_hits"] > hits["popularity_hits"]


def test_candidate_pruning_matches_brute_force_scores(spark, typical_landing):
    artist_by_song = {}
    songs_by_user = defaultdict(set)
    for userid, song, artist, ts in fetch_reference_rows(
        typical_landing, "join_plays_catalog", "userid, song_id, artist, ts"
    ):
        if ts < CUTOFF and song is not None:
            songs_by_user[userid].add(song)
            artist_by_song[song] = min(artist, artist_by_song.get(song, artist))
    song_counts = Counter(song for songs in songs_by_user.values() for song in songs)
    artist_counts = Counter(artist_by_song[song] for song in song_counts.elements())

    expected, prior = [], recommendations.PRIOR_SONGS
    for userid, played in songs_by_user.items():
        user_artist_counts = Counter(artist_by_song[song] for song in played)
        affinity = {
            artist: (user_artist_counts[artist] + prior * n / song_counts.total()) / n
            for artist, n in artist_counts.items()
        }
        scores = (
            affinity[artist_by_song[song]] * song_counts[song] / (len(played) + prior)
            for song in song_counts.keys() - played
        )
        expected += [
            (userid, *ranked)
            for ranked in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]
    assert_same_rows(
        queries.recommend_songs(spark, typical_landing).drop("song_id"), expected
    )


def test_segments(spark, kind, landing):
    daypart_counts = defaultdict(lambda: np.zeros(6))
    for userid, hour in fetch_reference_rows(
        landing, "plays", "userid, hour(start_time)"
    ):
        daypart_counts[userid][hour // 4] += 1
    rows = queries.listener_segments(spark, landing).collect()
    expected = [
        (userid, *(counts / counts.sum()).tolist())
        for userid, counts in daypart_counts.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row.segment for row in rows} <= {0, 1, 2, 3}
    if kind == "large":
        points = np.array([row[1:-1] for row in rows])
        segments = np.array([row.segment for row in rows])
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_forecast(spark, kind, landing):
    hourly_plays = Counter(
        (ts - CUTOFF) // HOUR_MS
        for (ts,) in fetch_reference_rows(landing, "plays", "ts")
    )
    rows = queries.forecast_hourly_plays(spark, landing).collect()
    expected = [
        (datetime(2019, 3, 1) + timedelta(hours=hour), hourly_plays[hour])
        for hour in range(672)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row.forecast < math.inf for row in rows)
    if kind == "large":
        baseline = sum(hourly_plays[hour] for hour in range(-672, 0)) / 672
        squared_error = sum((row.actual - row.forecast) ** 2 for row in rows)
        assert squared_error <= 0.7 * sum((row.actual - baseline) ** 2 for row in rows)


@pytest.mark.parametrize(
    "predict",
    [
        lambda log_df, _: churn.predict_churn(log_df, CUTOFF).rows.drop("churned"),
        lambda log_df, _: forecast.forecast_hourly_plays(
            extract_plays(log_df), CUTOFF
        ).rows.drop("actual"),
        lambda log_df, catalog_df: recommendations.recommend_songs(
            extract_plays(log_df), catalog_df, CUTOFF
        ).rows,
    ],
    ids=["churn", "forecast", "recommendations"],
)
def test_events_after_cutoff_do_not_leak_into_predictions(spark, odd_landing, predict):
    log_df = read_landed_log(spark, odd_landing)
    catalog_df = read_landed_catalog(spark, odd_landing)
    assert_same_rows(
        predict(log_df.where(col("ts") < CUTOFF), catalog_df),
        predict(log_df, catalog_df),
    )


def test_skip_probability_is_independent_of_label_and_future_plays(spark, odd_landing):
    def predict_at_cutoff(plays_df):
        return (
            skips.predict_skips(plays_df, CUTOFF)
            .rows.where(col("ts") == CUTOFF)
            .drop("skipped")
            .collect()
        )

    plays_df = read_landed_plays(spark, odd_landing)
    shifted_df = plays_df.withColumn(
        "ts", when(col("ts") > CUTOFF, col("ts") + DAY_MS).otherwise(col("ts"))
    )
    expected = predict_at_cutoff(plays_df)
    assert expected
    assert_same_rows(predict_at_cutoff(shifted_df), expected)


def test_auc_is_exact_for_tiny_probabilities_and_ties(spark):
    def compute_auc(rows):
        return learning.area_under_roc(
            spark.createDataFrame(rows, "chance double, label boolean"),
            "chance",
            "label",
        )

    assert compute_auc([(i * 1e-12, i >= 40) for i in range(100)]) == 1
    assert (
        compute_auc([(0.1, False), (0.2, False), (0.2, True), (0.3, True)]) == 3.5 / 4
    )
    assert compute_auc([(0.5, True)]) is None


def test_logistic_regression_fits_features_at_full_precision(spark):
    train_df = spark.range(200).selectExpr("id / 10000 AS x", "id >= 100 AS outcome")
    scored_df = train_df.withColumn(
        "chance", learning.fit_logistic_regression(train_df, [train_df.x], "outcome")
    )
    assert scored_df.where("(chance > 0.5) != outcome").isEmpty()
