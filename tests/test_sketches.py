"""Tests for sketch error bounds and deterministic account-level sampling."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, make_timestamp_ntz, sqrt, when

from playmart.functions.clock import DEFAULT_ZONE
from playmart.sketches import estimates, queries, sampling
from tests.comparing import assert_same_rows, fetch_reference_rows, run_duckdb_query


@pytest.fixture(params=["large", "odd", "empty"])
def landing(request):
    return request.getfixturevalue(f"{request.param}_landing")


def test_approx_artist_listeners_within_error_bounds(spark, landing):
    listener_plays = defaultdict(Counter)
    for artist, month, userid in fetch_reference_rows(
        landing, "plays", "artist, strftime(start_time, '%Y-%m'), userid"
    ):
        for period in (month, "all") if artist is not None else ():
            listener_plays[artist, period][userid] += 1
    rows = queries.approx_artist_listeners(spark, landing).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, counts.total()) for key, counts in listener_plays.items()],
    )
    for row in rows:
        assert row.listeners == pytest.approx(
            len(listener_plays[row.artist, row.period]), rel=0.05, abs=2
        )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    month = make_timestamp_ntz(
        lit(2019), floor(col("id") / 200_000) + 1, *map(lit, (1, 0, 0, 0))
    )
    plays_df = spark.range(400_000).select(lit("Band"), col("id") % 300_000, month)
    sketches_df = estimates.audience_sketches(
        plays_df.toDF("artist", "userid", "start_time")
    )
    assert all(len(row.audience) < 20_000 for row in sketches_df.collect())
    listeners_by_period = dict(
        estimates.estimate_audiences(sketches_df)
        .select("period", "listeners")
        .collect()
    )
    assert listeners_by_period == pytest.approx(
        {"2019-01": 200_000, "2019-02": 200_000, "all": 300_000}, rel=0.03
    )


def assert_heavy_hitters_within_bounds(rows, plays):
    def make_song_key(artist, song, length):
        return artist, song, None if length is None else str(length + 0.0)

    exact_counts = Counter(make_song_key(*play) for play in plays)
    rows_by_song = {make_song_key(*row[:3]): row for row in rows}
    total_plays = exact_counts.total()
    assert len(rows_by_song) == len(rows)
    assert {
        song for song, count in exact_counts.items() if count >= total_plays / 1000
    } <= rows_by_song.keys()
    for song, row in rows_by_song.items():
        assert row.total_plays == total_plays
        assert (
            abs(row.estimated_plays - exact_counts[song])
            <= total_plays / 2000
            <= exact_counts[song]
        )


def test_approx_heavy_songs_within_error_bounds(spark, landing):
    plays = fetch_reference_rows(landing, "plays", "artist, song, length")
    assert_heavy_hitters_within_bounds(
        queries.approx_heavy_songs(spark, landing).collect(), plays
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    song_id = when(col("id") % 3 == 0, floor(sqrt(col("id") / 3))).otherwise(-col("id"))
    plays_df = spark.range(300_000, numPartitions=6).select(
        lit("Band"), song_id.cast("string"), lit(1.0)
    )
    plays_df = plays_df.toDF("artist", "song", "length")
    rows = estimates.find_heavy_hitter_songs(plays_df).collect()
    assert len(rows) > 100
    assert_heavy_hitters_within_bounds(rows, plays_df.collect())


def test_sample_contains_full_history_for_ten_percent_of_accounts(spark, landing):
    rows = queries.sample_listeners(spark, landing).collect()
    event_counts = run_duckdb_query(
        landing,
        "SELECT userid, count(*) FROM activity_log WHERE userid <> '' GROUP BY ALL",
    ).fetchall()
    assert_same_rows([row[:2] for row in rows], event_counts)
    assert all(row.sampled_events == row.events * row.chosen for row in rows)
    assert abs(sum(row.chosen for row in rows) - len(rows) / 10) <= 1 + 1.5 * math.sqrt(
        len(rows)
    )


def test_sampling_depends_only_on_account_rate_and_seed(spark):
    def sample_ids(num_accounts, **options):
        log = spark.range(num_accounts).select(col("id").cast("string").alias("userid"))
        return {
            int(row.userid)
            for row in sampling.sample_accounts(log, **options).collect()
        }

    assert sample_ids(1000) == {
        user_id for user_id in sample_ids(2000) if user_id < 1000
    }
    assert (
        set()
        == sample_ids(1000, rate=0)
        < sample_ids(1000)
        < sample_ids(1000, rate=0.3)
        < sample_ids(1000, rate=1)
    )
    assert len(sample_ids(1000) & sample_ids(1000, seed=1)) < 30
    with pytest.raises(ValueError, match="rate"):
        sample_ids(10, rate=10)
