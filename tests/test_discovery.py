"""Test graph jobs against brute-force results or synthetic input with a known structure."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from playmart.discovery import queries, similarity
from playmart.operators import tiles
from playmart.operators.communities import detect_communities
from playmart.operators.components import connected_components
from playmart.operators.pagerank import pagerank
from playmart.plans.landed import read_landed_plays
from playmart.sources.workspace import get_shared_root
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    data_files,
    fetch_reference_rows,
)
from tests.made_up import MINUTE_MS, event, record, write_landing
from tests.measuring import shuffled

GENRES = "abcd"


def session(session_id, artists):
    return [
        event(sessionid=session_id, artist=artist, ts=position * MINUTE_MS)
        for position, artist in enumerate(artists)
    ]


@pytest.fixture(scope="module")
def genre_landing(tmp_path_factory):
    """Write landing data with one song per artist and artist names prefixed by genre. Sessions mostly stay
    in one genre, but any may play the popular artist "star". Includes a few edge-case rows.
    """
    rng = random.Random(5)
    artists = [f"{genre}{i}" for genre in GENRES for i in range(25)]
    log = []
    for session_id in range(400):
        genre_artists = [
            artist for artist in artists if artist[0] == GENRES[session_id % 4]
        ]
        log += session(
            session_id, rng.choices(genre_artists * 30 + artists + ["star"] * 100, k=10)
        )
    log += [
        *session(-1, ["loner", "loner", None]),
        event(sessionid=None, artist="star"),
        *log[:20],
    ]
    catalog = [
        record(artist_name=artist, song_id=artist)
        for artist in [*artists, "star", "star", "loner", None]
    ]
    return write_landing(
        tmp_path_factory.mktemp("genres"), activity_log=log, song_catalog=catalog
    )


@pytest.mark.parametrize("short_session", [0, 6])
def test_similar_artists_matches_sql_with_long_sessions(
    spark, large_tables, tmp_path, monkeypatch, short_session
):
    monkeypatch.setattr(tiles, "TILE_SIDE", 50)
    rng = random.Random(short_session)
    artists = [f"artist {i}" for i in range(300)]
    session_artists = [artists, artists[:250], artists[100:], *[artists[200:240]] * 3]
    session_artists += [
        rng.sample(artists[:150], rng.choice([2, 3, 5, 9, 30])) for _ in range(60)
    ]
    landing_dir = write_landing(
        tmp_path,
        activity_log=[
            play for item in enumerate(session_artists) for play in session(*item)
        ],
    )
    result_df = similarity.similar_artists(
        read_landed_plays(spark, landing_dir), short_session=short_session
    )
    assert_matches_reference_sql(result_df, landing_dir, "similar_artists")


def test_top_artists_of_huge_session_are_bounded_despite_other_long_sessions(spark):
    artists_df = spark.range(4000).select(
        col("id").alias("artist"), lit("1").alias("userid")
    )
    huge_session_df = artists_df.withColumns(
        {"sessionid": lit(-1), "artists": lit(4000)}
    )
    long_sessions_df = artists_df.withColumns(
        {"sessionid": col("artist") % 20, "artists": lit(200)}
    )
    top_artists_df = similarity.top_artists_per_session(
        huge_session_df.union(long_sessions_df),
        artists_df.select("artist", lit(2).alias("sessions")),
        10,
    )
    assert top_artists_df.where("sessionid = -1").count() == 11


def test_long_sessions_of_unrelated_artists_do_not_materialize_pairs(spark, tmp_path):
    def count_materialized_rows(num_artists):
        rng = random.Random(0)
        shared_root = Path(get_shared_root(spark))
        log = [
            play
            for n in range(12)
            for play in session(
                n, map(str, rng.sample(range(num_artists), num_artists // 2))
            )
        ]
        landing_dir = write_landing(tmp_path / str(num_artists), activity_log=log)
        files_before = data_files(shared_root)
        assert_matches_reference_sql(
            queries.similar_artists(spark, landing_dir), landing_dir, "similar_artists"
        )
        return sum(
            pq.read_metadata(shared_root / file).num_rows
            for file in data_files(shared_root).keys() - files_before
        )

    assert count_materialized_rows(1000) < 2.2 * count_materialized_rows(500)


@pytest.mark.parametrize("count", [1, 7, 700])
def test_nearby_artists_handles_dense_clusters_poles_and_antimeridian(
    spark, large_tables, tmp_path, count
):
    rng = random.Random(count)
    location_generators = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (48 + rng.random() / 5000, 11 + rng.random() / 5000),
        lambda: (rng.choice([90, -90, 89.9999]), rng.uniform(-180, 180)),
        lambda: (rng.random(), rng.choice([-1, 1]) * (180 - rng.random() / 100)),
        lambda: (rng.choice([0.0, -0.0]), 0.0),
    ]
    locations = [rng.choice(location_generators)() for _ in range(count)]
    catalog = [
        record(artist_id=str(n), artist_latitude=lat, artist_longitude=lon)
        for n, (lat, lon) in enumerate(locations)
    ]
    landing_dir = write_landing(tmp_path, song_catalog=catalog)
    assert_matches_reference_sql(
        queries.nearby_artists(spark, landing_dir), landing_dir, "nearby_artists"
    )


def pagerank_by_brute_force(landing_dir, iterations):
    transitions = fetch_reference_rows(
        landing_dir, "neighbouring_plays", "artist, next_artist"
    )
    edges = Counter(
        (source, target)
        for source, target in transitions
        if target not in (None, source)
    )
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges[source, target] for target in nodes] for source in nodes]
    )
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            out_weights / out_weights.sum(axis=1, keepdims=True)
        )
    return zip(
        nodes,
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
        scores.tolist(),
    )


def test_pagerank_checkpoints_do_not_accumulate_across_iterations(spark):
    edges_df = spark.createDataFrame(
        [(1, 2, 1), (2, 3, 1)], "source int, target int, weight int"
    )

    def count_leftover_dirs(iterations):
        count_before = len(list(Path(get_shared_root(spark)).iterdir()))
        pagerank(edges_df, iterations).collect()
        return len(list(Path(get_shared_root(spark)).iterdir())) - count_before

    assert count_leftover_dirs(1) == count_leftover_dirs(5)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(400), 400)
    chain = nodes[:200]
    ring = nodes[200:250]
    star = nodes[250:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], node) for node in star),
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(pa.table([*zip(*edges)], ["source", "target"]))
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node > min(component)
    ]
    assert_same_rows(components_df, expected)


def test_two_dense_genres_form_two_communities(spark):
    genre = np.arange(1000) // 500
    weights = np.triu(
        np.random.default_rng(0).poisson(np.where(genre[:, None] == genre, 50, 0.01)), 1
    )
    weights += weights.T
    edges = pa.table(
        [*np.nonzero(weights), weights[weights > 0]], ["node", "neighbour", "weight"]
    )
    assignments = detect_communities(spark.createDataFrame(edges)).collect()
    assert len(assignments) == 1000
    assert (
        len({row.community for row in assignments})
        == len({(genre[row.node], row.community) for row in assignments})
        == 2
    )


def test_additional_sweeps_do_not_shuffle_edges(spark, large_tables):
    pairs_df = spark.range(200 * 200).selectExpr(
        "id div 200 AS node", "id % 200 AS neighbour"
    )
    edges_df = pairs_df.where("node != neighbour").withColumn(
        "weight", expr("1 + pmod(hash(node * neighbour), 1000)")
    )

    def count_shuffled_rows(sweeps):
        with shuffled(spark) as metrics, pytest.raises(
            RuntimeError, match="not settled"
        ):
            detect_communities(edges_df, max_sweeps=sweeps)
        return metrics["rows"]

    assert 0 < count_shuffled_rows(2) - count_shuffled_rows(1) < edges_df.count() / 10
