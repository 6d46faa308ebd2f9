"""Tests for fuzzy title matching against a brute-force, all-pairs reference. All typos are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, md5

from playmart.matching import queries, typos
from tests.comparing import assert_same_rows, fetch_reference_rows, run_duckdb_query
from tests.made_up import event, record, write_landing


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def suggestions_by_brute_force(landing):
    catalog = run_duckdb_query(
        landing, "SELECT artist_name, title, song_id FROM song_catalog"
    ).fetchall()
    catalog_keys = {(artist, title) for artist, title, _ in catalog}
    for (artist, song), play_count in Counter(
        fetch_reference_rows(landing, "plays", "artist, song")
    ).items():
        if artist is None or (artist, song) in catalog_keys:
            continue
        candidates = [
            (edit_distance(song.lower(), title.lower()), song_id, title)
            for artist_name, title, song_id in catalog
            if artist_name == artist and None not in (title, song_id)
        ]
        distance, song_id, title = min(candidates, default=(3, None, None))
        if distance <= 2:
            yield artist, song, song_id, title, distance, play_count


@pytest.fixture
def crowded_landing(tmp_path):
    """Write landing data for one artist with near-duplicate titles, most of which share substrings."""
    rng = random.Random(3)

    def generate_title():
        prefix = rng.choice(["", "Ep ", "Ep ", "x" * 40])
        return prefix + "".join(rng.choices("abÉé\U0001f3b5", k=rng.randint(0, 6)))

    def inject_typo(text):
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", "z"])
            + text[position + rng.randint(0, 1) :]
        )

    catalog = [
        record(title=generate_title(), song_id=f"S{rng.randrange(300)}")
        for _ in range(800)
    ]
    log = [event(song=inject_typo(generate_title())) for _ in range(150)]
    return write_landing(tmp_path, song_catalog=catalog, activity_log=log)


@pytest.mark.parametrize("kind", ["typical", "odd", "crowded", "empty"])
def test_suggestions_match_brute_force(spark, large_tables, request, kind):
    landing = request.getfixturevalue(f"{kind}_landing")
    expected = list(suggestions_by_brute_force(landing))
    assert expected or kind == "empty"
    assert_same_rows(queries.fuzzy_title_match(spark, landing), expected)


def test_candidate_pairs_are_bounded_for_titles_with_common_prefix(spark):
    base_df = spark.range(3000).select(
        lit("Band"), concat(lit("Part "), md5(col("id").cast("string"))[1:10])
    )
    titles_df = base_df.toDF("artist", "title")
    songs_df = titles_df.select("artist", concat("title", lit("?")).alias("song"))
    pairs_df = (
        typos.generate_candidate_pairs(songs_df, titles_df, 2)
        .select("song", "title")
        .distinct()
    )
    assert 3000 <= pairs_df.count() < 4 * 3000


def test_candidate_pairs_are_bounded_for_very_short_titles(spark):
    def create_titles_df(column, start_codepoint):
        return spark.createDataFrame(
            [("Band", chr(start_codepoint + n) * 2) for n in range(1000)],
            ["artist", column],
        )

    pairs_df = typos.generate_candidate_pairs(
        create_titles_df("song", 0x4E00), create_titles_df("title", 0x6000), 2
    )
    assert 1000 <= pairs_df.count() < 4 * 1000
