"""Tests for building the denormalized wide table from dimensions that are too large to broadcast."""

from playmart.reports.wide import write_wide_table
from tests.comparing import assert_same_rows, data_files
from tests.measuring import shuffled


def test_wide_table_shuffles_facts_once_and_writes_few_files(
    spark, large_tables, tmp_path
):
    num_facts = 20_000
    songplays = spark.range(1, num_facts + 1).selectExpr(
        "id AS songplay_id",
        "TIMESTAMP_NTZ '2019-01-01 00:00:00' + INTERVAL '6' MINUTE * id AS start_time",
        "string(nullif(id % 4, 0)) AS user_id",
        "'free' AS level",
        "string(id % 5) AS song_id",
        "string(id % 2) AS artist_id",
    )
    base_dim = spark.range(6).selectExpr("string(id % 3) AS key", "string(id) AS text")
    songs = base_dim.selectExpr("key AS song_id", "text AS title", "2000 AS year")
    artists = base_dim.selectExpr(
        "key AS artist_id", "text AS name", "text AS location"
    )
    users = base_dim.selectExpr(
        "key AS user_id", "text AS last_name", "text AS first_name", "text AS gender"
    )
    with shuffled(spark) as shuffle_metrics:
        table = write_wide_table(tmp_path, songplays, songs, artists, users)

    titles = ["0", "1", "2", None, None]
    last_names = [None, "1", "2", None]
    expected = [
        (i, titles[i % 5], str(i % 2), last_names[i % 4])
        for i in range(1, num_facts + 1)
    ]
    assert_same_rows(
        table.read().select("songplay_id", "title", "artist_name", "last_name"),
        expected,
    )
    assert num_facts <= shuffle_metrics["rows"] < 1.1 * num_facts
    assert len(data_files(table.path)) <= 6
