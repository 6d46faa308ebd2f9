"""Tests that streaming jobs match batch results on the edge-case log across micro-batches and injected failures."""

from collections import Counter
from datetime import date
from functools import partial
from os import utime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.plans import load, star
from playmart.plans.events import extract_plays
from playmart.plans.landed import read_landed_catalog
from playmart.sources import json_feed
from playmart.sources.landing import stream_landed
from playmart.sources.layers import open_table
from playmart.sources.tables import StoredTable
from playmart.streaming import appends, counts, listeners, queries
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    data_files,
    fetch_reference_rows,
    list_partition_folders,
)
from tests.interrupting import run_with_injected_failure
from tests.made_up import (
    MINUTE_MS,
    at,
    create_catalog_df,
    event,
    make_event_json,
    create_log_df,
    record,
    write_lines,
)


@pytest.fixture
def feed_through(spark, tmp_path, odd_landing):
    """Return a helper that feeds landing tables to a stream in batches, restarting the query for each one.
    On the second batch, it injects one failure for each write count in ``failure_points``.
    """

    def run_in_batches(
        start_query, layout, failure_points, source_tables=("activity_log",)
    ):
        table = open_table(spark, tmp_path / "out", layout)
        source_dir = tmp_path / "activity_log.parquet"
        source_dir.mkdir()

        def process_available():
            start_query(
                stream_landed(spark, tmp_path, "activity_log"), table
            ).awaitTermination()

        logs = (
            pq.read_table(f"{odd_landing}/{name}.parquet") for name in source_tables
        )
        batches = [
            log.slice(offset, 600) for log in logs for offset in range(0, len(log), 600)
        ]
        for batch_index, batch in enumerate(batches):
            pq.write_table(batch, source_dir / f"{batch_index}.parquet")
            for after_writes in failure_points if batch_index == 1 else ():
                assert run_with_injected_failure(process_available, after_writes)
            process_available()
        return table

    return run_in_batches


def wrap_plays_job(job):
    return lambda log, table: job(extract_plays(log), table)


def test_streamed_facts_match_reference_with_contiguous_ids(
    spark, feed_through, odd_landing
):
    catalog = read_landed_catalog(spark, odd_landing)
    table = feed_through(
        lambda log, table: appends.append_facts(log, catalog, table),
        star.SONGPLAYS,
        [2, 2],
    )
    expected = fetch_reference_rows(
        odd_landing, "fact_songplays", "* EXCLUDE (songplay_id)"
    )
    assert_same_rows(table.read().drop("songplay_id"), expected)
    assert_same_rows(
        table.read().select("songplay_id"), spark.range(1, len(expected) + 1)
    )


def test_deduplicated_events_match_reference(feed_through, odd_landing):
    table = feed_through(
        appends.drop_repeats,
        appends.UNIQUE_EVENTS,
        [1],
        ("activity_log", "activity_batch"),
    )
    assert_matches_reference_sql(
        table.read().drop("digest", "week"), odd_landing, "stream_dedupe_events"
    )


def test_current_listeners_match_reference(feed_through, odd_landing):
    table = feed_through(
        wrap_plays_job(listeners.track_listeners), listeners.LISTENERS, [1, 2]
    )
    assert_matches_reference_sql(table.read(), odd_landing, "stream_current_users")


def test_activity_intervals_match_reference(feed_through, odd_landing):
    table = feed_through(
        wrap_plays_job(listeners.track_stretches), listeners.ACTIVITY_INTERVALS, [1, 3]
    )
    assert_matches_reference_sql(
        table.read().drop("week"), odd_landing, "stream_listening_sessions"
    )


def test_trending_songs_match_reference(feed_through, odd_landing):
    table = feed_through(
        wrap_plays_job(counts.rank_trending), counts.TRENDING_SONGS, [1, 2, 2]
    )
    assert_matches_reference_sql(
        table.read().drop("week"), odd_landing, "stream_trending_songs"
    )


def test_hourly_counts_route_excluded_late_plays_to_separate_table(
    spark, feed_through, odd_landing
):
    table = feed_through(wrap_plays_job(counts.count_hourly), counts.HOURLY_PLAYS, [3])
    assert_matches_reference_sql(
        table.read().drop("week"), odd_landing, "stream_hourly_plays"
    )
    plays = fetch_reference_rows(
        odd_landing, "plays", "ts, userid, file_date - epoch_ms(ts)::DATE"
    )
    late_plays = [(ts, userid) for ts, userid, days_late in plays if days_late > 7]
    assert late_plays
    assert_same_rows(
        StoredTable(spark, table.root, counts.TOO_LATE_PLAYS)
        .read()
        .select("ts", "userid"),
        late_plays,
    )


@pytest.mark.parametrize("kind", ["typical", "empty"])
def test_streamed_facts_match_batch_facts_except_for_ids(spark, request, kind):
    landing = request.getfixturevalue(f"{kind}_landing")
    rows = queries.stream_songplays(spark, landing).collect()
    assert_same_rows(
        [row[1:] for row in rows],
        fetch_reference_rows(landing, "fact_songplays", "* EXCLUDE (songplay_id)"),
    )
    assert len({row.songplay_id for row in rows} - {None}) == len(rows)


def test_ingests_each_file_once_despite_old_mtime_or_batch_replay(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "out", appends.PLAYS)

    def process_available():
        appends.ingest_plays(
            json_feed.stream_log(spark, tmp_path), table
        ).awaitTermination()

    # The malformed line is synthetic.
    write_lines(
        tmp_path / "log_data/2018/11/a.json",
        make_event_json(),
        "{broken",
        make_event_json(page="Home"),
    )
    process_available()
    for commit_file in (tmp_path / "out/_plays.parquet.progress/commits").iterdir():
        commit_file.unlink()
    write_lines(
        tmp_path / "log_data/2018/12/a.json",
        make_event_json(),
        make_event_json(ts=at("2018-10-20 12:00")),
    )
    utime(tmp_path / "log_data/2018/12/a.json", (10**9, 10**9))
    process_available()
    assert Counter(row.month for row in table.read().collect()) == {10: 1, 11: 2}
    assert list_partition_folders(table.path) == {
        "year=2018/month=10",
        "year=2018/month=11",
    }

    committed_part = next(Path(table.path, "year=2018/month=10").glob("*.parquet"))
    committed_part.with_name("part-uncommitted.parquet").write_bytes(
        committed_part.read_bytes()
    )
    assert [load.read_month(table, 2018, month).count() for month in (9, 10, 11)] == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("job", "layout", "windows"),
    [
        (listeners.track_listeners, listeners.LISTENERS, 1),
        (counts.count_hourly, counts.HOURLY_PLAYS, 1),
        (counts.rank_trending, counts.TRENDING_SONGS, 4),
    ],
)
def test_single_play_batch_does_not_rewrite_existing_state(
    spark, tmp_path, job, layout, windows
):
    table = open_table(spark, tmp_path / "out", layout)

    def process_batch(events):
        create_log_df(spark, events).write.parquet(
            str(tmp_path / "activity_log.parquet"), mode="append"
        )
        job(
            extract_plays(stream_landed(spark, tmp_path, "activity_log")), table
        ).awaitTermination()
        return data_files(table.root)

    initial_files = process_batch(
        [event(userid=str(i), song=f"Tune {i}") for i in range(1000)]
    )
    written_files = dict(
        process_batch([event(userid="0", song="Tune 0")]).items()
        - initial_files.items()
    )
    assert (
        sum(pq.read_metadata(Path(table.root, file)).num_rows for file in written_files)
        <= 1 + 20 * windows
    )
    assert table.read().where("plays IN (2, 1001)").count() == windows


def test_running_stream_continues_id_sequence_of_batch_loaded_table(spark, tmp_path):
    catalog = create_catalog_df(spark, [record()])
    log = create_log_df(spark, [event()])
    table = load.write_tables(spark, tmp_path, ["songplays"], catalog=catalog, log=log)[
        "songplays"
    ]
    write_lines(tmp_path / "log_data/2018/11/a.json", make_event_json(userid="2"))
    query = appends.append_facts(
        json_feed.stream_log(spark, tmp_path), catalog, table, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        table.read().select("songplay_id", "user_id"), [(1, "1"), (2, "2")]
    )


def test_late_play_merges_intervals_across_weeks_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path / "out", listeners.ACTIVITY_INTERVALS)
    week_start_ts = at("2018-11-12 00:00")
    october_ts = at("2018-10-01 12:00")
    before_ts = week_start_ts - 30 * MINUTE_MS
    after_ts = week_start_ts + 30 * MINUTE_MS

    def process_batch(name, *timestamps):
        write_lines(
            tmp_path / f"log_data/2018/11/{name}.json",
            *(make_event_json(ts=ts) for ts in timestamps),
        )
        listeners.track_stretches(
            extract_plays(json_feed.stream_log(spark, tmp_path)), table
        ).awaitTermination()
        return table.read().select("first_ts", "last_ts", "plays")

    list_october_files = partial(
        data_files, f"{table.path}/{table.layout.folder(date(2018, 10, 1))}"
    )
    assert process_batch("a", october_ts, before_ts, after_ts).count() == 3
    october_files = list_october_files()
    assert_same_rows(
        process_batch("b", week_start_ts),
        [(october_ts, october_ts, 1), (before_ts, after_ts, 3)],
    )
    assert october_files and list_october_files() == october_files
