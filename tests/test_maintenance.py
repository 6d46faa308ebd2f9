"""Tests for table maintenance: preservation of unaffected data, idempotency and failure recovery."""

import random
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha2

from playmart.maintenance import compaction, erasure, facts, queries, upserts
from playmart.maintenance.late_songs import LateSongs
from playmart.maintenance.level_history import LevelHistory
from playmart.plans import load, star
from playmart.plans.events import extract_plays
from playmart.sources.layers import LayeredTable
from playmart.sources.tables import StoredTable
from tests.comparing import (
    assert_same_rows,
    data_files,
    fetch_reference_rows,
    run_duckdb_query,
)
from tests.interrupting import (
    Interruption,
    run_with_injected_failure,
    run_with_failures,
)
from tests.made_up import at, create_catalog_df, event, create_log_df, record
from tests.measuring import shuffled

JANUARY, FEBRUARY, MARCH = (
    event(ts=at(f"2019-0{month}-15 12:00")) for month in (1, 2, 3)
)


@pytest.fixture
def catalog(spark):
    return create_catalog_df(spark, [record()])


@pytest.fixture
def stored_facts(spark, tmp_path, catalog):
    def write_facts(*events):
        log_df = create_log_df(spark, events)
        return load.write_tables(
            spark, tmp_path, ["songplays"], catalog=catalog, log=log_df
        )["songplays"]

    return write_facts


def read_ids_and_months(table):
    return table.read().select("songplay_id", "month")


def test_append_skips_redelivered_events_and_recovers_from_failures(
    spark, stored_facts, catalog
):
    redelivered_event = {**FEBRUARY, "gender": None}
    table = stored_facts(redelivered_event)
    history_df = create_log_df(spark, [redelivered_event])
    batch_df = create_log_df(
        spark,
        [MARCH, MARCH, {**redelivered_event, "file_date": date(2019, 4, 1)}, FEBRUARY],
    )
    run_with_failures(
        lambda: facts.append_delivery(table, "first", batch_df, history_df, catalog)
    )
    assert_same_rows(read_ids_and_months(table), [(1, 2), (2, 2), (3, 3), (4, 3)])

    files_before = data_files(table.path)
    facts.append_delivery(table, "first", batch_df, history_df, catalog)
    assert data_files(table.path) == files_before
    facts.append_delivery(
        table,
        "second",
        create_log_df(spark, [JANUARY, MARCH]),
        history_df.union(batch_df),
        catalog,
    )
    assert_same_rows(read_ids_and_months(table).where("songplay_id > 4"), [(5, 1)])


def test_retry_completes_partial_append_with_same_ids(spark, stored_facts, catalog):
    table = stored_facts(JANUARY)
    plays_df = extract_plays(create_log_df(spark, [FEBRUARY, MARCH]))
    original_write = table.write

    def write_march_then_fail(df, *args, **kwargs):
        original_write(df.where("month = 3"), *args, **kwargs)
        raise Interruption

    with patch.object(table, "write", write_march_then_fail), pytest.raises(
        Interruption
    ):
        facts.append_plays(table, "delivery", plays_df, catalog)
    with pytest.raises(ValueError, match="was interrupted"):
        facts.append_plays(table, "delivery", plays_df.limit(1), catalog)
    facts.append_plays(table, "delivery", plays_df, catalog)
    assert_same_rows(read_ids_and_months(table), [(1, 1), (2, 2), (3, 3)])


def test_batch_spanning_many_months_is_deduplicated_against_history(
    spark, stored_facts, catalog
):
    table = stored_facts(JANUARY)
    history_df = create_log_df(
        spark, [event(ts=at(f"{year}-06-01 00:00")) for year in range(1950, 2010)]
    )
    facts.append_delivery(
        table,
        "scattered",
        history_df.union(create_log_df(spark, [MARCH])),
        history_df,
        catalog,
    )
    assert_same_rows(read_ids_and_months(table), [(1, 1), (2, 3)])


def test_detects_stale_months_without_shuffling_string_columns(
    spark, stored_facts, catalog, large_tables
):
    # The long user agents are synthetic, and random so that shuffle compression cannot hide their size.
    plays = [
        MARCH | {"useragent": random.Random(seed).randbytes(2000).hex()}
        for seed in range(100)
    ]
    table = stored_facts(*plays, MARCH | {"location": "x", "useragent": None})
    late_events = [
        MARCH | {"location": None, "useragent": "x"},
        plays[0] | {"iteminsession": 999},
    ]
    with shuffled(spark) as shuffle_metrics:
        report = facts.stale_months(
            table, create_log_df(spark, plays * 2 + late_events), catalog
        ).collect()
    assert_same_rows(report, [(2019, 3, 101, 102, 2, 1)])
    assert shuffle_metrics["bytes"] < 100_000


def test_reload_preserves_adjacent_month_rows_in_shared_partitions(
    spark, stored_facts, catalog
):
    boundary_times = [
        "2019-02-28 23:59:59.999",
        "2019-03-01 00:00",
        "2019-03-31 23:59:59.999",
        "2019-04-01 00:00",
    ]
    events = [
        event(ts=at(time), sessionid=session_id)
        for session_id, time in enumerate(boundary_times, 10)
    ]
    table = stored_facts(JANUARY, *events, events[1])
    january_files = data_files(Path(table.path, "year=2019/month=1"))
    log_df = create_log_df(spark, [JANUARY, *events, events[1], MARCH])

    def get_staleness_report():
        return facts.stale_months(table, log_df, catalog).select(
            "month", "missing_facts", "surplus_facts"
        )

    assert_same_rows(
        get_staleness_report(), [(1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 0, 0)]
    )
    run_with_failures(lambda: facts.reload_month(table, log_df, catalog, 2019, 3))
    assert_same_rows(get_staleness_report(), [(month, 0, 0) for month in (1, 2, 3, 4)])
    ids_by_session = dict(
        table.read().select("session_id", "songplay_id").where("month > 1").collect()
    )
    assert (ids_by_session.pop(10), ids_by_session.pop(13)) == (2, 6)
    assert len(set(ids_by_session.values())) == 3 and min(ids_by_session.values()) > 6
    assert data_files(Path(table.path, "year=2019/month=1")) == january_files


@pytest.mark.parametrize("kind", ["typical", "odd", "empty"])
def test_reloaded_facts_match_reference_sql(spark, request, kind):
    landing = request.getfixturevalue(f"{kind}_landing")
    rows = queries.reload_log_month(spark, landing).collect()
    assert_same_rows(
        [row[1:] for row in rows], fetch_reference_rows(landing, "reloaded_facts")
    )
    assert len({row.songplay_id for row in rows} - {None}) == len(rows)


@pytest.mark.parametrize("writes", [1, 3, 5])
def test_plays_of_late_songs_are_recovered_once_and_unmatched_plays_stay_pending(
    spark, tmp_path, catalog, writes
):
    late_songs = LateSongs(spark, tmp_path)
    late_songs.hold(
        extract_plays(
            create_log_df(
                spark, [event(song=song) for song in ("Tune", "B", "B", "C", "Never")]
            )
        ),
        catalog,
    )
    first_df, second_df = (
        create_catalog_df(spark, [record(title=title, song_id=title)] * 2)
        for title in "BC"
    )
    assert run_with_injected_failure(lambda: late_songs.release(first_df), writes)
    for batch_df in (first_df, second_df, first_df):
        late_songs.release(batch_df)
    assert_same_rows(
        late_songs.recovered.read().select("song_id"), [("B",), ("B",), ("C",)]
    )
    assert_same_rows(late_songs.waiting.read().select("song"), [("Never",)])


def test_upsert_ignores_older_versions_and_is_idempotent(spark, tmp_path):
    def create_versions_df(*plays):
        events = [
            event(userid=user_id, ts=ts, level=level) for user_id, ts, level in plays
        ]
        return upserts.user_versions(extract_plays(create_log_df(spark, events)))

    upserts.CURRENT_USERS.store(
        tmp_path, create_versions_df(("1", 10, "free"), ("2", 10, "free"))
    )
    batch_df = create_versions_df(("1", 5, "paid"), ("2", 20, None), ("3", 1, "paid"))
    merged_df, rerun_df = (
        upserts.CURRENT_USERS.merge(tmp_path, batch_df) for _ in range(2)
    )
    expected = [
        ("1", "free", "unchanged"),
        ("2", None, "updated"),
        ("3", "paid", "inserted"),
    ]
    assert_same_rows(merged_df.select("user_id", "level", "outcome"), expected)
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(
        LayeredTable(spark, tmp_path, upserts.CURRENT_USERS.layout).read(),
        merged_df.drop("outcome"),
    )


def test_upsert_handles_out_of_order_catalog_batches(spark, tmp_path, catalog):
    upserts.CURRENT_SONGS.store(
        tmp_path, upserts.song_versions(catalog.drop("file_date"))
    )
    for title, day in (("Newest", 9), ("Older", 2)):
        batch_df = create_catalog_df(
            spark, [record(title=title, file_date=date(2019, 4, day))]
        )
        merged_df = upserts.CURRENT_SONGS.merge(
            tmp_path, upserts.song_versions(batch_df)
        )
    assert_same_rows(merged_df.select("title", "outcome"), [("Newest", "unchanged")])


def test_merge_writes_only_changed_accounts(spark, tmp_path):
    def count_written_rows(job):
        files_before = data_files(tmp_path)
        job()
        assert files_before.items() <= data_files(tmp_path).items()
        tables = (
            (file, pq.ParquetFile(tmp_path / file).read())
            for file in data_files(tmp_path).keys() - files_before
        )
        return Counter(
            (file.split(".")[0], user)
            for file, table in tables
            for user in table["user_id"].to_pylist()
        )

    log_df = create_log_df(spark, [event(userid=str(i)) for i in range(50)])
    batch_df = create_log_df(
        spark,
        [
            event(userid="1"),
            {**MARCH, "userid": "2"},
            event(userid="3", ts=7, level="paid"),
        ],
    )
    history = LevelHistory(spark, tmp_path)
    history.store(log_df)
    upserts.CURRENT_USERS.store(tmp_path, upserts.user_versions(extract_plays(log_df)))
    versions_df = upserts.user_versions(extract_plays(batch_df))
    assert count_written_rows(
        lambda: upserts.CURRENT_USERS.merge(tmp_path, versions_df)
    ) == {("current_users", "2"): 1}

    # Corrupt the stored month on purpose: a timestamp near the epoch must not cause the merge to scan it.
    for file in data_files(history.sightings.path):
        Path(history.sightings.path, file).write_bytes(b"unreadable")
    row_counts = count_written_rows(
        lambda: history.merge(batch_df.where("userid != '1'"))
    )
    assert row_counts == {
        ("level_history", "3"): 2,
        ("level_sightings", "2"): 1,
        ("level_sightings", "3"): 1,
    }


def test_append_start_times_deduplicates_and_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path, upserts.START_TIMES)
    upserts.write_start_times(
        table, extract_plays(create_log_df(spark, [JANUARY, JANUARY]))
    )
    batch_df = extract_plays(create_log_df(spark, [JANUARY, MARCH, MARCH]))
    assert [upserts.append_start_times(table, batch_df).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(table.read().select("month"), [(1,), (3,)])


def test_late_events_split_validity_periods_across_batches(spark, tmp_path):
    def create_level_log(**ts_by_level):
        return create_log_df(
            spark,
            [
                event(ts=ts, level=level)
                for level in ts_by_level
                for ts in ts_by_level[level]
            ],
        )

    history = LevelHistory(spark, tmp_path)
    history.store(create_level_log(free=[10, 30]))
    batch_df = create_level_log(paid=[20], free=[50])
    assert run_with_injected_failure(lambda: history.merge(batch_df), after_writes=1)
    for log_df in (batch_df, create_level_log(paid=[40, 10]), batch_df):
        history.merge(log_df)
    expected = [
        (1, "paid", 10, 30),
        (2, "free", 30, 40),
        (3, "paid", 40, 50),
        (4, "free", 50, None),
    ]
    assert_same_rows(
        history.periods.read().select("version", "level", "valid_from", "valid_to"),
        expected,
    )
    assert history.sightings.read().count() == 6


def test_erasure_removes_personal_data_from_all_files(spark, tmp_path, catalog):
    personal_data = {
        "userid": "gone",
        "lastname": "gone",
        "location": "gone",
        "useragent": "gone",
    }
    log_df = create_log_df(
        spark,
        [
            JANUARY,
            MARCH,
            {**MARCH, **personal_data},
            event(userid="gone", page="CloseAccount", ts=None),
        ],
    )
    songplays = load.write_tables(
        spark, tmp_path, ["users", "songplays"], catalog=catalog, log=log_df
    )["songplays"]
    for batch_df in (
        log_df,
        log_df.withColumns({"ts": col("ts") + 1, "level": lit("paid")}),
    ):
        upserts.CURRENT_USERS.merge(
            tmp_path, upserts.user_versions(extract_plays(batch_df))
        )
        LevelHistory(spark, tmp_path).merge(batch_df)
    january_files = data_files(Path(songplays.path, "year=2019/month=1"))

    def run_erasure():
        erasure.erase_accounts(tmp_path, erasure.closed_accounts(log_df))

    assert run_with_injected_failure(run_erasure, after_writes=2)
    run_erasure()
    assert_same_rows(
        songplays.read().select("songplay_id", "user_id"),
        [(1, "1"), (2, "1"), (3, None)],
    )
    assert not any(
        "gone" in str(pq.ParquetFile(tmp_path / file).read().to_pylist())
        for file in data_files(tmp_path)
    )
    assert data_files(Path(songplays.path, "year=2019/month=1")) == january_files


def test_erasure_causes_no_stale_months_and_persists_across_reloads_and_appends(
    spark, stored_facts, catalog
):
    erased_play = {**MARCH, "userid": "gone"}
    table = stored_facts(MARCH, erased_play)
    log_df = create_log_df(
        spark, [MARCH, erased_play, event(userid="gone", page="CloseAccount")]
    )
    erasure.erase_accounts(table.root, erasure.closed_accounts(log_df))
    assert_same_rows(
        facts.stale_months(table, log_df, catalog), [(2019, 3, 2, 2, 0, 0)]
    )
    facts.reload_month(table, log_df, catalog, 2019, 3)
    facts.append_delivery(
        table,
        "late",
        create_log_df(spark, [{**JANUARY, "userid": "gone"}]),
        log_df,
        catalog,
    )
    stored_df = table.read().select("month", "user_id", "location")
    assert_same_rows(stored_df, [(3, "1", "Town"), (3, None, None), (1, None, None)])


@pytest.mark.parametrize("kind", ["typical", "odd", "empty"])
def test_compaction_report(spark, request, kind):
    landing = request.getfixturevalue(f"{kind}_landing")
    report = queries.compact_songs_table(spark, landing).collect()
    reference_sql = """
        SELECT year, count(*), count(DISTINCT song_id), count(DISTINCT nullif(artist_id, ''))
        FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
        GROUP BY year
    """
    assert_same_rows(
        [row[:4] for row in report], run_duckdb_query(landing, reference_sql).fetchall()
    )
    assert all(
        row.files_after == 1 and row.files_before >= max(row.artists, 1)
        for row in report
    )


def test_compaction_splits_partition_exceeding_target_file_size(spark, tmp_path):
    songs = StoredTable(spark, tmp_path, star.SONGS)
    records = [record(song_id=f"S{i}", artist_id=f"A{i % 12}") for i in range(3000)]
    songs.write(
        create_catalog_df(spark, [*records, record(year=None)]).withColumn(
            "title", sha2("song_id", 256)
        )
    )
    file_counts = dict(
        compaction.compact_songs(songs, tmp_path, 60_000)
        .select("year", "files_after")
        .collect()
    )
    compacted = StoredTable(spark, tmp_path, compaction.SONGS_BY_YEAR)
    assert file_counts[None] == 1 and 3 <= file_counts[2001] <= 5
    assert (
        Counter(file.split("/")[0] for file in data_files(compacted.path))["year=2001"]
        == file_counts[2001]
    )
    assert_same_rows(compacted.read(), songs.read())
