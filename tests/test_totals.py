"""Tests for the period rollup's distinct counts and shuffle volume."""

from playmart.plans.events import extract_plays
from playmart.reports.totals import period_rollup
from tests.comparing import assert_same_rows
from tests.made_up import at, create_catalog_df, event, create_log_df, record
from tests.measuring import shuffled


def test_rollup_does_not_shuffle_listeners_and_songs_per_grouping_set(spark):
    num_listeners = 2000
    plays_df = extract_plays(
        create_log_df(spark, [event(userid=str(i)) for i in range(num_listeners)])
    )
    with shuffled(spark) as shuffle_metrics:
        rows = period_rollup(plays_df, create_catalog_df(spark, [record()])).collect()
    assert [row[-3:] for row in rows] == [(num_listeners, num_listeners, 1)] * 8
    assert shuffle_metrics["rows"] < 3 * num_listeners


def test_listener_is_counted_once_per_period_and_level(spark, large_tables):
    levels_by_day = {
        "2018-11-15": ["free", "paid", "paid"],
        "2018-12-15": ["paid"],
        "2019-12-15": ["free"],
    }
    events = [
        event(ts=at(f"{day} 20:00"), level=level)
        for day, levels in levels_by_day.items()
        for level in levels
    ]
    rows = period_rollup(
        extract_plays(create_log_df(spark, events)),
        create_catalog_df(spark, [record()]),
    ).collect()
    assert len(rows) == 7 + 7 + 5 + 3
    assert {(row.listeners, row.songs) for row in rows} == {(1, 1)}
    assert sum(row.facts for row in rows) == 8 * len(events)


def test_rollup_handles_nulls_and_duplicate_rows(spark, large_tables):
    # The out-of-range timestamp is synthetic.
    invalid_ts_event = event(ts=2**62, level=None)
    events = [
        invalid_ts_event,
        invalid_ts_event,
        event(level=None),
        event(level=None, userid="", song="No id"),
        event(userid=None),
        {},
    ]
    records = [record(), record(), record(title="No id", song_id=None), {}]
    counts_by_period = {
        ("day", None, None, None): (4, 1, 1),
        ("month", None, None, None): (4, 1, 1),
        ("year", None, None, None): (4, 1, 1),
        ("day", 2018, 11, 15): (3, 2, 1),
        ("month", 2018, 11, None): (3, 2, 1),
        ("year", 2018, None, None): (3, 2, 1),
        ("all", None, None, None): (7, 2, 1),
    }
    expected = [
        (*period, is_total, None, *counts)
        for period, counts in counts_by_period.items()
        for is_total in (False, True)
    ]
    assert_same_rows(
        period_rollup(
            extract_plays(create_log_df(spark, events)),
            create_catalog_df(spark, records),
        ),
        expected,
    )


def test_song_count_is_zero_when_all_song_ids_are_null(spark):
    rollup_df = period_rollup(
        extract_plays(create_log_df(spark, [event()])),
        create_catalog_df(spark, [record(song_id=None)]),
    )
    assert_same_rows(rollup_df.select("facts", "listeners", "songs"), [(1, 1, 0)] * 8)
