"""Jobs must tolerate a few invalid rows or very small inputs. All test data is synthetic."""

import pytest

from playmart.plans.events import extract_plays
from playmart.registry import discover_queries
from playmart.sources import json_feed
from playmart.sources.tables import StoredTable
from playmart.streaming import listeners
from tests.comparing import assert_same_rows
from tests.made_up import at, event, make_event_json, write_landing, write_lines

QUERIES = discover_queries()
NOON = at("2018-11-15 12:00")
# The int64 minimum and maximum, and a timestamp in nanoseconds.
INVALID_TIMESTAMPS = [-(2**63), NOON * 10**6, 2**63 - 1]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("dim_time", ["year"], [(2018,), *[(None,)] * 3]),
        ("song_skip_rates", ["judged", "skipped"], [(3, 0)]),
        ("peak_concurrent_plays", ["starts", "peak_ts"], [(1, NOON)]),
        ("approx_session_quantiles", ["sessions"], [(1,)] * 5),
        ("stream_trending_songs", ["plays"], [(1,)] * 4),
        ("predict_churn", ["plays_before", "churned"], [(2, True)]),
    ],
)
def test_queries_tolerate_invalid_timestamps(spark, tmp_path, name, columns, expected):
    landing_dir = write_landing(
        tmp_path, activity_log=[event(ts=ts) for ts in [NOON, *INVALID_TIMESTAMPS]]
    )
    rows = QUERIES[name](spark, landing_dir).collect()
    assert_same_rows([[row[column] for column in columns] for row in rows], expected)


def test_stream_tolerates_invalid_timestamps(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "out", listeners.ACTIVITY_INTERVALS)
    for name, timestamps in {
        "a": [NOON, *INVALID_TIMESTAMPS],
        "b": INVALID_TIMESTAMPS,
        "c": [NOON],
    }.items():
        write_lines(
            tmp_path / f"log_data/2018/11/{name}.json",
            *(make_event_json(ts=ts) for ts in timestamps),
        )
        listeners.track_stretches(
            extract_plays(json_feed.stream_log(spark, tmp_path)), table
        ).awaitTermination()
    assert_same_rows(
        table.read().select("first_ts", "plays"),
        [(ts, 2) for ts in [NOON, *INVALID_TIMESTAMPS]],
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, tmp_path):
    log = [
        event(userid=f"{profile}{i}", ts=ts)
        for profile, ts in {"a": NOON, "b": 0}.items()
        for i in range(3)
    ]
    rows = QUERIES["listener_segments"](
        spark, write_landing(tmp_path, activity_log=log)
    ).collect()
    assert (
        len({row.segment for row in rows})
        == len({(row.user_id[0], row.segment) for row in rows})
        == 2
    )
