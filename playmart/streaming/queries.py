"""Queries that run the streaming jobs over a landing directory until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.plans.events import extract_plays
from playmart.plans.landed import read_landed_catalog
from playmart.sources import json_feed
from playmart.sources.landing import restore_feeds, stream_landed
from playmart.sources.layers import LayeredTable, open_table
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import new_shared_path, temporary_steps
from playmart.streaming import appends, counts, listeners


@temporary_steps()
def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON log files as they arrive and append the cleaned plays to a table partitioned by month."""
    table = _open_new_table(spark, appends.PLAYS)
    log_stream = json_feed.stream_log(
        spark, restore_feeds(spark, data_dir, "log_lines")
    )
    appends.ingest_plays(log_stream, table).awaitTermination()
    return table.read()


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the fact table by matching streamed plays against the catalog."""
    table = _open_new_table(spark, star.SONGPLAYS)
    log_stream = stream_landed(spark, data_dir, "activity_log")
    appends.append_facts(
        log_stream, read_landed_catalog(spark, data_dir), table
    ).awaitTermination()
    return table.read_or_empty()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log events, including those redelivered days later."""
    table = _open_new_table(spark, appends.UNIQUE_EVENTS)
    log_stream = stream_landed(spark, data_dir, "activity_log").union(
        stream_landed(spark, data_dir, "activity_batch")
    )
    appends.drop_repeats(log_stream, table).awaitTermination()
    return table.read_or_empty().drop("digest", "week")


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each listener's latest level, location and running play count."""
    table = _open_new_table(spark, listeners.LISTENERS)
    listeners.track_listeners(
        _read_play_stream(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays using a 30-minute inactivity gap."""
    table = _open_new_table(spark, listeners.ACTIVITY_INTERVALS)
    listeners.track_stretches(
        _read_play_stream(spark, data_dir), table
    ).awaitTermination()
    return table.read_or_empty().drop("week")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour and level by event time, allowing a week of lateness."""
    table = _open_new_table(spark, counts.HOURLY_PLAYS)
    counts.count_hourly(_read_play_stream(spark, data_dir), table).awaitTermination()
    return table.read_or_empty().drop("week")


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 20 most played songs in each sliding 24-hour window."""
    table = _open_new_table(spark, counts.TRENDING_SONGS)
    counts.rank_trending(_read_play_stream(spark, data_dir), table).awaitTermination()
    return table.read_or_empty().drop("week")


def _open_new_table(
    spark: SparkSession, layout: TableLayout
) -> StoredTable | LayeredTable:
    return open_table(spark, new_shared_path(spark, "stream"), layout)


def _read_play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_plays(stream_landed(spark, data_dir, "activity_log"))
