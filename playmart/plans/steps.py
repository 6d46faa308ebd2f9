"""Individual load steps, run against a landing directory to inspect each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart import schemas
from playmart.functions import clock
from playmart.operators.numbering import number_rows
from playmart.operators.rowsets import project
from playmart.plans import events, star
from playmart.plans.catalog_match import matches, select_recordings
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
)
from playmart.plans.queries import CATALOG_PREFIX, MONTH
from playmart.sources import json_feed
from playmart.sources.landing import restore_feeds


def scan_prefix_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog records under the standard load's path prefix."""
    input_root = restore_feeds(
        spark, data_dir, "catalog_lines", only=[json_feed.catalog_glob(CATALOG_PREFIX)]
    )
    return json_feed.read_catalog(spark, input_root, CATALOG_PREFIX)


def scan_month_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events for the standard load's delivery month."""
    input_root = restore_feeds(
        spark, data_dir, "log_lines", only=json_feed.log_globs([MONTH])
    )
    return json_feed.read_log(spark, input_root, [MONTH])


def filter_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play page events, including incomplete ones."""
    return read_landed_log(spark, data_dir).where(events.is_play_page())


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from any page that have all required play fields."""
    return read_landed_log(spark, data_dir).where(events.is_complete())


def derive_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's time as epoch seconds, a UTC string and a local timestamp."""
    return events.with_time_columns(read_landed_log(spark, data_dir))


def derive_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's local timestamp with its hour, day, week, month, year and weekday."""
    event_times = derive_event_time(spark, data_dir).select("ts", "start_time")
    return event_times.withColumns(clock.calendar_parts(col("start_time")))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each play's user columns, renamed to match the users dimension."""
    plays = read_landed_plays(spark, data_dir)
    return project(plays, star.USERS.columns, events.LOG_COLUMN_MAP)


def project_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog join keys and IDs used to build the fact table, keeping duplicates."""
    return select_recordings(
        read_landed_catalog(spark, data_dir), "song_id", "artist_id"
    )


def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs dimension before it is written, while empty and null artist IDs are still distinct."""
    return star.songs(read_landed_catalog(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across all deliveries."""
    return events.deduplicate_events(read_landed_log(spark, data_dir))


def join_plays_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to all matching catalog rows, keeping the columns from both sides."""
    plays = read_landed_plays(spark, data_dir)
    return matches(plays, read_landed_catalog(spark, data_dir), *schemas.CATALOG)


def sequential_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs 1..N to all plays, including unmatched ones, ordered by local time, user and session."""
    sort_columns = ("start_time", "user_id", "session_id")
    plays = read_landed_plays(spark, data_dir)
    return number_rows(
        project(plays, sort_columns, events.LOG_COLUMN_MAP), sort_columns, "play_number"
    )
