"""Run the maintenance jobs against a landing directory.

Each job loads the landed history into a new working directory, then applies the next delivery to it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from playmart.maintenance import (
    compaction,
    erasure,
    facts,
    new_files,
    redaction,
    upserts,
)
from playmart.maintenance.late_songs import LateSongs
from playmart.maintenance.level_history import LevelHistory
from playmart.maintenance.retention import Retention
from playmart.operators.rowsets import tagged_union
from playmart.plans import load
from playmart.plans.events import extract_plays
from playmart.plans.landed import (
    read_all_landed_events,
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
    load_landed_table,
    load_landed_tables,
)
from playmart.sources.landing import read_landed, restore_feeds
from playmart.sources.line_archive import archive_files, parse_log_lines, restore_files
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import new_shared_path, temporary_steps, new_work_path

RELOADED_MONTH = (2019, 3)
FIRST_RETAINED_MONTHS = ((2018, 12), (2019, 1))
FIRST_RUN_CUTOFF_PATH = "log_data/2018/11/2018-11-16"


@temporary_steps()
def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly incremental load twice, tracking each run's new log files in a ledger."""
    input_root = restore_feeds(spark, data_dir, "catalog_lines")
    output_root = new_shared_path(spark, "star")
    lines = read_landed(spark, data_dir, "log_lines")
    in_first_run = col("file_path") < FIRST_RUN_CUTOFF_PATH
    for run_filter in (in_first_run, ~in_first_run):
        restore_files(lines.where(run_filter), input_root)
        tables = new_files.load_new_files(spark, input_root, output_root)
    return load.read_tables(tables)


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a log delivery to the fact table, skipping redelivered events and continuing the id sequence."""
    table = load_landed_table(spark, data_dir, "songplays")
    facts.append_delivery(
        table,
        "activity_batch",
        delivery=read_landed(spark, data_dir, "activity_batch"),
        history=read_landed_log(spark, data_dir),
        catalog=read_landed_catalog(spark, data_dir),
    )
    return table.read()


def find_stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts with all received events to find the UTC months that need a reload."""
    table = load_landed_table(spark, data_dir, "songplays")
    return facts.stale_months(
        table,
        read_all_landed_events(spark, data_dir),
        read_landed_catalog(spark, data_dir),
    )


def reload_log_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one UTC month of the fact table from all received events, after deduplication."""
    table = load_landed_table(spark, data_dir, "songplays")
    catalog = read_landed_catalog(spark, data_dir)
    facts.reload_month(
        table, read_all_landed_events(spark, data_dir), catalog, *RELOADED_MONTH
    )
    return table.read()


def match_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plays with no catalog match, and return those recovered by the next catalog delivery."""
    late_songs = LateSongs(spark, new_shared_path(spark, "late-songs"))
    late_songs.hold(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )
    late_songs.release(read_landed(spark, data_dir, "catalog_batch"))
    recovered = late_songs.recovered.read_or_empty()
    return recovered.select(
        "start_time",
        "user_id",
        "level",
        "session_id",
        "song_id",
        "artist_id",
        "delivered_on",
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a log delivery into a table with one current row per listener."""
    root = new_shared_path(spark, "current-users")
    history, delivery = (
        upserts.user_versions(extract_plays(read_landed(spark, data_dir, name)))
        for name in ("activity_log", "activity_batch")
    )
    upserts.CURRENT_USERS.store(root, history)
    return upserts.CURRENT_USERS.merge(root, delivery)


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and corrected catalog records into a table with one row per song."""
    root = new_shared_path(spark, "current-songs")
    history, delivery = (
        upserts.song_versions(read_landed(spark, data_dir, name))
        for name in ("song_catalog", "catalog_batch")
    )
    upserts.CURRENT_SONGS.store(root, history)
    return upserts.CURRENT_SONGS.merge(root, delivery).drop("file_date")


def upsert_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery into a time dimension with one row per start time, and flag the inserted rows."""
    table = StoredTable(
        spark, new_shared_path(spark, "start-times"), upserts.START_TIMES
    )
    upserts.write_start_times(table, read_landed_plays(spark, data_dir))
    inserted = upserts.append_start_times(
        table, extract_plays(read_landed(spark, data_dir, "activity_batch"))
    )
    insert_flags = inserted.select("start_time", lit(True).alias("inserted"))
    return (
        table.read()
        .join(insert_flags, "start_time", "left")
        .fillna({"inserted": False})
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's subscription periods, then merge a delivery that contains late events."""
    history = LevelHistory(spark, new_shared_path(spark, "level-history"))
    history.store(read_landed_log(spark, data_dir))
    history.merge(read_landed(spark, data_dir, "activity_batch"))
    return history.periods.read()


def compact_songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the songs table into a few large files per release year, and report row and file counts."""
    songs = load_landed_table(spark, data_dir, "songs")
    return compaction.compact_songs(songs, songs.root)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the personal data of closed accounts from users and songplays, preserving play counts."""
    tables = load_landed_tables(spark, data_dir, "users", "songplays")
    accounts = erasure.closed_accounts(read_all_landed_events(spark, data_dir))
    erasure.erase_accounts(tables["users"].root, accounts)
    return load.read_tables(tables)


def expire_old_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace expired months of songplays and time with anonymous daily totals, in two monthly runs."""
    tables = load_landed_tables(spark, data_dir, "songplays", "time")
    retention = Retention(spark, tables["songplays"].root)
    for first_retained_month in FIRST_RETAINED_MONTHS:
        # This call created the tables in a new directory, so it is safe to delete their partitions.
        for partition in retention.close_before(first_retained_month):
            partition.file_system.delete(partition.path, True)
    outputs = {
        "songplays": tables["songplays"],
        "time": tables["time"],
        "daily_totals": retention.totals,
    }
    return tagged_union(
        {name: table.read_or_empty() for name, table in outputs.items()}, "table_name"
    )


def redact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the personal data of closed accounts from the JSON log files, and read the files back."""
    input_root = new_work_path(spark, "feed")
    lines = read_landed(spark, data_dir, "log_lines")
    if lines.isEmpty():
        return parse_log_lines(lines)
    restore_files(lines, input_root)
    redaction.redact_log(spark, input_root, new_shared_path(spark, "redaction"))
    redacted = archive_files(
        spark, input_root, [redaction.LOG_FILES]
    ).withColumnRenamed("line_no", "place")
    # Archived line numbers may have gaps, which are lost in a file, so restore them by position.
    position = (
        row_number()
        .over(Window.partitionBy("file_path").orderBy("line_no"))
        .alias("place")
    )
    return parse_log_lines(
        redacted.join(
            lines.select("file_path", position, "line_no"), ["file_path", "place"]
        )
    )
