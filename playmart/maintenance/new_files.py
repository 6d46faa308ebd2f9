"""Incrementally load log files that have arrived since the last run, in any month's directory.

Each run checkpoints its file list before writing to any table. After a failure, the next run finishes
exactly those files before looking for new ones.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playmart.functions.clock import DEFAULT_ZONE, local_time
from playmart.maintenance.facts import (
    append_delivery,
    append_plays,
    local_month_bounds,
    reload_month,
)
from playmart.maintenance.ledger import Ledger
from playmart.maintenance.suppression import SuppressionList
from playmart.operators.concurrency import run_concurrently
from playmart.operators.rowsets import union_all
from playmart.plans import load, star
from playmart.plans.events import extract_plays
from playmart.sources import json_feed
from playmart.sources.files import Location
from playmart.sources.json_feed import Month
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize, temporary_steps

LOADED_FILES = TableLayout(
    "loaded_files.parquet",
    {"file_path": "string", "run": "int", "records": "bigint"},
    ("run",),
)

_APPEND_NAME = "new-files"


def load_new_files(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    catalog_prefix: str = "",
    zone: str = DEFAULT_ZONE,
) -> load.Tables:
    """Load log files not yet in the `ledger` into users, time and songplays, and return all four tables.

    Files are identified by path, and their events are not deduplicated. Only this job may build the
    tables, since other loads do not record their input files.
    """
    tables = load.open_tables(spark, output_root, load.ACTIVITY_TABLES)
    ledger = StoredTable(spark, output_root, LOADED_FILES)
    checkpoint = Location(spark, output_root, f"_{LOADED_FILES.directory}.run")
    last_run = {"run": 0, "pending": []} | checkpoint.read_note()
    was_replaced = (
        ledger.exists() and _APPEND_NAME not in Ledger(tables["songplays"]).appends
    )
    if was_replaced or (
        not checkpoint.exists() and any(table.exists() for table in tables.values())
    ):
        raise FileExistsError(
            f"Another load has written the tables in {output_root}, so their files are not known"
        )

    @temporary_steps()
    def load_batch(run: int, pending: list[str]) -> None:
        log = json_feed.read_log_files(spark, input_root, pending)
        catalog = json_feed.read_catalog(spark, input_root, catalog_prefix)
        log, catalog = run_concurrently(
            spark, partial(materialize, log), partial(materialize, catalog)
        )
        checkpoint.write_note(run=run, pending=pending)
        _append_to_tables(tables, extract_plays(log, zone), catalog, run)
        _append_idempotently(
            ledger,
            _count_records_per_file(log, pending).withColumn("run", lit(run)),
            run,
        )
        checkpoint.write_note(run=run)

    if last_run["pending"]:
        load_batch(**last_run)
    loaded_paths = (
        ledger.read_or_empty().select("file_path").toArrow()["file_path"].to_pylist()
    )
    if (
        new_paths := sorted(
            json_feed.list_log_files(spark, input_root).keys() - loaded_paths
        )
    ) or not ledger.exists():
        load_batch(last_run["run"] + 1, new_paths)
    return tables | {"ledger": ledger}


def append_month(
    table: StoredTable,
    input_root: str,
    month: Month,
    loaded_months: Sequence[Month],
    catalog: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> None:
    """Append facts from the month's log files that no earlier call has loaded.

    An event is skipped if it appears in a previously loaded file or in the files of `loaded_months`, or if
    `reload_from_files` has stored it. Raises an error if new events cannot be identified, such as when a
    file has grown; reload to pick those events up.
    """
    spark = table.spark
    manifest = _files_manifest(table, month)
    state = {"taken": {}, "pending": {}} | manifest.read_note()
    sizes = json_feed.list_log_files(spark, input_root, [month])
    tracked = state["taken"] | state["pending"]
    if month in loaded_months and not tracked:
        raise ValueError(
            f"The month {month} was loaded whole, and its files at that time are not known"
        )

    loaded_files, reloads = state["taken"], _reloads_manifest(table).read_note()
    # For files already read by a reload, use the size recorded then, so that any later growth is reported.
    new_files = {
        path: min(
            listing.get(path, sizes[path]) for listing in (sizes, *reloads.values())
        )
        for path in sizes.keys() - tracked
    }
    for files in filter(None, (state["pending"], new_files)):
        manifest.write_note(taken=loaded_files, pending=files)
        delivery = json_feed.read_log_files(spark, input_root, files)
        history = _read_loaded_events(table, input_root, {*loaded_months, month}, zone)
        append_delivery(
            table,
            "{}-{:02d}-{}".format(*month, len(loaded_files)),
            delivery,
            history,
            catalog,
            zone,
        )
        loaded_files = loaded_files | files
        manifest.write_note(taken=loaded_files)
    if grown_files := {
        path: size for path, size in sizes.items() if size > loaded_files[path]
    }:
        manifest.write_note(taken=loaded_files | grown_files)
        raise ValueError(
            f"Grown since they were read, so reload the stale months: {', '.join(grown_files)}"
        )


def reload_from_files(
    table: StoredTable,
    input_root: str,
    month: Month,
    catalog: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> None:
    """Run `reload_month` on all log files, and record them so that `append_month` does not duplicate events."""
    Ledger(table).require_finished("a reload")
    sizes = _require_log_files(table.spark, input_root)
    manifest = _reloads_manifest(table)
    reload_month(
        table,
        json_feed.read_log_files(table.spark, input_root, sizes),
        catalog,
        *month,
        zone,
    )
    manifest.write_note(**manifest.read_note() | {"{}-{:02d}".format(*month): sizes})


def _files_manifest(table: StoredTable, month: Month) -> Location:
    """Locate the month's file manifest. It is in the table directory, so a full reload clears it."""
    return Location(table.spark, table.path, "_files-{}-{:02d}".format(*month))


def _reloads_manifest(table: StoredTable) -> Location:
    """Locate the manifest of input file sizes for the latest reload of each UTC month."""
    return Location(table.spark, table.path, "_reloads")


def _require_log_files(
    spark: SparkSession, input_root: str, months: Sequence[Month] | None = None
) -> dict[str, int]:
    if sizes := json_feed.list_log_files(spark, input_root, months):
        return sizes
    raise FileNotFoundError(
        f"Nothing in {input_root} matches {', '.join(json_feed.log_globs(months))}"
    )


def _read_loaded_events(
    table: StoredTable, input_root: str, months: set[Month], zone: str
) -> DataFrame:
    """Read all events in the files loaded for `months`, plus the events that reloads ingested from other files."""
    loaded_paths = set().union(
        *(_list_loaded_files(table, input_root, month) for month in months)
    )
    other_paths = (
        json_feed.list_log_files(table.spark, input_root).keys() - loaded_paths
    )
    event_dfs = [json_feed.read_log_files(table.spark, input_root, loaded_paths)]
    for month, sizes in _reloads_manifest(table).read_note().items():
        if paths := other_paths & sizes.keys():
            in_month = local_time(col("ts"), zone).between(
                *local_month_bounds(*map(int, month.split("-")), zone)
            )
            event_dfs.append(
                json_feed.read_log_files(table.spark, input_root, paths).where(in_month)
            )
    return union_all(*event_dfs)


def _list_loaded_files(table: StoredTable, input_root: str, month: Month) -> set[str]:
    """List the month's loaded files that still exist, or all of its files if it has no manifest."""
    if (loaded_files := _files_manifest(table, month).read_note().get("taken")) is None:
        return set(_require_log_files(table.spark, input_root, [month]))
    return loaded_files.keys() & json_feed.list_log_files(
        table.spark, input_root, [month]
    )


def _append_to_tables(
    tables: load.Tables, plays: DataFrame, catalog: DataFrame, run: int
) -> None:
    run_concurrently(
        plays.sparkSession,
        lambda: _add_users(tables["users"], star.users(plays)),
        lambda: _append_idempotently(tables["time"], star.time(plays), run),
        lambda: append_plays(
            tables["songplays"], _APPEND_NAME, plays, catalog, part=run
        ),
    )


def _add_users(table: StoredTable, users: DataFrame) -> None:
    incoming = materialize(SuppressionList(table.spark, table.root).unlisted(users))
    if table.exists():
        incoming = incoming.subtract(
            table.read().join(incoming, "user_id", "left_semi")
        )
    table.write(incoming, "append")


def _append_idempotently(table: StoredTable, df: DataFrame, run: int) -> None:
    """Append rows that have no key. On a retry, skip rows found in files written since the run's checkpoint."""
    checkpoint = Location(table.spark, table.path, "_appending")
    stored = table.read(table.layout.folders_of(df))
    file_names = {uri.rpartition("/")[2] for uri in stored.inputFiles()}
    state = checkpoint.read_note()
    if state.get("run") != run:
        checkpoint.write_note(run=run, files=sorted(file_names))
    elif written_files := file_names - set(state["files"]):
        df = df.exceptAll(
            stored.where(col("_metadata.file_name").isin(written_files)).select(
                *df.columns
            )
        )
    table.write(df, "append")


def _count_records_per_file(log: DataFrame, paths: list[str]) -> DataFrame:
    files = log.sparkSession.createDataFrame(pa.table({"file_path": paths}))
    return files.join(
        log.groupBy("file_path").agg(count("*").alias("records")), "file_path", "left"
    ).fillna(0)
