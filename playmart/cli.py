"""Load and maintain the star schema of a music service, and run queries on its feeds."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import DEFAULT_ZONE
from playmart.maintenance import (
    compaction,
    erasure,
    facts,
    late_songs,
    new_files,
    redaction,
    upserts,
)
from playmart.maintenance.level_history import PERIODS, LevelHistory
from playmart.maintenance.retention import DAILY_TOTALS, Retention
from playmart.maintenance.suppression import SuppressionList
from playmart.operators.rowsets import run_sql
from playmart.plans import load, star
from playmart.plans.events import extract_plays
from playmart.plans.versions import VersionedStar
from playmart.quality import quarantine, screening
from playmart.registry import discover_queries
from playmart.reports.masked import export_masked
from playmart.reports.wide import SONGPLAYS_WIDE
from playmart.sketches.sampling import SAMPLED_LOG
from playmart.sources import json_feed
from playmart.sources.layers import open_table
from playmart.sources.line_archive import archive_files
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import materialize
from playmart.streaming import appends, counts, listeners


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from `spark-submit` or `--conf`."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:27}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false", **dict(options.conf)}
    try:
        options.run(SparkSession.builder.config(map=spark_conf).getOrCreate(), options)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"playmart {options.command}: {error}") from error


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the star schema from the JSON feeds."""
    tables = load.load_star_schema(
        spark,
        options.input_root,
        options.output_root,
        catalog_prefix=options.catalog_prefix,
        months=options.months,
        zone=options.zone,
        mode=options.mode,
        tables=options.tables,
    )
    erasure.erase_listed(spark, options.output_root)
    _print_table_paths(tables)


def _load_new(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load users, time and songplays from log files this command has not yet processed."""
    roots = options.input_root, options.output_root
    _print_table_paths(
        new_files.load_new_files(
            spark, *roots, catalog_prefix=options.catalog_prefix, zone=options.zone
        )
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the five tables and publish them as a new version, unless row loss exceeds the threshold."""
    log = materialize(json_feed.read_log(spark, options.input_root, options.months))
    versions = VersionedStar(spark, options.output_root)
    report = versions.publish(
        _load_catalog(spark, options), log, options.allowed_loss, options.zone
    )
    _save_or_show(report, options)
    if not report.first().published:
        raise SystemExit("playmart publish: the build was held back")


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back to a previously published version."""
    VersionedStar(spark, options.output_root).go_back(options.version)


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append a month's new log files to the fact table, deduplicating against previously loaded files."""
    table = _get_songplays_table(spark, options)
    catalog = _load_catalog(spark, options)
    new_files.append_month(
        table, options.input_root, options.month, options.loaded, catalog, options.zone
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge log files into the current users, start times and subscription periods tables."""
    log = materialize(json_feed.read_log(spark, options.input_root, options.months))
    unsuppressed_log = SuppressionList(spark, options.output_root).unlisted(
        log, "userid"
    )
    upserts.CURRENT_USERS.merge(
        options.output_root, upserts.user_versions(extract_plays(unsuppressed_log))
    )
    upserts.append_start_times(
        StoredTable(spark, options.output_root, upserts.START_TIMES),
        extract_plays(log, options.zone),
    )
    LevelHistory(spark, options.output_root).merge(unsuppressed_log)


def _find_stale_months(spark: SparkSession, options: Namespace) -> None:
    """Compare the fact table with all log files to find months that need a reload."""
    log = json_feed.read_log(spark, options.input_root)
    report = facts.stale_months(
        _get_songplays_table(spark, options),
        log,
        _load_catalog(spark, options),
        options.zone,
    )
    _save_or_show(report.orderBy("year", "month"), options)


def _reload_month(spark: SparkSession, options: Namespace) -> None:
    """Rebuild one UTC month of the fact table from all log files, deduplicating events."""
    table = _get_songplays_table(spark, options)
    catalog = _load_catalog(spark, options)
    new_files.reload_from_files(
        table, options.input_root, options.month, catalog, options.zone
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase accounts logged as closed from the loaded and merged tables, and list other tables with personal data."""
    accounts = erasure.closed_accounts(
        json_feed.read_log(spark, options.input_root, options.months)
    )
    erasure.erase_accounts(options.output_root, accounts)
    for layout in _TABLES_NOT_ERASED:
        if (table := open_table(spark, options.output_root, layout)).exists():
            print(f"not erased: {table.path}")
    if VersionedStar(spark, options.output_root).live_version():
        print("not erased: the published versions")


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Roll up facts before the given local month into daily totals, and list the directories that can be deleted."""
    for directory in Retention(
        spark, _get_songplays_table(spark, options).root
    ).close_before(options.month):
        print(directory.uri)


def _redact(spark: SparkSession, options: Namespace) -> None:
    """Redact the personal data of closed accounts from the log files, and list the lines that cannot be checked."""
    _save_or_show(
        redaction.redact_log(spark, options.input_root, options.output_root), options
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a fact table extract, pseudonymizing accounts and suppressing locations with too few listeners."""
    secret = options.secret_file.read_bytes()
    songplays = _get_songplays_table(spark, options).read()
    extract = export_masked(
        options.output_root, songplays, secret, options.min_listeners, options.mode
    )
    _print_table_paths({"extract": extract})


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of the songs table with a few large files per release year."""
    songs = StoredTable(spark, options.output_root, star.SONGS)
    report = compaction.compact_songs(
        songs, options.output_root, options.file_mb * 2**20, options.mode
    )
    _save_or_show(report.orderBy("year"), options)


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write valid JSON records and quarantine invalid lines with their source and rejection reason."""
    archives = {
        "catalog": archive_files(
            spark, options.input_root, [json_feed.catalog_glob(options.catalog_prefix)]
        ),
        "log": archive_files(
            spark, options.input_root, json_feed.log_globs(options.months)
        ),
    }
    quarantine_table = quarantine.quarantine_lines(
        archives, options.output_root, options.mode
    )
    _save_or_show(
        quarantine_table.read()
        .groupBy("source", "reason")
        .count()
        .orderBy("source", "reason"),
        options,
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming log files into a table. Rerun to resume from the last checkpoint."""
    log = json_feed.stream_log(spark, options.input_root)
    table = open_table(spark, options.output_root, _STREAMING_TABLES[options.table])
    match options.table:
        case "plays":
            query = appends.ingest_plays(log, table, options.zone, options.interval)
        case "songplays":
            query = appends.append_facts(
                log,
                _load_catalog(spark, options),
                table,
                options.zone,
                options.interval,
            )
        case "unique-events":
            query = appends.drop_repeats(log, table, options.interval)
        case "listeners":
            query = listeners.track_listeners(
                extract_plays(log), table, options.interval
            )
        case "stretches":
            query = listeners.track_stretches(
                extract_plays(log), table, interval=options.interval
            )
        case _:
            query = counts.rank_trending(
                extract_plays(log), table, interval=options.interval
            )
    query.awaitTermination()
    print(f"{options.table}: {table.path}")


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against the stored tables by name, using the live version if one is published."""
    versions = VersionedStar(spark, options.output_root)
    star_tables = (
        versions.tables()
        if versions.live_version()
        else load.open_tables(spark, options.output_root)
    )
    tables = {name: star_tables[name] for name in options.tables}
    tables |= {
        name: open_table(spark, options.output_root, layout)
        for name, layout in _LAYERED_TABLES.items()
    }
    tables["daily_totals"] = StoredTable(spark, options.output_root, DAILY_TOTALS)
    table_dfs = {name: table.read() for name, table in tables.items() if table.exists()}
    _save_or_show(run_sql(spark, options.statement, table_dfs), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a landing directory."""
    _save_or_show(discover_queries()[options.name](spark, options.landing), options)


def _load_catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Materialize the catalog to avoid reparsing: joins scan it repeatedly and streams join it every micro-batch."""
    return materialize(
        json_feed.read_catalog(spark, options.input_root, options.catalog_prefix)
    )


def _get_songplays_table(spark: SparkSession, options: Namespace) -> StoredTable:
    table = StoredTable(spark, options.output_root, star.SONGPLAYS)
    if not table.exists():
        raise FileNotFoundError(
            f"There is no fact table at {table.path}; run the load first"
        )
    return table


def _print_table_paths(tables: load.Tables) -> None:
    for name, table in tables.items():
        print(f"{name}: {table.path}")


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=60)


def month(text: str) -> json_feed.Month:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_STREAMING_TABLES = {
    "plays": appends.PLAYS,
    "songplays": star.SONGPLAYS,
    "unique-events": appends.UNIQUE_EVENTS,
    "listeners": listeners.LISTENERS,
    "stretches": listeners.ACTIVITY_INTERVALS,
    "trending": counts.TRENDING_SONGS,
}
_LAYERED_TABLES = {
    "current_users": upserts.CURRENT_USERS.layout,
    "current_songs": upserts.CURRENT_SONGS.layout,
    "level_history": PERIODS,
    "listeners": listeners.LISTENERS,
}
# Tables with personal data that erasure skips: they are either managed by streaming queries or fully rebuilt.
_TABLES_NOT_ERASED = (
    appends.PLAYS,
    appends.UNIQUE_EVENTS,
    listeners.LISTENERS,
    listeners.ACTIVITY_INTERVALS,
    counts.HOURLY_COUNTS,
    counts.TOO_LATE_PLAYS,
    late_songs.PENDING_PLAYS,
    late_songs.RECOVERED_PLAYS,
    quarantine.QUARANTINE,
    quarantine.RECORD_LAYOUTS["log"],
    screening.CLEAN_PLAYS,
    screening.INCOMPLETE_PLAYS,
    SONGPLAYS_WIDE,
    SAMPLED_LOG,
)

_SAVE_MODE_KWARGS = {"dest": "mode", "action": "store_const", "default": "error"}
_ARGUMENTS = {
    "input_root": {"help": "folder or URI that holds song_data and log_data"},
    "output_root": {"help": "folder or URI of the stored tables"},
    "landing": {"help": "folder or URI of the landed tables"},
    "month": {"type": month, "metavar": "YYYY-MM"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "statement": {"help": "Spark SQL"},
    "table": {"choices": _STREAMING_TABLES},
    "version": {"type": int},
    "secret_file": {
        "type": Path,
        "help": "file whose content is the key of the pseudonyms",
    },
    "--allowed-loss": {
        "type": float,
        "default": 0.01,
        "help": "share of a table's rows (default: %(default)s)",
    },
    "--min-listeners": {
        "type": int,
        "default": 5,
        "help": "needed to name a place (default: %(default)s)",
    },
    "--catalog-prefix": {
        "default": "",
        "metavar": "A/B",
        "help": "catalog folders to read (default: all)",
    },
    "--months": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "log folders to read (default: all)",
    },
    "--loaded": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "required": True,
        "help": "months loaded so far",
    },
    "--tables": {
        "nargs": "+",
        "choices": load.ALL_TABLES,
        "default": load.ALL_TABLES,
        "help": "default: all",
    },
    "--zone": {
        "default": DEFAULT_ZONE,
        "help": "clock of start_time (default: %(default)s)",
    },
    "--overwrite": {
        **_SAVE_MODE_KWARGS,
        "const": "overwrite",
        "help": "replace tables that exist, instead of failing",
    },
    "--resume": {
        **_SAVE_MODE_KWARGS,
        "const": "resume",
        "help": "finish an interrupted load, keeping its finished tables",
    },
    "--file-mb": {
        "type": int,
        "default": 128,
        "help": "target file size (default: %(default)s)",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, stop when all files so far are done"
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result as Parquet instead of printing it",
    },
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "rows to print (default: %(default)s)",
    },
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "Spark setting",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    root_args = ("input_root", "output_root")
    load_args = ("--catalog-prefix", "--zone")
    output_args = ("--save", "--show")
    add_command(
        "load",
        _load,
        *root_args,
        *load_args,
        "--months",
        "--tables",
        "--overwrite",
        "--resume",
    )
    add_command("load-new", _load_new, *root_args, *load_args)
    add_command(
        "publish",
        _publish,
        *root_args,
        *load_args,
        "--months",
        "--allowed-loss",
        *output_args,
    )
    add_command("go-back", _rollback, "output_root", "version")
    add_command("append", _append, *root_args, "month", "--loaded", *load_args)
    add_command("merge", _merge, *root_args, "--months", "--zone")
    add_command(
        "stale-months", _find_stale_months, *root_args, *load_args, *output_args
    )
    add_command("reload-month", _reload_month, *root_args, "month", *load_args)
    add_command("erase", _erase, *root_args, "--months")
    add_command("expire", _expire, "output_root", "month")
    add_command("redact", _redact, *root_args, *output_args)
    add_command(
        "export",
        _export,
        "output_root",
        "secret_file",
        "--min-listeners",
        "--overwrite",
    )
    add_command(
        "compact", _compact, "output_root", "--file-mb", "--overwrite", *output_args
    )
    add_command(
        "quarantine",
        _quarantine,
        *root_args,
        "--catalog-prefix",
        "--months",
        "--overwrite",
        *output_args,
    )
    add_command("stream", _stream, "table", *root_args, *load_args, "--interval")
    add_command("sql", _sql, "output_root", "statement", "--tables", *output_args)
    add_command("query", _query, "name", "landing", *output_args)
    subparsers.add_parser(
        "list", help="Name the ready-made queries and say what each does."
    )
    return parser
