"""Jobs that load the star schema under an output root.

Each job takes a `mode` that controls how existing tables are handled:

    error       fail before anything is written (the default)
    overwrite   replace them entirely
    resume      keep tables completed by an earlier run, and replace partially written ones

and returns the stored tables by name.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.clock import DEFAULT_ZONE
from playmart.operators.concurrency import run_concurrently
from playmart.operators.rowsets import tagged_union
from playmart.plans import star
from playmart.plans.events import extract_plays
from playmart.sources import json_feed
from playmart.sources.json_feed import Month
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import materialize, temporary_steps

WRITE_MODES = ("error", "overwrite", "resume")
CATALOG_TABLES = ("songs", "artists")
ACTIVITY_TABLES = ("users", "time", "songplays")
ALL_TABLES = CATALOG_TABLES + ACTIVITY_TABLES

Tables = dict[str, StoredTable]

# Maps each table to its builder function and required inputs.
_TABLE_BUILDERS = {
    "songs": (star.songs, ("catalog",)),
    "artists": (star.artists, ("catalog",)),
    "users": (star.users, ("plays",)),
    "time": (star.time, ("plays",)),
    "songplays": (star.songplays, ("plays", "catalog")),
}


@temporary_steps()
def load_star_schema(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    catalog_prefix: str = "",
    months: Sequence[Month] | None = None,
    zone: str = DEFAULT_ZONE,
    mode: str = "error",
    tables: Iterable[str] = ALL_TABLES,
) -> Tables:
    """Load the tables from the JSON feeds.

    Each file is parsed once into a columnar staging table, from which the tables are written concurrently.
    `months` selects log files by directory. Plays are partitioned by local event time, so one month
    of files usually also writes boundary rows to the adjacent months' partitions.
    """
    targets = open_tables(spark, output_root, tables)
    pending_tables = _get_pending_tables(targets, mode)
    inputs = {}
    if "catalog" in _get_required_inputs(pending_tables):
        inputs["catalog"] = json_feed.read_catalog(spark, input_root, catalog_prefix)
    if "plays" in _get_required_inputs(pending_tables):
        inputs["plays"] = extract_plays(
            json_feed.read_log(spark, input_root, months), zone
        ).select(*star.PLAY_COLUMNS)
    staged_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in inputs.values())
    )
    _build_and_write(spark, pending_tables, mode, dict(zip(inputs, staged_dfs)))
    return targets


def load_catalog(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    catalog_prefix: str = "",
    mode: str = "error",
) -> Tables:
    """Load songs and artists from the JSON catalog."""
    return load_star_schema(
        spark,
        input_root,
        output_root,
        catalog_prefix=catalog_prefix,
        mode=mode,
        tables=CATALOG_TABLES,
    )


def load_activity(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    *,
    catalog_prefix: str = "",
    months: Sequence[Month] | None = None,
    zone: str = DEFAULT_ZONE,
    mode: str = "error",
) -> Tables:
    """Load users, time and songplays. The catalog is read from its source files, so no prior load is needed."""
    return load_star_schema(
        spark,
        input_root,
        output_root,
        catalog_prefix=catalog_prefix,
        months=months,
        zone=zone,
        mode=mode,
        tables=ACTIVITY_TABLES,
    )


def write_tables(
    spark: SparkSession,
    output_root: str,
    tables: Iterable[str] = ALL_TABLES,
    *,
    catalog: DataFrame | None = None,
    log: DataFrame | None = None,
    zone: str = DEFAULT_ZONE,
    mode: str = "error",
) -> Tables:
    """Load the named tables from catalog and log DataFrames that are already typed.

    The inputs are not staged: with columnar input, each table reads only the columns it needs.
    """
    targets = open_tables(spark, output_root, tables)
    inputs = {
        "catalog": catalog,
        "plays": None if log is None else extract_plays(log, zone),
    }
    if any(inputs[name] is None for name in _get_required_inputs(targets)):
        raise ValueError(
            "songs and artists need a catalog, users and time a log, and songplays both"
        )
    _build_and_write(spark, _get_pending_tables(targets, mode), mode, inputs)
    return targets


def open_tables(
    spark: SparkSession, output_root: str, tables: Iterable[str] = ALL_TABLES
) -> Tables:
    """Return handles to the named tables under an output root, whether or not they exist yet."""
    return {
        name: StoredTable(spark, output_root, star.LAYOUTS[name]) for name in tables
    }


def read_tables(tables: Tables) -> DataFrame:
    """Read and union the tables, tagging each row with its `table_name` and filling missing columns with null."""
    spark = next(iter(tables.values())).spark
    dfs = run_concurrently(spark, *(table.read for table in tables.values()))
    return tagged_union(dict(zip(tables, dfs)), "table_name")


def read_month(table: StoredTable, year: int, month: int) -> DataFrame:
    """Read the partition for one local-time month without listing other partitions. The result may be empty."""
    if not table.exists():
        raise FileNotFoundError(table.path)
    return table.read([table.layout.folder(year, month)])


def _get_pending_tables(targets: Tables, mode: str) -> Tables:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    if mode == "resume":
        return {
            name: table for name, table in targets.items() if not table.is_complete()
        }
    if mode == "error" and (
        existing_paths := [table.path for table in targets.values() if table.exists()]
    ):
        raise FileExistsError(
            f"Already there, so use mode 'overwrite' or 'resume': {', '.join(existing_paths)}"
        )
    return targets


def _get_required_inputs(tables: Iterable[str]) -> set[str]:
    return {
        source
        for name, (_, sources) in _TABLE_BUILDERS.items()
        if name in tables
        for source in sources
    }


@temporary_steps()
def _build_and_write(
    spark: SparkSession, tables: Tables, mode: str, inputs: Mapping[str, DataFrame]
) -> None:
    # Without this marker, resuming an interrupted overwrite would keep stale tables from the previous load.
    for table in tables.values():
        table.mark_outdated()

    def write_table(name: str) -> None:
        builder, sources = _TABLE_BUILDERS[name]
        df = builder(*(inputs[source] for source in sources))
        # Fact rows are sorted by time, so each task spans few monthly partitions and the write needs no shuffle.
        tables[name].write(
            df,
            "error" if mode == "error" else "overwrite",
            clustered=name == "songplays",
        )

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
