"""Load queries over a landing directory. Each load writes to a new working directory and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.rowsets import run_sql, tagged_union, union_all
from playmart.plans import load
from playmart.plans.events import extract_plays
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    load_landed_table,
)
from playmart.sources import json_feed
from playmart.sources.landing import read_landed, restore_feeds
from playmart.sources.workspace import new_shared_path, temporary_steps

# The subset of the feeds that the standard load covers.
CATALOG_PREFIX = "A/A"
MONTH = (2018, 11)

# Pre-aggregate both sides so that popular songs and duplicate records don't cause join fan-out.
# Listeners of a popular song still share a join key; AQE skew join handling splits those partitions.
FACTS_BY_ARTIST_AND_LEVEL = """
    SELECT artist_id, level, sum(times * copies) AS facts, count(DISTINCT userid) AS listeners
    FROM (SELECT artist, song, length, level, userid, count(*) AS times FROM plays GROUP BY ALL)
    JOIN (SELECT artist_name, title, duration, artist_id, count(*) AS copies FROM song_data GROUP BY ALL)
      ON artist = artist_name AND song = title AND length = duration
    GROUP BY artist_id, level
"""


@temporary_steps()
def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five tables from one catalog prefix and one month of JSON log files."""
    input_globs = [
        json_feed.catalog_glob(CATALOG_PREFIX),
        *json_feed.log_globs([MONTH]),
    ]
    tables = load.load_star_schema(
        spark,
        restore_feeds(spark, data_dir, "catalog_lines", "log_lines", only=input_globs),
        new_shared_path(spark, "star"),
        catalog_prefix=CATALOG_PREFIX,
        months=[MONTH],
    )
    return load.read_tables(tables)


@temporary_steps()
def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load songs and artists from all JSON catalog files."""
    input_root = restore_feeds(spark, data_dir, "catalog_lines")
    return load.read_tables(
        load.load_catalog(spark, input_root, new_shared_path(spark, "star"))
    )


@temporary_steps()
def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill users, time and songplays from all JSON log files."""
    input_root = restore_feeds(spark, data_dir, "catalog_lines", "log_lines")
    return load.read_tables(
        load.load_activity(spark, input_root, new_shared_path(spark, "star"))
    )


def read_catalog_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON catalog files into typed columns."""
    return json_feed.read_catalog(
        spark, restore_feeds(spark, data_dir, "catalog_lines")
    )


def read_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON log files into typed columns."""
    return json_feed.read_log(spark, restore_feeds(spark, data_dir, "log_lines"))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension, partitioned by release year and artist."""
    return load_landed_table(spark, data_dir, "songs").read()


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists dimension."""
    return load_landed_table(spark, data_dir, "artists").read()


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension."""
    return load_landed_table(spark, data_dir, "users").read()


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, partitioned by month."""
    return load_landed_table(spark, data_dir, "time").read()


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplays fact table with gapless sequential IDs, partitioned by month."""
    return load_landed_table(spark, data_dir, "songplays").read()


def read_stored_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then read back one month, scanning only that partition."""
    return load.read_month(load_landed_table(spark, data_dir, "songplays"), *MONTH)


def sql_over_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL statement with `plays` bound first to the loaded log, then to the next batch."""
    catalog = read_landed_catalog(spark, data_dir)
    results = {}
    for source in ("activity_log", "activity_batch"):
        plays = extract_plays(read_landed(spark, data_dir, source))
        results[source] = run_sql(
            spark, FACTS_BY_ARTIST_AND_LEVEL, {"plays": plays, "song_data": catalog}
        )
    return tagged_union(results, "source")
