"""Transformations that build the five star schema tables from the catalog and plays.

Dimensions are deduplicated on all columns, not by ID: a user seen at two subscription levels has two
rows. `time` has one row per play. Joining dimensions to the fact table can therefore cause fan-out.
`playmart.maintenance` maintains variants with one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions import clock
from playmart.operators.numbering import number_rows
from playmart.operators.rowsets import project
from playmart.plans.catalog_match import RECORDING_KEY, matches
from playmart.plans.events import LOG_COLUMN_MAP
from playmart.sources.tables import TableLayout

MONTH_PARTITION_COLUMNS = ("year", "month")

# Paths, schemas and partition columns of the published tables; downstream consumers depend on all three.
SONGS = TableLayout(
    "songs.parquet",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    partition_by=("year", "artist_id"),
    spread_by=("song_id", "title", "duration"),
)
ARTISTS = TableLayout(
    "artist.parquet",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
)
USERS = TableLayout(
    "users.parquet",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
)
TIME = TableLayout(
    "time.parquet",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    partition_by=MONTH_PARTITION_COLUMNS,
)
SONGPLAYS = TableLayout(
    "songplays.parquet",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    partition_by=MONTH_PARTITION_COLUMNS,
)

LAYOUTS = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

# The play columns needed to build the five tables.
PLAY_COLUMNS = (
    "start_time",
    *LOG_COLUMN_MAP.values(),
    "gender",
    "level",
    "location",
    *RECORDING_KEY,
)

# IDs are assigned in local time order. The remaining columns break all ties between distinct rows,
# which makes ID assignment deterministic across runs.
FACT_ORDER = (
    "start_time",
    "user_id",
    "session_id",
    "song_id",
    "artist_id",
    "level",
    "location",
    "user_agent",
)


def songs(catalog: DataFrame) -> DataFrame:
    """Build the songs dimension from distinct song records."""
    return catalog.select(*SONGS.columns).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Build the artists dimension from distinct artist records."""
    column_map = {
        name: f"artist_{name}" for name in ARTISTS.columns if name != "artist_id"
    }
    return project(catalog, ARTISTS.columns, column_map).distinct()


def users(plays: DataFrame) -> DataFrame:
    """Build the users dimension from distinct user records. Users with no plays are excluded."""
    return project(plays, USERS.columns, LOG_COLUMN_MAP).distinct()


def time(plays: DataFrame) -> DataFrame:
    """Build the time dimension: the start time and calendar parts of every play, including unmatched plays."""
    return plays.select("start_time").withColumns(
        clock.calendar_parts(col("start_time"))
    )


def facts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the fact rows before ID assignment, projected to the `FACT_ORDER` columns."""
    return project(
        matches(plays, catalog, "song_id", "artist_id"), FACT_ORDER, LOG_COLUMN_MAP
    )


def songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with IDs 1..N. It is range-partitioned by time, which suits writing by month."""
    numbered = number_rows(facts(plays, catalog), FACT_ORDER, "songplay_id")
    return numbered.withColumns(clock.year_and_month(col("start_time"))).select(
        *SONGPLAYS.columns
    )
