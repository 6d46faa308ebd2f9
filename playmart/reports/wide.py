"""Denormalized fact table with song, artist, listener and calendar attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from playmart.functions import clock
from playmart.operators.blocks import BLOCK, Blocks
from playmart.operators.joins import add_lookups
from playmart.operators.ranking import first_per_group
from playmart.operators.rowsets import project
from playmart.operators.skew import is_small
from playmart.plans.star import MONTH_PARTITION_COLUMNS
from playmart.sources.tables import TableLayout, StoredTable

SONGPLAYS_WIDE = TableLayout(
    "songplays_wide.parquet",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "title": "string",
        "release_year": "int",
        "artist_name": "string",
        "artist_location": "string",
        "last_name": "string",
        "first_name": "string",
        "gender": "string",
        "hour": "int",
        "weekday": "int",
    },
    partition_by=MONTH_PARTITION_COLUMNS,
)
_DIMENSION_COLUMN_MAP = {
    "release_year": "year",
    "artist_name": "name",
    "artist_location": "location",
}
_FACTS_PER_BLOCK = 500_000


def write_wide_table(
    output_root: str,
    songplays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    users: DataFrame,
    mode: str = "error",
) -> StoredTable:
    """Write the result of `denormalize` to `SONGPLAYS_WIDE`."""
    table = StoredTable(songplays.sparkSession, output_root, SONGPLAYS_WIDE)
    table.write(denormalize(songplays, songs, artists, users), mode, clustered=True)
    return table


def denormalize(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame
) -> DataFrame:
    """Join the facts to their dimensions, returning exactly one row per fact.

    If a dimension has duplicate keys, the first row in ascending attribute order is used. Facts stay clustered
    by ID range, and therefore by time. If all dimensions are small, the facts are not shuffled.
    """
    join_lookups = (
        add_lookups
        if all(map(is_small, (songs, artists, users)))
        else _add_lookups_in_blocks
    )
    wide = join_lookups(
        songplays,
        (
            _deduplicate_dimension(songs, "song_id", "title", "release_year"),
            ["song_id"],
        ),
        (
            _deduplicate_dimension(
                artists, "artist_id", "artist_name", "artist_location"
            ),
            ["artist_id"],
        ),
        (
            _deduplicate_dimension(
                users, "user_id", "last_name", "first_name", "gender"
            ),
            ["user_id"],
        ),
    )
    return wide.withColumns(clock.calendar_parts(col("start_time"))).select(
        *SONGPLAYS_WIDE.columns
    )


def _add_lookups_in_blocks(
    songplays: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Like `add_lookups`, but shuffle the facts only once, into blocks of consecutive IDs, before adding columns."""
    row_count = songplays.count()
    blocks = Blocks.holding(row_count, _FACTS_PER_BLOCK)
    with_block_id = blocks.mark(
        songplays, expr(f"songplay_id div {row_count // blocks.count + 1}")
    )
    joined = blocks.deal(with_block_id)
    for lookup, join_keys in lookups:
        joined = blocks.join(
            joined,
            with_block_id.select(BLOCK, *join_keys).distinct(),
            lookup,
            join_keys,
            "left",
        )
    return joined.drop(BLOCK)


def _deduplicate_dimension(
    dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    candidates = project(dimension, [key, *attributes], _DIMENSION_COLUMN_MAP)
    return first_per_group(
        candidates, [key], [asc_nulls_last(name) for name in attributes]
    )
