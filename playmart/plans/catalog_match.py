"""Match plays to the song catalog.

The log has no song or artist ID, so plays are joined on artist name, title and length. The
match is exact: case and whitespace matter, lengths are not rounded, and nulls never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from playmart.functions.values import all_not_null
from playmart.operators.joins import skew_join
from playmart.operators.rowsets import project

# Maps the log fields that identify a recording to the catalog columns they join to.
CATALOG_COLUMN_MAP = {"artist": "artist_name", "song": "title", "length": "duration"}
RECORDING_KEY = tuple(CATALOG_COLUMN_MAP)


def select_recordings(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select `RECORDING_KEY` (using the log's column names) and `columns` from catalog rows with no null key field."""
    return project(catalog, [*RECORDING_KEY, *columns], CATALOG_COLUMN_MAP).where(
        all_not_null(*RECORDING_KEY)
    )


def matches(plays: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Inner join plays to the catalog, adding the catalog's `columns`.

    Unmatched plays are dropped, and duplicate catalog rows produce duplicate plays.
    """
    return skew_join(
        plays, select_recordings(catalog, *columns), RECORDING_KEY, hot_lookup=True
    )


def join_weighted_matches(
    plays: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Like `matches`, but collapse a play's matches with equal `columns` into one row, with the match
    count in `facts`. Catalog duplicates increase that count instead of fanning out the join.
    """
    recording_counts = (
        select_recordings(catalog, *columns)
        .groupBy(*RECORDING_KEY, *columns)
        .agg(count("*").alias("facts"))
    )
    return skew_join(plays, recording_counts, RECORDING_KEY, hot_lookup=bool(columns))


def filter_unmatched_plays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays with no match in the catalog."""
    return skew_join(
        plays, select_recordings(catalog).distinct(), RECORDING_KEY, "left_anti"
    )
