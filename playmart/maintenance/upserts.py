"""Upserts for dimensions with one row per key, which join to the fact table without fan-out."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from playmart.operators.ranking import first_per_group
from playmart.operators.rowsets import project
from playmart.plans import star
from playmart.plans.events import LOG_COLUMN_MAP
from playmart.sources.layers import LayeredTable
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize


@dataclass(frozen=True)
class LatestRecordTable:
    """A table that keeps the latest version of each key, as ordered by the `precedence` columns.

    `precedence` covers every non-key column, so merges are idempotent and order-independent, and a late-arriving
    version never overwrites a newer one. Its first column is the version's timestamp; the rest are attributes.
    """

    layout: TableLayout
    precedence: tuple[str, ...]

    def store(self, output_root: str, versions: DataFrame, mode: str = "error") -> None:
        """Write the initial load, keeping the latest version of each key."""
        LayeredTable(versions.sparkSession, output_root, self.layout).write(
            self._winners(versions), mode
        )

    def merge(self, output_root: str, versions: DataFrame) -> DataFrame:
        """Upsert a batch of versions into the table, which need not exist yet.

        Only keys in the batch are compared, and only changed rows are written. Returns the full table,
        evaluated lazily, with an `outcome` column: `inserted`, `updated` if the attributes changed, or
        `unchanged`. Consume the result before the table is modified again.
        """
        table = LayeredTable(versions.sparkSession, output_root, self.layout)
        key_columns = list(self.layout.key)
        version = struct(*self.precedence)
        attributes = struct(*self.precedence[1:])
        existing = table.read_keys(versions).select(
            *key_columns, version.alias("was"), attributes.alias("said")
        )
        changed = (
            self._winners(versions)
            .join(existing, key_columns, "left")
            .where(isnull("was") | (version > col("was")))
        )
        table.replace(changed)

        outcome = when(isnull("was"), "inserted").when(
            attributes != col("said"), "updated"
        )
        outcomes = changed.select(*key_columns, outcome.alias("outcome"))
        return (
            table.read()
            .join(outcomes, key_columns, "left")
            .fillna({"outcome": "unchanged"})
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return first_per_group(
            versions, self.layout.key, [desc(name) for name in self.precedence]
        )


CURRENT_USERS = LatestRecordTable(
    TableLayout(
        "current_users.parquet",
        {**star.USERS.columns, "last_ts": "bigint"},
        key=("user_id",),
    ),
    precedence=("last_ts", "level", "last_name", "first_name", "gender"),
)
CURRENT_SONGS = LatestRecordTable(
    TableLayout(
        "current_songs.parquet",
        {**star.SONGS.columns, "file_date": "date"},
        key=("song_id",),
    ),
    precedence=("file_date", "year", "duration", "title", "artist_id"),
)
START_TIMES = replace(star.TIME, directory="start_times.parquet")


def user_versions(plays: DataFrame) -> DataFrame:
    """Extract one user record per play, in the `CURRENT_USERS` schema."""
    return project(
        plays, CURRENT_USERS.layout.columns, {**LOG_COLUMN_MAP, "last_ts": "ts"}
    )


def song_versions(catalog: DataFrame) -> DataFrame:
    """Return catalog records with a `song_id`, in the `CURRENT_SONGS` schema. Undated records rank as oldest."""
    if "file_date" not in catalog.columns:
        catalog = catalog.withColumn("file_date", lit(None).cast("date"))
    return catalog.where(col("song_id").isNotNull()).select(
        *CURRENT_SONGS.layout.columns
    )


def write_start_times(
    table: StoredTable, plays: DataFrame, mode: str = "error"
) -> None:
    """Build a `START_TIMES` table: the time dimension with one row per start time."""
    table.write(_build_start_times(plays), mode)


def append_start_times(table: StoredTable, plays: DataFrame) -> DataFrame:
    """Append and return the start times not yet in the table. Only the batch's month partitions are read."""
    incoming = _build_start_times(plays)
    existing = table.read(table.layout.folders_of(star.time(plays)))
    missing = materialize(incoming.join(existing, "start_time", "left_anti"))
    table.write(missing, "append")
    return missing


def _build_start_times(plays: DataFrame) -> DataFrame:
    return star.time(plays.select("start_time").distinct().dropna())
