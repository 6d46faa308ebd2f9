"""Handle plays that arrive before their song is in the catalog (a late-arriving dimension).

The fact table's join drops these plays. They are stored in a pending table instead, and moved to a
table of recovered plays once a catalog delivery includes the song.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.rowsets import project
from playmart.plans.catalog_match import (
    RECORDING_KEY,
    select_recordings,
    filter_unmatched_plays,
)
from playmart.plans.events import LOG_COLUMN_MAP
from playmart.plans.star import MONTH_PARTITION_COLUMNS
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize, temporary_steps

_PLAY_COLUMNS = {
    "start_time": "timestamp_ntz",
    "year": "int",
    "month": "int",
    "user_id": "string",
    "level": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}
PENDING_PLAYS = TableLayout(
    "waiting_plays.parquet",
    {**_PLAY_COLUMNS, "artist": "string", "song": "string", "length": "double"},
    MONTH_PARTITION_COLUMNS,
)
RECOVERED_PLAYS = TableLayout(
    "recovered_plays.parquet",
    {
        **_PLAY_COLUMNS,
        "song_id": "string",
        "artist_id": "string",
        "delivered_on": "date",
        "release": "int",
    },
    partition_by=("release",),
)


class LateSongs:
    """Manages the pending and recovered play tables under an output root."""

    def __init__(self, spark: SparkSession, output_root: str):
        self.waiting = StoredTable(spark, output_root, PENDING_PLAYS)
        self.recovered = StoredTable(spark, output_root, RECOVERED_PLAYS)

    def hold(self, plays: DataFrame, catalog: DataFrame, mode: str = "error") -> None:
        """Write plays with no catalog match to the pending table."""
        self.waiting.recover()
        unmatched = filter_unmatched_plays(plays, catalog).withColumns(
            clock.year_and_month(col("start_time"))
        )
        self.waiting.write(
            project(unmatched, PENDING_PLAYS.columns, LOG_COLUMN_MAP), mode
        )

    @temporary_steps()
    def release(self, delivery: DataFrame) -> None:
        """Recover the pending plays that match a catalog delivery, once per song and artist id.

        Recovered plays are partitioned by release number, which only advances once they are removed from
        the pending table. If a run fails between the two steps, the next run overwrites that partition.
        """
        self.waiting.recover()
        release_number = int(self.waiting.last_revision() or 0) + 1
        recordings = (
            select_recordings(delivery, "song_id", "artist_id", "file_date")
            .groupBy(*RECORDING_KEY, "song_id", "artist_id")
            .agg(F.min("file_date").alias("delivered_on"))
        )
        matched = materialize(
            skew_join(self.waiting.read(), recordings, RECORDING_KEY, hot_lookup=True)
        )
        self.recovered.overwrite_folders(
            matched.withColumn("release", lit(release_number))
        )
        partitions = PENDING_PLAYS.folders_of(matched)
        self.waiting.revise(
            filter_unmatched_plays(self.waiting.read(partitions), delivery),
            partitions,
            label=str(release_number),
        )
