"""Streaming play counts over event-time windows. Both jobs take a stream of plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.functions import clock
from playmart.operators.concurrency import run_concurrently
from playmart.operators.ranking import top_per_group
from playmart.sources.tables import TableLayout, StoredTable
from playmart.streaming.micro_batches import WindowedCounts, start

_SONG_COLUMNS = {"artist": "string", "song": "string"}
_COUNT_COLUMNS = {"plays": "bigint", "week": "date"}

HOURLY_PLAYS = TableLayout(
    "hourly_plays.parquet",
    {
        "hour_utc": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
        "week": "date",
    },
    partition_by=("week",),
)
HOURLY_COUNTS = TableLayout(
    "hourly_tallies.parquet",
    {"slot": "bigint", "level": "string", "userid": "string", **_COUNT_COLUMNS},
    partition_by=("week",),
    key=("slot", "level", "userid"),
)
TOO_LATE_PLAYS = TableLayout(
    "too_late_plays.parquet", {**schemas.DELIVERED_EVENT, "batch": "bigint"}, ("batch",)
)
TRENDING_SONGS = TableLayout(
    "trending_songs.parquet",
    {
        "window_start": "timestamp_ntz",
        "position": "int",
        **_SONG_COLUMNS,
        **_COUNT_COLUMNS,
    },
    ("week",),
)
TRENDING_COUNTS = TableLayout(
    "trending_tallies.parquet",
    {"slot": "bigint", **_SONG_COLUMNS, **_COUNT_COLUMNS},
    partition_by=("week",),
    key=("slot", *_SONG_COLUMNS),
)


def count_hourly(
    plays: DataFrame,
    table: StoredTable,
    lateness_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an `HOURLY_PLAYS` table of play counts and exact distinct listeners per UTC hour and level.

    Plays delivered more than `lateness_days` after their event date are quarantined in `TOO_LATE_PLAYS`
    next to the table. Lateness is based on each row's `file_date` rather than a watermark, so it does not
    depend on micro-batch boundaries, and a future-dated event cannot cause others to be dropped.
    Plays dated after the year 9999 cannot be assigned an hour and are also quarantined.
    """
    quarantine_table = StoredTable(table.spark, table.root, TOO_LATE_PLAYS)
    cutoff_ms = (unix_date("file_date").cast("bigint") - lateness_days) * clock.DAY_MS
    is_accepted = (col("ts") >= cutoff_ms) & clock.is_in_calendar_range(col("ts"))

    def aggregate_hourly(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_utc", "level").agg(
            F.sum("plays").alias("plays"), count("*").alias("listeners")
        )

    windowed_counts = WindowedCounts(
        HOURLY_COUNTS, "hour_utc", clock.HOUR_MS, 1, aggregate_hourly
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            table.spark,
            lambda: quarantine_table.overwrite_folders(
                batch_df.where(~is_accepted).withColumn("batch", lit(batch_id))
            ),
            lambda: windowed_counts.add(table, batch_df.where(is_accepted), batch_id),
        )

    return start(
        plays.select(*schemas.DELIVERED_EVENT).writeStream.foreachBatch(process_batch),
        table,
        interval,
    )


def rank_trending(
    plays: DataFrame, table: StoredTable, size: int = 20, interval: str | None = None
) -> StreamingQuery:
    """Maintain a `TRENDING_SONGS` table of the top songs per 24-hour window, sliding every six hours in UTC.

    Counts per six-hour slot are stored next to it for all songs, because late plays can move any song into
    an earlier window's ranking. Plays dated outside the years 1 to 9999 are excluded.
    """

    def rank_top_songs(counts_df: DataFrame) -> DataFrame:
        totals = counts_df.groupBy("window_start", *_SONG_COLUMNS).agg(
            F.sum("plays").alias("plays")
        )
        return top_per_group(
            totals, ["window_start"], [desc("plays"), *_SONG_COLUMNS], size
        )

    windowed_counts = WindowedCounts(
        TRENDING_COUNTS, "window_start", 6 * clock.HOUR_MS, 4, rank_top_songs
    )
    valid_plays = plays.where(clock.is_in_calendar_range(col("ts"))).select(
        "ts", *_SONG_COLUMNS
    )
    return start(
        valid_plays.writeStream.foreachBatch(
            lambda batch_df, batch_id: windowed_counts.add(table, batch_df, batch_id)
        ),
        table,
        interval,
    )
