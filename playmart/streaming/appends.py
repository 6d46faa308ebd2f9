"""Append-only streams: cleaned plays, facts and deduplicated events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.functions import clock
from playmart.maintenance.facts import append_plays
from playmart.operators.rowsets import project
from playmart.plans.events import (
    LOG_COLUMN_MAP,
    deduplicate_events,
    event_digest,
    extract_plays,
)
from playmart.plans.star import MONTH_PARTITION_COLUMNS, PLAY_COLUMNS
from playmart.sources.tables import TableLayout, StoredTable
from playmart.streaming.micro_batches import start, utc_week

PLAYS = TableLayout(
    "plays.parquet",
    {
        "start_time": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "ts": "bigint",
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
        "session_id": "bigint",
        "artist": "string",
        "song": "string",
        "length": "double",
        "location": "string",
        "user_agent": "string",
    },
    partition_by=MONTH_PARTITION_COLUMNS,
)
UNIQUE_EVENTS = TableLayout(
    "unique_events.parquet",
    {**schemas.EVENT, "digest": "binary", "week": "date"},
    ("week",),
)


def ingest_plays(
    log: DataFrame,
    table: StoredTable,
    time_zone: str = clock.DEFAULT_ZONE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the plays from a log stream to a `PLAYS` table, partitioned by event month.

    Spark's file sink logs the files of committed micro-batches, and readers see only those.
    """
    plays = extract_plays(log, time_zone).withColumns(
        clock.year_and_month(col("start_time"))
    )
    writer = project(plays, PLAYS.columns, LOG_COLUMN_MAP).writeStream.format("parquet")
    return start(
        writer.option("path", table.path).partitionBy(*table.layout.partition_by),
        table,
        interval,
    )


def append_facts(
    log: DataFrame,
    catalog: DataFrame,
    table: StoredTable,
    time_zone: str = clock.DEFAULT_ZONE,
    interval: str | None = None,
) -> StreamingQuery:
    """Match streamed plays against a static catalog and append them to a new or existing fact table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_plays(table, "stream", batch_df, catalog, part=batch_id)

    plays = extract_plays(log, time_zone).select(*PLAY_COLUMNS)
    return start(plays.writeStream.foreachBatch(append_batch), table, interval)


def drop_repeats(
    log: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events into a `UNIQUE_EVENTS` table, regardless of how late the duplicates arrive.

    Each micro-batch is anti-joined on the table's `digest` column, which also makes replays
    idempotent. No other stored column is read.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        week = utc_week(col("ts"))
        events = deduplicate_events(batch_df).withColumns(
            {"digest": event_digest(), "week": week}
        )
        if table.exists():
            events = events.join(
                table.read(table.layout.folders_of(batch_df.withColumn("week", week))),
                "digest",
                "anti",
            )
        table.write(events, "append")

    return start(
        log.select(*schemas.EVENT).writeStream.foreachBatch(append_batch),
        table,
        interval,
    )
