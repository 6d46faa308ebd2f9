"""Stateful streaming jobs keyed by listener. Both take a stream of plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, lit, struct
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import clock
from playmart.sources.layers import LayeredTable
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import cached
from playmart.streaming.micro_batches import start, utc_week

_INTERVAL_COLUMNS = {"first_ts": "bigint", "last_ts": "bigint", "plays": "bigint"}
LISTENERS = TableLayout(
    "listeners.parquet",
    {"user_id": "string", "level": "string", "location": "string", **_INTERVAL_COLUMNS},
    key=("user_id",),
)
ACTIVITY_INTERVALS = TableLayout(
    "stretches.parquet",
    {"user_id": "string", **_INTERVAL_COLUMNS, "week": "date"},
    partition_by=("week",),
)

INACTIVITY_GAP_MS = 30 * 60 * 1000


def track_listeners(
    plays: DataFrame, table: LayeredTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain a `LISTENERS` table with each listener's play count and latest level and location.

    The state is only one row per listener, so Spark's streaming aggregation manages it. Each micro-batch
    upserts only the changed listeners, which is idempotent.
    """
    totals = plays.groupBy(col("userid").alias("user_id")).agg(
        F.max(struct(col("ts").alias("last_ts"), "level", "location")).alias("latest"),
        F.min("ts").alias("first_ts"),
        count("*").alias("plays"),
    )

    writer = totals.select(
        "user_id", "latest.*", "first_ts", "plays"
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda updates_df, _: table.replace(updates_df)),
        table,
        interval,
    )


def track_stretches(
    plays: DataFrame,
    table: StoredTable,
    silence_ms: int = INACTIVITY_GAP_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize plays into an `ACTIVITY_INTERVALS` table, splitting on inactivity gaps longer than `silence_ms`.

    A late play may extend an interval or merge two. Intervals are partitioned by the week in which they
    end, and only partitions with an interval that the micro-batch may affect are rewritten.
    """
    if not 0 < silence_ms <= clock.DAY_MS:
        raise ValueError(
            f"silence_ms must be positive and at most a day, not {silence_ms}"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        if table.last_revision() == str(batch_id):
            return
        # Plays in the same slot of `silence_ms` always belong to one interval. Pre-aggregating by slot
        # reduces even the most active account to a few dozen rows per day.
        slot_totals = batch_df.groupBy(
            "user_id", clock.floor_to(col("ts"), silence_ms).alias("slot")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("plays"),
        )
        with cached(_with_week_partition(slot_totals)) as new_intervals:
            partitions = ACTIVITY_INTERVALS.folders_of(new_intervals)
            if partitions and table.exists():
                partitions |= ACTIVITY_INTERVALS.folders_of(
                    _read_boundary_intervals(table.read(), new_intervals, silence_ms)
                )
            table.revise(
                _merge_intervals(
                    table.read(partitions).unionByName(new_intervals), silence_ms
                ),
                partitions,
                label=str(batch_id),
            )

    return start(
        plays.select(col("userid").alias("user_id"), "ts").writeStream.foreachBatch(
            merge_batch
        ),
        table,
        interval,
    )


def _with_week_partition(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("week", utc_week(col("last_ts"))).select(
        *ACTIVITY_INTERVALS.columns
    )


def _read_boundary_intervals(
    existing_intervals: DataFrame, new_intervals: DataFrame, silence_ms: int
) -> DataFrame:
    """Return existing intervals that may merge with a new one from another week. All are near a week boundary."""
    dated_intervals = new_intervals.where(col("week").isNotNull())
    merge_bounds = dated_intervals.groupBy(
        "user_id", col("week").alias("new_week")
    ).agg(
        (F.min("first_ts") - silence_ms).alias("since"),
        (F.max("last_ts") + silence_ms).alias("until"),
    )
    first_week = dated_intervals.agg(F.min("week")).first()[0]
    recent_intervals = existing_intervals.where(
        col("week") >= date_sub(lit(first_week), 7)
    )
    is_near_boundary = utc_week(col("first_ts") - silence_ms) != utc_week(
        col("last_ts") + 2 * silence_ms
    )
    overlaps_bounds = (col("last_ts") >= col("since")) & (
        col("first_ts") <= col("until")
    )
    return (
        recent_intervals.where(is_near_boundary)
        .join(merge_bounds, "user_id")
        .where(overlaps_bounds)
    )


def _merge_intervals(intervals: DataFrame, silence_ms: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_intervals = (
        intervals.withColumn(
            "after_silence",
            clock.elapsed_ms(previous_max_ts, col("first_ts")) > silence_ms,
        )
        .withColumn("stretch", count_if("after_silence").over(user_window))
        .groupBy("user_id", "stretch")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
        )
    )
    return _with_week_partition(merged_intervals)
