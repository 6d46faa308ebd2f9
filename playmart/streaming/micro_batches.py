"""Shared utilities for the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playmart.functions import clock
from playmart.operators.rowsets import tagged_union
from playmart.sources.files import join_path
from playmart.sources.layers import LayeredTable
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import cached


def utc_week(ts: Column) -> Column:
    """Return the week partition value for an epoch timestamp: the Monday of its UTC week."""
    return clock.week_start(clock.utc_date(ts))


def start(
    writer: DataStreamWriter, table: StoredTable | LayeredTable, interval: str | None
) -> StreamingQuery:
    """Start the streaming query that writes to `table`, with its checkpoint next to the table."""
    checkpoint_path = join_path(table.root, f"_{table.layout.directory}.progress")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class WindowedCounts:
    """Incrementally maintains a windowed summary table from running play counts (`tallies`) stored next to it.

    A window starts every `slide_ms` and spans `slots` slots of that length. Counts are stored per `slot`,
    identified by its start in epoch milliseconds. `summarize` receives the counts for a set of windows, with
    the window start in the column named by `window`, and returns the summary rows for those windows.
    """

    tallies: TableLayout
    window: str
    slide_ms: int
    slots: int
    summarize: Callable[[DataFrame], DataFrame]

    def add(self, summary_table: StoredTable, plays: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the running counts and recompute only the affected windows.

        The counts table records the last applied batch ID, so replaying a batch is idempotent.
        """
        counts_table = LayeredTable(
            summary_table.spark, summary_table.root, self.tallies
        )
        plays_with_slot = plays.withColumn(
            "slot", clock.floor_to(col("ts"), self.slide_ms)
        )
        with cached(
            plays_with_slot.groupBy(*self.tallies.key).agg(count("*").alias("plays"))
        ) as batch_counts:
            # Safe to collect: slots are bounded by the calendar range, and a batch affects only a few.
            if not (
                affected_slots := {
                    row.slot for row in batch_counts.select("slot").distinct().collect()
                }
            ):
                return
            if counts_table.last_revision() != str(batch_id):
                combined_counts = tagged_union(
                    {
                        "stored": _read_slots(counts_table, affected_slots),
                        "new": batch_counts,
                    },
                    "side",
                )
                totals = combined_counts.groupBy(*self.tallies.key).agg(
                    F.sum("plays").alias("plays"),
                    bool_or(col("side") == "new").alias("changed"),
                )
                counts_table.replace(
                    totals.where("changed").withColumn("week", utc_week(col("slot"))),
                    str(batch_id),
                )
        self._summarize_again(summary_table, counts_table, affected_slots)

    def _summarize_again(
        self,
        summary_table: StoredTable,
        counts_table: LayeredTable,
        affected_slots: set[int],
    ) -> None:
        offsets = [i * self.slide_ms for i in range(self.slots)]
        window_starts = {slot - offset for slot in affected_slots for offset in offsets}
        slot_counts = _read_slots(
            counts_table,
            {start_ms + offset for start_ms in window_starts for offset in offsets},
        )
        exploded_df = slot_counts.withColumn(
            "begin", explode(array(*(col("slot") - offset for offset in offsets)))
        )
        window_counts = exploded_df.where(_is_in("begin", window_starts)).withColumn(
            self.window, clock.utc_time(col("begin"))
        )
        updates_df = self.summarize(window_counts).withColumn(
            "week", clock.week_start(col(self.window))
        )

        summary_table.recover()
        if not summary_table.exists():
            summary_table.overwrite_folders(updates_df)
            return
        partitions = _week_partitions(summary_table.layout, window_starts)
        existing_df = summary_table.read(partitions).withColumn(
            "begin", clock.utc_ms(col(self.window))
        )
        summary_table.revise(
            existing_df.where(~_is_in("begin", window_starts))
            .drop("begin")
            .unionByName(updates_df),
            partitions,
        )


def _read_slots(counts_table: LayeredTable, slots: set[int]) -> DataFrame:
    return counts_table.read(
        _week_partitions(counts_table.layout, slots),
        only=lambda df: df.where(_is_in("slot", slots)),
    )


def _week_partitions(layout: TableLayout, timestamps: set[int]) -> set[str]:
    return {layout.folder(clock.utc_week_start(ts)) for ts in timestamps}


def _is_in(column: str, timestamps: set[int]) -> Column:
    """Build a literal IN filter, which, unlike a join, allows Parquet predicate pushdown."""
    return expr(f"{column} IN ({', '.join(f'{ts}L' for ts in sorted(timestamps))})")
