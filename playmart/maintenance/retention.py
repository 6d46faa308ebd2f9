"""Retention policy for the fact table: roll expired months up into anonymous daily totals.

Closing a month aggregates its facts into the totals and returns its partitions for the table owner to delete.
Ids increase monotonically, so a cutoff month and a high-water mark identify the facts already aggregated. The next
run is therefore correct however many of them have been deleted, and late-arriving facts are added exactly once.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from playmart.maintenance.ledger import Ledger
from playmart.plans import star
from playmart.sources.files import Location
from playmart.sources.json_feed import Month
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize, temporary_steps

_TOTALS_KEY_COLUMNS = {
    "play_date": "date",
    "year": "int",
    "month": "int",
    "song_id": "string",
    "artist_id": "string",
    "level": "string",
}
DAILY_TOTALS = TableLayout(
    "daily_totals.parquet",
    _TOTALS_KEY_COLUMNS | {"facts": "bigint"},
    star.MONTH_PARTITION_COLUMNS,
)


class _Counted(NamedTuple):
    """Rollup watermark: the totals cover facts from months before `first_kept` with an id of at most `last_id`."""

    first_kept: Month | None = None
    last_id: int = 0

    @classmethod
    def noted(cls, first_kept: list[int] | None = None, last_id: int = 0) -> "_Counted":
        return cls(tuple(first_kept) if first_kept else None, last_id)

    def is_closed(self) -> Column:
        if self.first_kept is None:
            return lit(False)
        cutoff_time = lit(date(*self.first_kept, 1).isoformat()).cast("timestamp_ntz")
        return isnotnull("start_time") & (col("start_time") < cutoff_time)


class Retention:
    """Manages the closed months of the star schema under an output root and their daily `totals`."""

    def __init__(self, spark: SparkSession, output_root: str):
        self._facts, self._time, self.totals = (
            StoredTable(spark, output_root, layout)
            for layout in (star.SONGPLAYS, star.TIME, DAILY_TOTALS)
        )
        # The state is stored inside the fact table's directory so that a full reload, which reassigns ids, clears it.
        self._note = Location(spark, self._facts.path, "_retention")

    def is_closed(self) -> Column:
        """Return a predicate for rows whose `start_time` is in a month that is closed or being closed."""
        state = self._note.read_note()
        return _Counted.noted(
            *state.get("pending", state.get("counted", ()))
        ).is_closed()

    @temporary_steps()
    def close_before(self, cutoff_month: Month) -> list[Location]:
        """Roll up all local months before `cutoff_month` and return the songplays and time partitions to delete.

        Facts are not modified. A month stays closed unless a full reload restores it, in which case closing it again
        replaces its totals. Delete the partitions before the next job appends to the tables, or call this again.
        """
        ledger = Ledger(self._facts)
        ledger.require_finished("closing a month")
        self._facts.recover()
        old_watermark = self._counted()
        new_watermark = _Counted(
            max(cutoff_month, old_watermark.first_kept or cutoff_month),
            ledger.reserve(0),
        )
        if new_watermark != old_watermark:
            revision_id = uuid.uuid4().hex
            self._note.write_note(
                counted=old_watermark, pending=new_watermark, label=revision_id
            )
            self._count(old_watermark, new_watermark.first_kept, revision_id)
        self._note.write_note(counted=new_watermark)
        return [
            Location(table.spark, table.path, partition)
            for table in (self._facts, self._time)
            for partition in _list_partitions_before(table, new_watermark.first_kept)
        ]

    def _counted(self) -> _Counted:
        self.totals.recover()
        state = self._note.read_note()
        is_committed = (
            "label" in state and state["label"] == self.totals.last_revision()
        )
        return _Counted.noted(*state.get("pending" if is_committed else "counted", ()))

    def _count(
        self, watermark: _Counted, cutoff_month: Month, revision_id: str
    ) -> None:
        expired = self._facts.read(_list_partitions_before(self._facts, cutoff_month))
        unprocessed = expired.where(
            ~watermark.is_closed() | (col("songplay_id") > watermark.last_id)
        )
        by_day = unprocessed.withColumn(
            "play_date", col("start_time").cast("date")
        ).groupBy(*_TOTALS_KEY_COLUMNS)
        new_totals = materialize(by_day.agg(count("*").alias("facts")))

        partitions = DAILY_TOTALS.folders_of(new_totals)
        existing_totals = self.totals.read(
            partitions.intersection(
                _list_partitions_before(self.totals, watermark.first_kept)
            )
        )
        merged_totals = (
            existing_totals.unionByName(new_totals)
            .groupBy(*_TOTALS_KEY_COLUMNS)
            .agg(F.sum("facts").alias("facts"))
        )
        self.totals.revise(merged_totals, partitions, label=revision_id)


def _list_partitions_before(
    table: StoredTable, cutoff_month: Month | None
) -> Iterator[str]:
    """Yield the partitions before `cutoff_month` by directory name, without listing the files of retained months."""
    if cutoff_month is None or not table.exists():
        return
    for year in _list_partition_values(Location(table.spark, table.path), "year"):
        for month in _list_partition_values(
            Location(table.spark, table.path, f"year={year}"), "month"
        ):
            if (year, month) < cutoff_month:
                yield table.layout.folder(year, month)


def _list_partition_values(parent: Location, partition_column: str) -> list[int]:
    matches = (
        re.fullmatch(rf"{partition_column}=(-?\d+)", name)
        for name in parent.child_names()
    )
    return sorted(int(match[1]) for match in matches if match)
