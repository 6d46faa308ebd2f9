"""Append to and reload the fact table without disturbing the surrogate ids already assigned.

These jobs also anonymize every fact they derive for an erased account. Months expired by the
retention policy are neither reloaded nor reported as stale.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    count_if,
    explode,
    least,
    lit,
    trunc,
)

from playmart import schemas
from playmart.functions import clock
from playmart.functions.values import fingerprint
from playmart.maintenance.ledger import Append, Ledger
from playmart.maintenance.retention import Retention
from playmart.maintenance.suppression import SuppressionList
from playmart.operators.joins import skew_join
from playmart.operators.rowsets import project, tagged_union
from playmart.plans import star
from playmart.plans.catalog_match import RECORDING_KEY, select_recordings
from playmart.plans.events import (
    LOG_COLUMN_MAP,
    deduplicate_events,
    event_digest,
    is_play,
    extract_plays,
)
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import materialize, temporary_steps

# A delivery spanning more months than this is compared with the full history, without pruning.
_MAX_PRUNED_MONTHS = 48

# Fact columns sourced from the catalog, and those sourced from the play (excluding the time).
_SONG_COLUMNS = ("song_id", "artist_id")
_LISTENER_COLUMNS = tuple(
    name for name in star.FACT_ORDER if name not in ("start_time", *_SONG_COLUMNS)
)


@temporary_steps()
def append_delivery(
    table: StoredTable,
    name: str,
    delivery: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    zone: str = clock.DEFAULT_ZONE,
) -> None:
    """Append the facts of a named log delivery, skipping events already in `history`."""
    append_name = f"delivery-{name}"
    if Ledger(table).is_done(append_name):
        return
    digest = event_digest().alias("digest")
    incoming = materialize(
        extract_plays(delivery, zone).select(*star.PLAY_COLUMNS, "ts", digest)
    )
    seen_digests = (
        history.where(is_play() & _delivery_time_filter(incoming))
        .select(digest)
        .distinct()
    )
    new_plays = skew_join(incoming, seen_digests, ["digest"], "left_anti").select(
        *star.PLAY_COLUMNS
    )
    append_plays(table, append_name, materialize(new_plays), catalog)


@temporary_steps()
def append_plays(
    table: StoredTable, name: str, plays: DataFrame, catalog: DataFrame, part: int = 0
) -> None:
    """Append the facts of `plays` exactly once per `name` and `part`, continuing the table's id sequence.

    Parts with the same name, such as the micro-batches of a stream, must arrive in order. Ids are
    reserved in the ledger before any row is written. A retry finds the ledger entry, assigns the
    same ids again, and appends only the missing facts.
    """
    ledger = Ledger(table)
    if ledger.is_done(name, part):
        return
    table.recover()
    facts = _apply_suppression(table, star.songplays(plays, catalog))
    count = facts.count()
    prior = ledger.appends.get(name)
    if prior and (prior.part, prior.count) == (part, count):
        missing = _offset_ids(facts, prior.offset).join(
            _read_appended_ids(table, prior), "songplay_id", "left_anti"
        )
        table.write(missing, "append")
    elif prior is None or prior.done or _read_appended_ids(table, prior).isEmpty():
        table.write(
            _offset_ids(facts, ledger.begin(name, part, count).offset),
            "append",
            clustered=True,
        )
    else:
        raise ValueError(
            f"Append {name!r} was interrupted; finish it with the plays and catalog it began with"
        )
    ledger.finish(name)


@temporary_steps()
def reload_month(
    table: StoredTable,
    log: DataFrame,
    catalog: DataFrame,
    year: int,
    month: int,
    zone: str = clock.DEFAULT_ZONE,
) -> None:
    """Rebuild the facts of one UTC month from the deduplicated events in `log`.

    A UTC month spans two local-month partitions. Only those two are rewritten, and their rows from
    adjacent months keep their ids. Reloaded facts get previously unused ids.
    """
    table.recover()
    (start_ms, end_ms), (first, last) = _utc_month_bounds(
        year, month
    ), local_month_bounds(year, month, zone)
    # Stored facts only have a local time. Filtering old and new rows with the same predicate ensures
    # none is dropped or duplicated, even when a DST transition falls on the month boundary.
    in_month = col("start_time").between(first, last) & _is_retained(table)
    candidates = log.where(
        col("ts").between(start_ms - clock.DAY_MS, end_ms + clock.DAY_MS)
    )
    facts = star.songplays(
        _materialize_plays(deduplicate_events(candidates), zone).where(in_month),
        catalog,
    )

    bounds = table.spark.range(1).select(
        explode(array(first, last)).alias("start_time")
    )
    partitions = table.layout.folders_of(
        bounds.withColumns(clock.year_and_month(col("start_time")))
    )
    adjacent_facts = table.read(partitions).where(~in_month)
    renumbered = _offset_ids(
        _apply_suppression(table, facts), Ledger(table).reserve(facts.count())
    )
    table.revise(adjacent_facts.unionByName(renumbered), partitions, clustered=True)


def local_month_bounds(year: int, month: int, zone: str) -> tuple[Column, Column]:
    """Return the first and last local `start_time` of a UTC month."""
    start_ms, end_ms = _utc_month_bounds(year, month)
    return clock.local_time(lit(start_ms), zone), clock.local_time(
        lit(end_ms - 1000), zone
    )


def stale_months(
    table: StoredTable,
    log: DataFrame,
    catalog: DataFrame,
    zone: str = clock.DEFAULT_ZONE,
) -> DataFrame:
    """Report what `reload_month` would change in each UTC month, without modifying the table.

    `due_facts` is the count expected from the deduplicated log. Late events and new catalog records
    appear as `missing_facts`, and events that were loaded twice as `surplus_facts`.
    Only counts are needed, so fingerprints are shuffled instead of full rows.
    """
    stored = table.read().select(
        "start_time", _listener_fingerprint(), fingerprint(*_SONG_COLUMNS).alias("song")
    )
    fact_counts = (
        tagged_union(
            {
                "stored": stored,
                "due": _expected_fingerprints(table, log, catalog, zone),
            },
            "side",
        )
        .where(_is_retained(table))
        .groupBy("start_time", fingerprint("listener", "song").alias("fact"))
        .agg(*(count_if(col("side") == side).alias(side) for side in ("stored", "due")))
    )
    utc_time = convert_timezone(lit(zone), lit("UTC"), "start_time")
    matched_count = least("stored", "due")
    return (
        fact_counts.withColumns(clock.year_and_month(utc_time))
        .groupBy("year", "month")
        .agg(
            F.sum("stored").alias("stored_facts"),
            F.sum("due").alias("due_facts"),
            F.sum(col("due") - matched_count).alias("missing_facts"),
            F.sum(col("stored") - matched_count).alias("surplus_facts"),
        )
    )


def _expected_fingerprints(
    table: StoredTable, log: DataFrame, catalog: DataFrame, zone: str
) -> DataFrame:
    """Return the `start_time`, `listener` and `song` of each fact expected from the deduplicated log."""
    recording = fingerprint(*RECORDING_KEY).alias("recording")
    plays = extract_plays(log, zone).select(
        "*", fingerprint(*schemas.EVENT).alias("event"), recording
    )
    projected = project(
        plays, ["event", "recording", "start_time", *_LISTENER_COLUMNS], LOG_COLUMN_MAP
    )
    events = _apply_suppression(table, projected).select(
        "event", "recording", "start_time", _listener_fingerprint()
    )
    songs = select_recordings(catalog, *_SONG_COLUMNS).select(
        recording, fingerprint(*_SONG_COLUMNS).alias("song")
    )
    deduplicated = events.distinct().drop("event")
    return skew_join(
        deduplicated, songs, ["recording"], hot_lookup=True, source=plays
    ).drop("recording")


def _listener_fingerprint() -> Column:
    return fingerprint(
        *(col(name).cast(star.SONGPLAYS.columns[name]) for name in _LISTENER_COLUMNS)
    ).alias("listener")


def _utc_month_bounds(year: int, month: int) -> tuple[int, int]:
    return clock.midnight_ms(date(year, month, 1)), clock.midnight_ms(
        date(year + month // 12, month % 12 + 1, 1)
    )


def _is_retained(table: StoredTable) -> Column:
    return ~Retention(table.spark, table.root).is_closed()


def _apply_suppression(table: StoredTable, facts: DataFrame) -> DataFrame:
    return SuppressionList(table.spark, table.root).blank(facts)


def _materialize_plays(events: DataFrame, zone: str) -> DataFrame:
    """Materialize the plays, since the catalog join reads them more than once and computing them needs a shuffle."""
    return materialize(extract_plays(events, zone).select(*star.PLAY_COLUMNS))


def _delivery_time_filter(delivery: DataFrame) -> Column:
    """Build a predicate covering the whole delivery, with one `ts` range per month that has events.

    A duplicate has the same timestamp as its original, so Parquet can skip history outside these ranges.
    """
    by_month = delivery.groupBy(trunc(clock.utc_date(col("ts")), "month"))
    spans = by_month.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).take(
        _MAX_PRUNED_MONTHS + 1
    )
    if len(spans) > _MAX_PRUNED_MONTHS:
        return lit(True)
    return reduce(
        or_, (col("ts").between(span.first, span.last) for span in spans), lit(False)
    )


def _read_appended_ids(table: StoredTable, append: Append) -> DataFrame:
    ids = table.read().select("songplay_id")
    return ids.where(
        col("songplay_id").between(append.offset + 1, append.offset + append.count)
    )


def _offset_ids(facts: DataFrame, offset: int) -> DataFrame:
    return facts.withColumn("songplay_id", col("songplay_id") + offset)
