"""Classify log events as plays, incomplete plays or non-play events, and list any missing fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from playmart import schemas
from playmart.functions.clock import DEFAULT_ZONE
from playmart.operators.concurrency import run_concurrently
from playmart.plans import events
from playmart.sources.tables import TableLayout, StoredTable

_TIMED_EVENT_SCHEMA = {
    **schemas.DELIVERED_EVENT,
    "epoch_seconds": "double",
    "utc_text": "string",
    "start_time": "timestamp_ntz",
}
CLEAN_PLAYS = TableLayout("clean_plays.parquet", _TIMED_EVENT_SCHEMA)
INCOMPLETE_PLAYS = TableLayout(
    "incomplete_plays.parquet", {**_TIMED_EVENT_SCHEMA, "missing": "string"}
)


def classify_events(log: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the derived time columns, the list of `missing` required fields and a `verdict` to each event.
    The verdict is `play`, `incomplete` or `not_a_play`.
    """
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in events.REQUIRED_PLAY_COLUMNS)
    )
    classification = (
        when(events.is_play(), "play")
        .when(events.is_play_page(), "incomplete")
        .otherwise("not_a_play")
    )
    return events.with_time_columns(log, time_zone).withColumns(
        {"missing": missing_fields, "verdict": classification}
    )


def write_classified_plays(
    classified_events: DataFrame, output_root: str, mode: str = "error"
) -> None:
    """Write complete plays to `CLEAN_PLAYS` and quarantine incomplete ones in `INCOMPLETE_PLAYS`."""
    spark = classified_events.sparkSession

    def write_table(layout: TableLayout, classification: str) -> None:
        StoredTable(spark, output_root, layout).write(
            classified_events.where(col("verdict") == classification), mode
        )

    run_concurrently(
        spark,
        lambda: write_table(CLEAN_PLAYS, "play"),
        lambda: write_table(INCOMPLETE_PLAYS, "incomplete"),
    )
