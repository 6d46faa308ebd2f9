"""Timeliness and completeness metrics for the log feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    try_divide,
    try_sum,
)

from playmart.functions import clock
from playmart.functions.values import all_not_null, is_non_empty
from playmart.operators.numbering import with_running_totals
from playmart.plans.events import SESSION_KEY, is_play


def compute_lateness_curve(log: DataFrame) -> DataFrame:
    """Count `events` and `plays` by `days_late`, the delay from UTC event date to delivery date.
    `arrived_share` is the cumulative share of timestamped events delivered within that delay. Use it to
    decide how long to wait before finalizing a day. Negative delays indicate clock skew.
    """
    days_late = datediff("file_date", clock.utc_date(col("ts"))).alias("days_late")
    counts = log.groupBy(days_late).agg(
        count("*").alias("events"), count_if(is_play()).alias("plays")
    )
    curve = with_running_totals(
        counts.where(all_not_null("days_late")), ["days_late"], events=col("events")
    )
    return curve.select(
        *counts.columns,
        try_divide("events_so_far", "events_in_all").alias("arrived_share")
    )


def lost_events(log: DataFrame) -> DataFrame:
    """Count missing session events, grouped by the `file_date` on which each session first appeared.

    Sequence numbers start at 0 in each session, so every gap below the maximum is an event that never
    arrived, or arrived without a user ID, session ID or sequence number. Events missing from the end
    of a session cannot be detected.
    """
    sequence_number = col("iteminsession")
    sessions = (
        log.where(
            is_non_empty("userid") & all_not_null("sessionid") & (sequence_number >= 0)
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("file_date").alias("file_date"),
            count_distinct(sequence_number).alias("received"),
            F.max(sequence_number).alias("highest"),
        )
    )
    missing_count = col("highest") - col("received") + 1
    return sessions.groupBy("file_date").agg(
        count("*").alias("sessions"),
        count_if(missing_count > 0).alias("sessions_with_gaps"),
        F.sum("received").alias("received_events"),
        try_sum(missing_count).alias("lost_events"),
    )
