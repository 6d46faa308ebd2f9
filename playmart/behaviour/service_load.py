"""Operational metrics from the activity log: playback concurrency and request error rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from playmart.functions import clock
from playmart.functions.values import all_not_null, is_non_empty
from playmart.plans.events import has_plausible_length


def hourly_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Return peak concurrency and when it was first reached for each UTC hour in which a play starts.

    Plays are assumed to run their full length, rounded up to whole seconds. They are split at hour
    boundaries so that a sweep line can process each hour independently, with at most one row per millisecond.
    """
    hour = col("hour")
    ts = col("ts")
    end = col("end")
    hours_covered = sequence(
        clock.floor_to(ts, clock.HOUR_MS),
        clock.floor_to(end - 1, clock.HOUR_MS),
        lit(clock.HOUR_MS),
    )
    boundary_events = array(
        struct(
            greatest(ts, hour).alias("at"),
            lit(1).alias("change"),
            (ts >= hour).alias("is_start"),
        ),
        struct(end.alias("at"), lit(-1).alias("change"), lit(False).alias("is_start")),
    )
    deltas = (
        plays.where(has_plausible_length() & clock.is_in_calendar_range(ts))
        .select(ts, (ts + 1000 * ceil("length")).alias("end"))
        .withColumn("hour", explode(hours_covered))
        .select(hour, inline(boundary_events))
        .where(col("at") < hour + clock.HOUR_MS)
        .groupBy(hour, "at")
        .agg(F.sum("change").alias("change"), count_if("is_start").alias("starts"))
    )
    peaks = (
        deltas.withColumn(
            "running", F.sum("change").over(Window.partitionBy(hour).orderBy("at"))
        )
        .groupBy(hour)
        .agg(
            F.sum("starts").alias("starts"),
            F.max("running").alias("peak"),
            F.min(struct(-col("running"), "at"))["at"].alias("peak_ts"),
        )
    )
    return peaks.where(col("starts") > 0).select(
        clock.utc_time(hour).alias("hour_utc"), "starts", "peak", "peak_ts"
    )


def detect_error_spikes(
    log: DataFrame, baseline_days: int = 7, spike_factor: int = 3
) -> DataFrame:
    """Compute error rates per UTC day. `is_spike` is true if a day's rate exceeds `spike_factor` times
    the rate over the preceding `baseline_days` calendar days.
    """
    is_error = col("status") >= 400
    daily_counts = (
        log.where(all_not_null("ts", "status"))
        .groupBy(clock.utc_date(col("ts")).alias("day"))
        .agg(
            count("*").alias("requests"),
            count_if(is_error).alias("errors"),
            count_distinct(
                when(is_error & is_non_empty("userid"), col("userid"))
            ).alias("accounts_hit"),
        )
    )
    is_current = col("age") == 0
    with_baseline = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", "age").alias("utc_date"))
        .agg(
            *(
                F.sum(when(is_current, col(name))).alias(name)
                for name in ("requests", "errors", "accounts_hit")
            ),
            *(
                F.sum(when(~is_current, col(name))).alias(f"past_{name}")
                for name in ("requests", "errors")
            ),
        )
        .where(col("requests").isNotNull())
    )
    # Compare the rates by cross-multiplying as decimals to avoid rounding and overflow.
    errors, past_errors = (
        col(name).cast("decimal(19, 0)") for name in ("errors", "past_errors")
    )
    is_spike = (
        errors * col("past_requests") > past_errors * col("requests") * spike_factor
    )
    return with_baseline.select(
        "utc_date",
        "requests",
        "errors",
        "accounts_hit",
        (col("errors") / col("requests")).alias("error_rate"),
        (col("past_errors") / col("past_requests")).alias("baseline_rate"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )
