"""Convert epoch milliseconds to wall-clock times and calendar parts.

Wall-clock values are `timestamp_ntz`, and nothing here depends on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    dayofmonth,
    dayofweek,
    expr,
    from_utc_timestamp,
    hour,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    try_subtract,
    unix_seconds,
    weekofyear,
    when,
    year,
)

DEFAULT_ZONE = "America/Los_Angeles"

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
MAX_MS = 2**63 - 1

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def midnight_ms(day: date) -> int:
    """Return midnight UTC on `day` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def utc_week_start(ts: int) -> date:
    """Return the Monday of the UTC week containing `ts`, clamped to the supported date range."""
    ordinal = min(
        max(date(1970, 1, 1).toordinal() + ts // DAY_MS, 1), date.max.toordinal()
    )
    return date.fromordinal(ordinal - date.fromordinal(ordinal).weekday())


def is_in_calendar_range(ts: Column) -> Column:
    """Check that `ts` is in years 1 to 9999. Other values convert to null, so a bad timestamp cannot fail a job."""
    return ts.between(midnight_ms(date.min), midnight_ms(date.max) + DAY_MS - 1)


def epoch_seconds(ts: Column) -> Column:
    """Convert epoch milliseconds to fractional epoch seconds."""
    return ts / 1000


def elapsed_ms(start_ts: Column, end_ts: Column) -> Column:
    """Return `end_ts - start_ts` as a double, which is exact for valid timestamps and cannot overflow on invalid ones."""
    return end_ts.cast("double") - start_ts


def floor_to(ts: Column, period_ms: int) -> Column:
    """Round `ts` down to the start of its period, in epoch milliseconds. Also correct before 1970."""
    # Fall back to `ts` when the period start would be below the minimum 64-bit value.
    return coalesce(try_subtract(ts, pmod(ts, lit(period_ms))), ts)


def utc_time(ts: Column) -> Column:
    """Convert `ts` to UTC wall-clock time, truncated toward zero to seconds."""
    return _to_timestamp_ntz(_to_timestamp(ts))


def utc_ms(time: Column) -> Column:
    """Convert UTC wall-clock time to epoch milliseconds. Inverse of `utc_time`."""
    return (time - expr(_EPOCH)).cast("bigint") * 1000


def utc_text(ts: Column) -> Column:
    """Format `utc_time` as `yyyy-MM-dd HH:mm:ss`."""
    # Avoid `date_format`: it uses the session time zone and would shift times in the spring DST gap.
    return utc_time(ts).cast("string")


def utc_hour(ts: Column) -> Column:
    """Return the start of the UTC hour containing `ts`."""
    return utc_time(floor_to(ts, HOUR_MS))


def utc_date(ts: Column) -> Column:
    """Return the UTC date of `ts`."""
    return utc_time(floor_to(ts, DAY_MS)).cast("date")


def local_time(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert `ts` to wall-clock time in `zone`, truncated toward zero to seconds.

    Daylight saving applies, so both occurrences of the repeated autumn hour map to the same values.
    """
    # `from_utc_timestamp` looks up the zone once per task, whereas `convert_timezone` does so for every row.
    return _to_timestamp_ntz(from_utc_timestamp(_to_timestamp(ts), zone))


def week_start(time: Column) -> Column:
    """Truncate a wall-clock time or date to the Monday of its week."""
    return trunc(time.cast("date"), "week")


def year_and_month(time: Column) -> dict[str, Column]:
    """Return the columns used to partition monthly tables and group monthly reports."""
    return {"year": year(time), "month": month(time)}


def calendar_parts(time: Column) -> dict[str, Column]:
    """Extract calendar attributes from a wall-clock time.

    `week` is the ISO week but `year` is the calendar year, so 2018-12-31 is in week 1 of 2018.
    `weekday` ranges from Sunday = 1 to Saturday = 7.
    """
    return {
        "hour": hour(time),
        "day": dayofmonth(time),
        "week": weekofyear(time),
        "month": month(time),
        "year": year(time),
        "weekday": dayofweek(time),
    }


def _to_timestamp(ts: Column) -> Column:
    return when(
        is_in_calendar_range(ts), timestamp_seconds(call_function("div", ts, lit(1000)))
    )


def _to_timestamp_ntz(instant: Column) -> Column:
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * unix_seconds(instant)
