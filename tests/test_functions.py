"""Tests for column expressions, covering calendar edge cases and boundary values."""

import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, struct

from playmart.functions import clock, values
from tests.made_up import INFINITY, NAN, at


def evaluate_expression(spark, sql_type, inputs, expression):
    df = spark.range(1).select(
        explode(lit(list(inputs)).cast(f"array<{sql_type}>")).alias("value")
    )
    return [row[0] for row in df.select(expression(col("value"))).collect()]


# Epoch milliseconds -> (local time, hour, day, week, month, year, weekday).
EXPECTED_TIME_PARTS = {
    1541030400000: (
        "2018-10-31 17:00:00",
        17,
        31,
        44,
        10,
        2018,
        4,
    ),  # November in UTC only
    1541320200999: (
        "2018-11-04 01:30:00",
        1,
        4,
        44,
        11,
        2018,
        1,
    ),  # DST overlap, first occurrence
    1541323800000: (
        "2018-11-04 01:30:00",
        1,
        4,
        44,
        11,
        2018,
        1,
    ),  # DST overlap, second occurrence
    1520762399000: (
        "2018-03-11 01:59:59",
        1,
        11,
        10,
        3,
        2018,
        1,
    ),  # just before the DST gap
    1520762400000: ("2018-03-11 03:00:00", 3, 11, 10, 3, 2018, 1),  # one second later
    1546286400000: (
        "2018-12-31 12:00:00",
        12,
        31,
        1,
        12,
        2018,
        2,
    ),  # ISO week 1 in December
    1609531200000: (
        "2021-01-01 12:00:00",
        12,
        1,
        53,
        1,
        2021,
        6,
    ),  # ISO week 53 in January
    -1500: ("1969-12-31 15:59:59", 15, 31, 1, 12, 1969, 4),  # truncated toward zero
}


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_local_time_and_calendar_parts_ignore_session_time_zone(
    spark, configure, session_zone
):
    configure("spark.sql.session.timeZone", session_zone)

    def build_time_struct(ts):
        local_ts = clock.local_time(ts)
        return struct(local_ts.cast("string"), *clock.calendar_parts(local_ts).values())

    assert evaluate_expression(
        spark, "bigint", EXPECTED_TIME_PARTS, build_time_struct
    ) == list(EXPECTED_TIME_PARTS.values())


def test_local_time_uses_given_time_zone(spark):
    times = evaluate_expression(
        spark,
        "bigint",
        [at("2018-11-30 20:00")],
        lambda ts: clock.local_time(ts, "Asia/Kolkata"),
    )
    assert times == [datetime(2018, 12, 1, 1, 30)]


def test_utc_text_ignores_dst_gap_in_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert evaluate_expression(
        spark, "bigint", [at("2019-03-10 02:30")], clock.utc_text
    ) == ["2019-03-10 02:30:00"]


def test_epoch_seconds_preserves_fractional_seconds(spark):
    assert evaluate_expression(
        spark, "bigint", [1999, -1500, None], clock.epoch_seconds
    ) == [1.999, -1.5, None]


def test_utc_date_and_hour_round_down_before_epoch(spark):
    assert evaluate_expression(spark, "bigint", [-1, 0], clock.utc_date) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate_expression(spark, "bigint", [-1], clock.utc_hour) == [
        datetime(1969, 12, 31, 23)
    ]


@pytest.mark.parametrize(
    "convert", [clock.local_time, clock.utc_text, clock.utc_date, clock.utc_hour]
)
def test_null_or_out_of_range_timestamp_returns_null(spark, convert):
    assert (
        evaluate_expression(
            spark, "bigint", [None, 10**18, 2**63 - 1, -(2**63)], convert
        )
        == [None] * 4
    )


def test_normalized_text(spark):
    texts = [
        "  The   DUO ",
        unicodedata.normalize("NFD", "CAFÉ 한글"),
        "a\tb",
        "ﬁ",
        "",
        None,
    ]
    assert evaluate_expression(spark, "string", texts, values.normalized_text) == [
        "the duo",
        "café 한글",
        "a\tb",
        "ﬁ",
        "",
        None,
    ]


def test_device_platform(spark):
    user_agents = [
        '"Player ( Pad ) (Desk)"',
        "Player (Desk; 1)",
        "Player (desk",
        "Player ( ; 2)",
        "Player",
        None,
    ]
    assert evaluate_expression(
        spark, "string", user_agents, values.device_platform
    ) == ["Pad", "Desk", "desk", *["unknown"] * 3]


def test_value_predicates_never_return_null(spark):
    numbers = [-1.0, NAN, INFINITY, -INFINITY, None]
    assert evaluate_expression(
        spark, "double", numbers, lambda _: values.is_finite("value")
    ) == [True, *[False] * 4]
    assert evaluate_expression(
        spark, "string", [" ", "", None], lambda _: values.is_non_empty("value")
    ) == [True, False, False]
