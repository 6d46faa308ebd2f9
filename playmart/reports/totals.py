"""Listening aggregates by calendar period, hour of week and device platform."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping,
    lag,
    lit,
    row_number,
    when,
)

from playmart.functions import clock
from playmart.functions.values import device_platform
from playmart.operators.joins import with_group_total
from playmart.plans.catalog_match import join_weighted_matches
from playmart.plans.events import is_free, is_paid
from playmart.sources.workspace import materialize, materialize_and_measure

_GRAINS = {
    "day": ["year", "month", "day"],
    "month": ["year", "month"],
    "year": ["year"],
    "all": [],
}


def period_rollup(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return exact fact, listener and song counts by day, month, year and overall, per level and for `all_levels`.

    Facts are pre-aggregated to daily rows per listener and, separately, per song. Each listener or song is counted
    on its first row in a period. This makes the distinct counts additive, so only the daily counts are expanded
    across the eight grouping sets.
    """
    facts = join_weighted_matches(
        plays.withColumn("date", col("start_time").cast("date")), catalog, "song_id"
    )
    id_cols = ["userid", "song_id"]
    # A daily row has either a `userid` or a `song_id`. Every fact has a listener, so `userid` rows sum to all facts.
    daily = facts.groupingSets(
        [["date", "level", id_col] for id_col in id_cols], "date", "level", *id_cols
    ).agg(F.sum("facts").alias("facts"))
    # Each window partition has at most one row per day and level, regardless of play count.
    with_prefix = daily.withColumn("shared", _common_date_prefix_length(*id_cols))
    with_prefix = with_prefix.withColumn(
        "shared_on_level", _common_date_prefix_length(*id_cols, "level")
    )
    daily_counts = with_prefix.groupBy(
        "date", "level", "shared", "shared_on_level"
    ).agg(
        F.sum(when(col("userid").isNotNull(), col("facts"))).alias("facts"),
        count("userid").alias("listeners"),
        count("song_id").alias("songs"),
    )
    return _sum_by_period(daily_counts.withColumns(clock.calendar_parts(col("date"))))


def _common_date_prefix_length(*partition_cols: str) -> Column:
    """Count the leading date parts (year, month, day) that match the previous row; -1 for a partition's first row."""
    window = Window.partitionBy(*partition_cols).orderBy("date")
    current = clock.calendar_parts(col("date"))
    previous = clock.calendar_parts(lag("date").over(window))
    prefix_length = when(row_number().over(window) == 1, -1)
    for index, part in enumerate(_GRAINS["day"]):
        prefix_length = prefix_length.when(
            ~current[part].eqNullSafe(previous[part]), index
        )
    return prefix_length.otherwise(len(_GRAINS["day"]))


def _sum_by_period(daily_counts: DataFrame) -> DataFrame:
    grouping_sets = [
        [*period, *level] for period in _GRAINS.values() for level in (["level"], [])
    ]
    grain = coalesce(
        *(when(grouping(part) == 0, part) for part in ("day", "month", "year")),
        lit("all"),
    )
    all_levels = grouping("level") == 1
    # A row is a listener's or song's first in a period unless all the period's date parts match the previous row.
    num_date_parts = sum(1 - grouping(part) for part in _GRAINS["day"])
    is_first = (
        when(all_levels, col("shared")).otherwise(col("shared_on_level"))
        < num_date_parts
    )
    totals = daily_counts.groupingSets(grouping_sets, *_GRAINS["day"], "level").agg(
        grain.alias("grain"),
        all_levels.alias("all_levels"),
        F.sum("facts").alias("facts"),
        *(
            F.sum(when(is_first, col(name)).otherwise(0)).alias(name)
            for name in ("listeners", "songs")
        ),
    )
    return totals.select(
        "grain", *_GRAINS["day"], "all_levels", "level", "facts", "listeners", "songs"
    )


def plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Count plays and listeners for each of the 168 local hours of the week, including hours with no plays."""
    hours_of_week = plays.sparkSession.range(7 * 24, numPartitions=1).select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    counts = (
        plays.withColumns(clock.calendar_parts(col("start_time")))
        .groupBy("weekday", "hour")
        .agg(
            count("*").alias("plays"),
            count_if(is_free()).alias("free_plays"),
            count_if(is_paid()).alias("paid_plays"),
            count_distinct("userid").alias("listeners"),
        )
    )
    counts, metrics = materialize_and_measure(counts, plays=F.sum("plays"))
    share = col("plays") / (metrics["plays"] or 1)
    return (
        hours_of_week.join(counts, ["weekday", "hour"], "left")
        .withColumn("share", share)
        .fillna(0)
    )


def platform_shares(plays: DataFrame) -> DataFrame:
    """Count plays and listeners by local month and device platform, with each platform's `share` of monthly plays."""
    counts = (
        plays.withColumns(clock.year_and_month(col("start_time")))
        .groupBy("year", "month", device_platform(col("useragent")).alias("platform"))
        .agg(
            count("*").alias("plays"),
            count_if(is_paid()).alias("paid_plays"),
            count_distinct("userid").alias("listeners"),
        )
    )
    with_totals = with_group_total(
        materialize(counts), ["year", "month"], F.sum("plays"), "month_plays"
    )
    return with_totals.select(
        *counts.columns, (col("plays") / col("month_plays")).alias("share")
    )
