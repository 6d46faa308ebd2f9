"""Listener activity and retention metrics. Plays are aggregated to one row per listener and day or week
before any window function, so the date range bounds the partition size even for the most active account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playmart.functions import clock
from playmart.plans.events import has_plausible_length, is_paid


def active_listeners(
    plays: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return exact rolling active listener counts and new listener counts for each local day with a play.

    `window_sizes` is in days. Each active day counts until the listener's next active day, so a listener
    contributes at most once per window and a sum can replace the distinct count.
    """
    user_window = Window.partitionBy("userid").orderBy("day")
    days_to_next = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_sizes))
    )
    active_days = plays.select(
        "userid", col("start_time").cast("date").alias("day")
    ).distinct()
    exploded_counts = (
        active_days.select(
            "day",
            days_to_next.alias("reach"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "reach")
        .agg(count("*").alias("listeners"), count_if("is_first").alias("newcomers"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    )
    daily_counts = exploded_counts.groupBy(
        date_add("day", "age").alias("play_date")
    ).agg(
        *(
            F.sum(when(col("age") < days, col("listeners"))).alias(f"listeners_{days}d")
            for days in window_sizes
        ),
        F.sum(when(col("age") == 0, col("newcomers"))).alias("new_listeners"),
    )
    return daily_counts.where(col("new_listeners").isNotNull())


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the local week of each listener's first play."""
    active_weeks = plays.select(
        "userid", clock.week_start(col("start_time")).alias("week")
    ).distinct()
    cohort_activity = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active"))
    )
    # Every member is active in the cohort's first week, so the maximum weekly count is the cohort size.
    size = F.max("active").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        size.alias("cohort_size"),
        "active",
        (col("active") / size).alias("retention"),
    )


def listener_profiles(plays: DataFrame) -> DataFrame:
    """Return each listener's play totals, active days, longest daily streak and most played artist."""
    daily_activity = plays.groupBy(
        "userid", col("start_time").cast("date").alias("day")
    ).agg(
        count("*").alias("plays"),
        count_if(is_paid()).alias("paid_plays"),
        F.sum(when(has_plausible_length(), col("length")).otherwise(0.0)).alias(
            "seconds"
        ),
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    continues_streak = datediff("day", lag("day").over(user_window)).eqNullSafe(1)
    streak_start = F.max(when(~continues_streak, col("day"))).over(user_window)
    activity = (
        daily_activity.withColumn("streak", datediff("day", streak_start) + 1)
        .groupBy("userid")
        .agg(
            *(F.sum(name).alias(name) for name in ("plays", "paid_plays", "seconds")),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("day").alias("active_days"),
            F.max("streak").cast("bigint").alias("longest_streak"),
        )
    )
    artist_stats = (
        plays.where(col("artist").isNotNull())
        .groupBy("userid", "artist")
        .count()
        .groupBy("userid")
        .agg(
            count("*").alias("artists"),
            F.min(struct(-col("count"), "artist"))["artist"].alias("top_artist"),
        )
    )
    return (
        activity.join(artist_stats, "userid", "left")
        .fillna({"artists": 0})
        .withColumnRenamed("userid", "user_id")
    )
