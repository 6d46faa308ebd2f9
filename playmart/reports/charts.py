"""Song and artist rankings by fact count, where a fact is a play joined to a matching catalog row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    floor,
    lag,
    struct,
    try_divide,
    when,
)

from playmart.functions import clock
from playmart.functions.values import all_not_null, is_valid_coordinate
from playmart.operators.joins import skew_join
from playmart.operators.numbering import with_running_totals
from playmart.operators.ranking import top_per_group
from playmart.plans.catalog_match import join_weighted_matches
from playmart.sources.workspace import materialize


def weekly_chart(plays: DataFrame, catalog: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top songs per local week, with the previous week's position and cumulative weeks on the chart."""
    counts = (
        join_weighted_matches(plays, catalog.where(all_not_null("song_id")), "song_id")
        .groupBy(clock.week_start(col("start_time")).alias("week_start"), "song_id")
        .agg(*_audience_aggregates())
    )
    chart = top_per_group(counts, ["week_start"], [desc("facts"), "song_id"], top_n)
    # A song has at most one row per week, so the window partitions are small.
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(song_window) == date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "position",
        "song_id",
        "facts",
        "listeners",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        count("*").over(song_window).alias("weeks_on_chart"),
    )


def top_local_artists(
    plays: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top artists per listener location, with their local `share` and its `lift` over their
    share across all locations.
    """
    facts = join_weighted_matches(
        plays.where(all_not_null("location")),
        catalog.where(all_not_null("artist_id")),
        "artist_id",
    )
    counts = materialize(
        facts.groupBy("location", "artist_id").agg(*_audience_aggregates())
    )
    top_artists = top_per_group(
        counts, ["location"], [desc("facts"), "artist_id"], top_n
    )
    top_artists = top_artists.join(
        counts.groupBy("location").agg(F.sum("facts").alias("location_facts")),
        "location",
    )
    top_artists = skew_join(
        top_artists,
        counts.groupBy("artist_id").agg(F.sum("facts").alias("artist_facts")),
        ["artist_id"],
    )
    share = col("facts") / col("location_facts")
    lift = share / (col("artist_facts") / counts.agg(F.sum("facts")).scalar())
    return top_artists.select(
        "location",
        "position",
        "artist_id",
        "facts",
        "listeners",
        share.alias("share"),
        lift.alias("lift"),
    )


def popularity_curve(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every catalog song with its `popularity_rank` (ties share a rank) and the `cumulative_share`
    of facts belonging to songs that are at least as popular.

    Ranks come from running totals over the distinct fact counts, which avoids a global sort of the songs.
    """
    valid_catalog = catalog.where(all_not_null("song_id"))
    facts = join_weighted_matches(plays, valid_catalog, "song_id")
    song_stats = facts.groupBy("song_id").agg(
        *_audience_aggregates(), F.max("ts").alias("last_ts")
    )
    songs = (
        valid_catalog.select("song_id").distinct().join(song_stats, "song_id", "left")
    )
    songs = materialize(songs.fillna(0, ["facts", "listeners"]))
    running_totals = with_running_totals(
        songs.groupBy("facts").count(),
        [desc("facts")],
        songs=col("count"),
        facts=col("count") * col("facts"),
    )
    curve = running_totals.select(
        "facts",
        (col("songs_so_far") - col("count") + 1).alias("popularity_rank"),
        try_divide("facts_so_far", "facts_in_all").alias("cumulative_share"),
    )
    return skew_join(songs, curve, ["facts"]).select(
        *songs.columns, "popularity_rank", "cumulative_share"
    )


def origin_map(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate facts by one-degree grid cell of artist coordinates. Invalid coordinates map to the null cell."""
    has_valid_coordinates = is_valid_coordinate("artist_latitude", "artist_longitude")
    cell = struct(
        when(has_valid_coordinates, floor("artist_latitude").cast("int")).alias(
            "cell_latitude"
        ),
        when(has_valid_coordinates, floor("artist_longitude").cast("int")).alias(
            "cell_longitude"
        ),
    )
    facts = join_weighted_matches(
        plays, catalog.withColumn("cell", cell), "cell", "artist_id"
    )
    # The grouping sets produce one row per (cell, artist) and one per (cell, user).
    counts = facts.groupingSets(
        [["cell", "artist_id"], ["cell", "userid"]], "cell", "artist_id", "userid"
    ).agg(F.sum("facts").alias("facts"))
    popularity_sort_key = when(
        col("artist_id").isNotNull(), struct(-col("facts"), "artist_id")
    )
    cells = counts.groupBy("cell").agg(
        F.sum(when(col("userid").isNotNull(), col("facts"))).alias("facts"),
        count("artist_id").alias("artists"),
        count("userid").alias("listeners"),
        F.min(popularity_sort_key)["artist_id"].alias("top_artist_id"),
    )
    return cells.select("cell.*", "facts", "artists", "listeners", "top_artist_id")


def _audience_aggregates() -> list[Column]:
    return [F.sum("facts").alias("facts"), count_distinct("userid").alias("listeners")]
