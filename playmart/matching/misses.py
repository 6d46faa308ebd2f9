"""Diagnose plays dropped by the exact catalog join, and recover some of them with relaxed matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    lit,
    rint,
    struct,
    when,
)

from playmart.functions.values import all_not_null, is_finite, normalized_text
from playmart.operators.joins import add_lookups
from playmart.operators.rowsets import project, union_all
from playmart.operators.windows import following, previous, with_running
from playmart.plans.catalog_match import (
    CATALOG_COLUMN_MAP,
    RECORDING_KEY,
    select_recordings,
    filter_unmatched_plays,
)
from playmart.sources.workspace import materialize


def diagnose_unmatched_recordings(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each played recording that has no catalog match, with the likely `reason` and the number
    of affected plays and listeners.
    """
    unmatched = materialize(
        filter_unmatched_plays(plays, catalog)
        .groupBy(*RECORDING_KEY)
        .agg(count("*").alias("plays"), count_distinct("userid").alias("listeners"))
    )
    titles = project(catalog, ["artist", "song"], CATALOG_COLUMN_MAP)
    unmatched = add_lookups(
        unmatched,
        (titles.distinct().withColumn("title_known", lit(True)), ["artist", "song"]),
        (
            titles.select("artist").distinct().withColumn("artist_known", lit(True)),
            ["artist"],
        ),
    )
    reason = (
        when(~all_not_null(*RECORDING_KEY), "missing_key")
        .when(col("title_known"), "length_differs")
        .when(col("artist_known"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return unmatched.select(
        *RECORDING_KEY, reason.alias("reason"), "plays", "listeners"
    )


def find_relaxed_matches(
    plays: DataFrame, catalog: DataFrame, tolerance_seconds: float = 1.0
) -> DataFrame:
    """Link unmatched recordings to catalog songs, ignoring case, whitespace, Unicode form and length
    differences up to `tolerance_seconds`. The closest length is chosen; ties go to the smallest `song_id`.

    Unmatched recordings and catalog songs with the same normalized artist and title are sorted together by
    length, so each recording is compared only with the preceding and following song instead of all of them.
    """
    play_counts = (
        plays.where(all_not_null(*RECORDING_KEY))
        .groupBy(*RECORDING_KEY)
        .agg(count("*").alias("plays"))
    )
    catalog_recordings = select_recordings(catalog, "song_id").where(
        all_not_null("song_id")
    )
    match_keys = {
        "artist_key": normalized_text(col("artist")),
        "song_key": normalized_text(col("song")),
    }
    unmatched = play_counts.join(
        select_recordings(catalog).distinct(), list(RECORDING_KEY), "left_anti"
    ).withColumns(match_keys)
    songs = (
        catalog_recordings.withColumns(match_keys)
        .groupBy(*match_keys, "length")
        .agg(F.min("song_id").alias("song_id"))
    )
    combined = (
        union_all(unmatched, songs)
        .where(is_finite("length"))
        .withColumn("is_miss", col("song_id").isNull())
    )

    catalog_song = when(~col("is_miss"), struct("length", "song_id"))
    with_neighbours = with_running(
        materialize(combined),
        list(match_keys),
        ["length", "is_miss"],
        rint("length"),
        shorter=previous(catalog_song),
        longer=following(catalog_song),
    )
    candidates = (
        when(
            col(side).isNotNull(),
            struct(
                F.abs(col(f"{side}.length") - col("length")).alias("gap_seconds"),
                f"{side}.song_id",
            ),
        )
        for side in ("shorter", "longer")
    )
    return (
        with_neighbours.where("is_miss")
        .withColumn("nearest", least(*candidates))
        .where(col("nearest.gap_seconds") <= tolerance_seconds)
        .select(*RECORDING_KEY, "nearest.song_id", "nearest.gap_seconds", "plays")
    )
