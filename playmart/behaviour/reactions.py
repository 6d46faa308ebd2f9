"""Per-song skips, likes and dislikes, inferred from event order because the log does not record them per song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from playmart.functions import clock
from playmart.functions.values import all_not_null
from playmart.operators.windows import min_after_ties, previous, with_running
from playmart.plans.catalog_match import RECORDING_KEY
from playmart.plans.events import SESSION_KEY, has_plausible_length, is_play

REACTION_PAGES = {"likes": "Like", "dislikes": "Dislike"}


def flag_skips(plays: DataFrame) -> DataFrame:
    """Return each session's distinct plays with the next play's timestamp and a `skipped` flag.

    A play is skipped if the next play starts before its halfway point. `skipped` is null if there is
    no later play or the length is implausible.
    """
    in_session = plays.where(all_not_null("sessionid")).select(
        *SESSION_KEY, "ts", *RECORDING_KEY
    )
    hour = clock.floor_to(col("ts"), clock.HOUR_MS)
    # Clamp the timestamp: the window looks one millisecond ahead, which would overflow at the maximum 64-bit value.
    deduped = in_session.distinct().withColumn(
        "moment", least("ts", lit(clock.MAX_MS - 1))
    )
    with_next_ts = with_running(
        deduped,
        SESSION_KEY,
        ["moment"],
        hour,
        source=in_session,
        next_ts=min_after_ties(col("ts")),
    )
    is_skipped = clock.elapsed_ms(col("ts"), col("next_ts")) < 500 * col("length")
    return with_next_ts.drop("moment").withColumn(
        "skipped", when(has_plausible_length(), is_skipped)
    )


def compute_skip_rates(plays: DataFrame) -> DataFrame:
    """Compute each song's skip rate over plays with a non-null `skipped` flag, which are counted in `judged`."""
    return (
        flag_skips(plays)
        .where(all_not_null("skipped"))
        .groupBy("artist", "song")
        .agg(count("*").alias("judged"), count_if("skipped").alias("skipped"))
        .withColumn("skip_rate", col("skipped") / col("judged"))
    )


def song_feedback(log: DataFrame) -> DataFrame:
    """Count likes and dislikes per song, attributing each to the most recent play in its session.

    Reactions with no preceding play are counted in a row with null artist and song.
    """
    is_reaction = col("page").isin(*REACTION_PAGES.values())
    events = log.where(all_not_null(*SESSION_KEY, "ts") & (is_play() | is_reaction))
    deduped = (
        events.groupBy(*SESSION_KEY, "ts", "page")
        .agg(F.max(when(is_play(), struct("song", "artist"))).alias("started"))
        .withColumn("is_reaction", is_reaction)
    )
    hour = clock.floor_to(col("ts"), clock.HOUR_MS)
    last_song = previous(col("started"))
    attributed = with_running(
        deduped,
        SESSION_KEY,
        ["ts", "is_reaction"],
        hour,
        source=events,
        playing=last_song,
    )
    return (
        attributed.where("is_reaction")
        .groupBy("playing.artist", "playing.song")
        .agg(
            *(
                count_if(col("page") == page).alias(name)
                for name, page in REACTION_PAGES.items()
            )
        )
    )
