"""Definitions of plays, sessions and duplicate events, shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex

from playmart import schemas
from playmart.functions import clock
from playmart.functions.values import all_not_null, is_non_empty

# The page that identifies a play, and the fields that a valid play requires.
PLAY_PAGE = "NextSong"
REQUIRED_PLAY_COLUMNS = ("ts", "song", "userid", "firstname", "lastname")

# Session IDs are not unique across accounts, so a session needs a composite key.
SESSION_KEY = ("userid", "sessionid")

# Maps output column names to their source fields in the log.
LOG_COLUMN_MAP = {
    "user_id": "userid",
    "first_name": "firstname",
    "last_name": "lastname",
    "session_id": "sessionid",
    "user_agent": "useragent",
}


def is_play_page() -> Column:
    """True if the page is exactly `PLAY_PAGE`; never null."""
    return col("page").isNotNull() & (col("page") == PLAY_PAGE)


def is_complete() -> Column:
    """True if all required play fields are non-null. Empty strings count as present."""
    return all_not_null(*REQUIRED_PLAY_COLUMNS)


def is_play() -> Column:
    return is_play_page() & is_complete()


def is_closing() -> Column:
    """True for an account closure event with a non-empty user ID; never null."""
    return col("page").eqNullSafe("CloseAccount") & is_non_empty("userid")


def is_free() -> Column:
    return col("level") == "free"


def is_paid() -> Column:
    return col("level") == "paid"


def has_plausible_length() -> Column:
    """True if the song length is between one second and one day."""
    return col("length").between(1, 86_400)


def with_time_columns(log: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """Add `epoch_seconds`, `utc_text` and the local `start_time`, all derived from `ts`."""
    ts = col("ts")
    return log.withColumns(
        {
            "epoch_seconds": clock.epoch_seconds(ts),
            "utc_text": clock.utc_text(ts),
            "start_time": clock.local_time(ts, zone),
        }
    )


def extract_plays(log: DataFrame, zone: str = clock.DEFAULT_ZONE) -> DataFrame:
    """Filter a batch or streaming log to plays and add their local `start_time`. Duplicates are kept."""
    return log.where(is_play()).withColumn(
        "start_time", clock.local_time(col("ts"), zone)
    )


def filter_session_events(log: DataFrame) -> DataFrame:
    """Return the events, from any page, that have a timestamp, a session ID and a non-empty user ID."""
    return log.where(all_not_null("ts", "sessionid") & is_non_empty("userid"))


def event_digest() -> Column:
    """Return the SHA-256 of all event fields, so that duplicates can be detected without shuffling whole events."""
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers serialize identically.
    fields = (
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in schemas.EVENT.items()
    )
    return unhex(sha2(to_json(struct(*fields)), 256))


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Deduplicate the log on all event fields, regardless of delivery time."""
    return log.select(*schemas.EVENT).distinct()
