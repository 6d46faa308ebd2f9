"""A fact extract for external analysts, with user IDs pseudonymized and rare locations generalized or suppressed."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    sha2,
    trim,
    unhex,
)

from playmart.functions.values import is_non_empty
from playmart.operators.joins import skew_join
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize, temporary_steps

MASKED_SONGPLAYS = TableLayout(
    "masked_songplays.parquet",
    {
        "listener_token": "string",
        "play_date": "date",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "place": "string",
        "place_kind": "string",
    },
)


@temporary_steps()
def export_masked(
    output_root: str,
    facts: DataFrame,
    secret: bytes,
    min_listeners: int = 5,
    mode: str = "error",
) -> StoredTable:
    """Write one masked row per fact. `listener_token` is an HMAC of the user ID, or null if the ID is empty.

    `place` is the `town` if it has at least `min_listeners` distinct users. Remaining rows are generalized to
    the `region` (the text after the last comma) if they cover that many users in it, and are otherwise `hidden`.
    The threshold is verified before any rows are written to `output_root`.
    """
    if not secret:
        raise ValueError("Without a secret, anybody could work out the tokens")
    facts = materialize(
        facts.select(
            "user_id", "start_time", "level", "song_id", "artist_id", "location"
        )
    )
    facts_with_place = skew_join(
        facts, _places(facts, min_listeners), ["location"], "left"
    ).fillna({"place_kind": "hidden"})
    token = _listener_token(facts.sparkSession, secret)
    play_date = col("start_time").cast("date")
    masked = facts_with_place.withColumns(
        {"listener_token": token, "play_date": play_date}
    )
    extract = materialize(masked.select(*MASKED_SONGPLAYS.columns))

    place_groups = extract.dropna(subset="place").groupBy("place", "place_kind")
    if (
        not place_groups.agg(
            (count_distinct("listener_token") < min_listeners).alias("few")
        )
        .where("few")
        .isEmpty()
    ):
        raise RuntimeError(
            f"The extract names a place with fewer than {min_listeners} listeners"
        )
    table = StoredTable(facts.sparkSession, output_root, MASKED_SONGPLAYS)
    table.write(extract, mode)
    return table


def _places(facts: DataFrame, min_listeners: int) -> DataFrame:
    """Map each `location` that does not need suppression to its `place` and `place_kind`."""

    def filter_by_min_listeners(df: DataFrame, column: str) -> DataFrame:
        listener_counts = (
            df.where(is_non_empty(column))
            .groupBy(column)
            .agg(count_distinct("user_id").alias("listeners"))
        )
        return materialize(
            listener_counts.where(col("listeners") >= min_listeners).select(column)
        )

    region = trim(regexp_extract("location", r",([^,]*)\z", 1)).alias("region")
    user_locations = facts.select(
        "location", nullif("user_id", lit("")).alias("user_id")
    ).distinct()
    user_locations = materialize(user_locations.select("*", region))
    towns = filter_by_min_listeners(user_locations, "location")
    remaining = skew_join(user_locations, towns, ["location"], "left_anti")
    regions = skew_join(
        remaining.drop("user_id").distinct(),
        filter_by_min_listeners(remaining, "region"),
        ["region"],
    )
    town_places = towns.select(
        "location", col("location").alias("place"), lit("town").alias("place_kind")
    )
    return materialize(
        town_places.union(regions.select("location", "region", lit("region")))
    )


def _listener_token(spark: SparkSession, secret: bytes) -> Column:
    """Hash the user ID with HMAC-SHA-256 (RFC 2104). The key comes from a table, as literals leak into plans and logs."""
    digest = hashlib.sha256(secret)
    key = (secret if len(secret) <= digest.block_size else digest.digest()).ljust(
        digest.block_size, b"\0"
    )
    pads = (
        pa.table({"pad": [bytes(byte ^ mask for byte in key)]}) for mask in (0x36, 0x5C)
    )
    inner_pad, outer_pad = (spark.createDataFrame(pad).scalar() for pad in pads)
    user_id_bytes = nullif("user_id", lit("")).cast("binary")
    return sha2(
        concat(outer_pad, unhex(sha2(concat(inner_pad, user_id_bytes), 256))), 256
    )
