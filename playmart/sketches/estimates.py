"""Estimate distinct listeners, session duration quantiles and heavy hitters with Spark's mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    substring,
    to_json,
    try_subtract,
    xxhash64,
)

from playmart import schemas
from playmart.functions import clock
from playmart.plans.catalog_match import RECORDING_KEY
from playmart.plans.events import SESSION_KEY, filter_session_events
from playmart.sources.tables import TableLayout

AUDIENCE_SKETCHES = TableLayout(
    "audience_sketches.parquet",
    {"artist": "string", "period": "string", "plays": "bigint", "audience": "binary"},
    partition_by=("period",),
)

# 2**14 registers: at most about 16 kB per sketch, for a standard error of 0.8%.
_AUDIENCE_PRECISION = 14
# Merge in two stages so that no single task receives a sketch from every input partition.
_MERGE_GROUPS = 256


def audience_sketches(plays: DataFrame) -> DataFrame:
    """Build `AUDIENCE_SKETCHES` rows: a play count and a HyperLogLog listener sketch per artist and local month."""
    period = substring(col("start_time").cast("date").cast("string"), 1, 7).alias(
        "period"
    )
    # Hash the ID first: the sketch ignores empty strings, but an empty user ID counts as a listener.
    audience_sketch = hll_sketch_agg(xxhash64("userid"), _AUDIENCE_PRECISION).alias(
        "audience"
    )
    return (
        plays.where(col("artist").isNotNull())
        .groupBy("artist", period, _merge_group())
        .agg(count("*").alias("plays"), audience_sketch)
        .groupBy("artist", "period")
        .agg(F.sum("plays").alias("plays"), hll_union_agg("audience").alias("audience"))
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Return exact play counts and estimated listener counts per artist, for each month and for the period `all`.

    A month may have multiple sketches, so sketches from a new batch can simply be appended.
    """
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
        )
    )


def session_quantiles(
    log: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    timezone: str = clock.DEFAULT_ZONE,
) -> DataFrame:
    """Estimate session duration percentiles by local start month, with a rank error of at most 0.05%."""
    sessions = (
        filter_session_events(log)
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    duration = coalesce(try_subtract("last_ts", "first_ts"), lit(clock.MAX_MS))
    quantiles = percentile_approx(duration, [p / 100 for p in percentiles], 2_000)
    return (
        sessions.withColumns(
            clock.year_and_month(clock.local_time(col("first_ts"), timezone))
        )
        .groupBy("year", "month")
        .agg(
            lit(list(percentiles)).alias("percent"),
            count("*").alias("sessions"),
            quantiles.alias("duration_ms"),
        )
        .select(
            "year", "month", "sessions", inline(arrays_zip("percent", "duration_ms"))
        )
        .select("year", "month", "percent", "sessions", "duration_ms")
    )


def find_heavy_hitter_songs(plays: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return every recording with at least `1 / inverse_support` of all plays, and none below half that threshold.

    Builds a frequent-items sketch in one pass; its size depends only on `inverse_support`. With
    `12 * inverse_support` counters, the error is under a quarter of the threshold, regardless of row order.
    """
    num_counters = 12 * inverse_support
    # The sketch counts strings. Adding zero normalizes -0.0 to 0.0 so that equal lengths serialize identically.
    recording_json = to_json(
        struct("artist", "song", (col("length") + 0.0).alias("length"))
    )
    partial_sketches = plays.groupBy(_merge_group()).agg(
        call_function(
            "approx_top_k_accumulate", recording_json, lit(num_counters)
        ).alias("sketch"),
        count("*").alias("plays"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return one.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("plays").alias("total_plays"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        merged_sketch.select(inline(top_items), "total_plays")
        .where(4 * inverse_support * col("count") >= 3 * col("total_plays"))
        .withColumn(
            "recording",
            from_json(
                "item",
                schemas.to_ddl({name: schemas.EVENT[name] for name in RECORDING_KEY}),
            ),
        )
        .select("recording.*", col("count").alias("estimated_plays"), "total_plays")
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("group")
