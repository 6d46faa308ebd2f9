"""Track each account's subscription level as contiguous, non-overlapping validity periods (SCD Type 2)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    trunc,
)

from playmart.functions import clock
from playmart.functions.values import all_not_null, is_non_empty
from playmart.operators.joins import skew_join
from playmart.operators.rowsets import union_all
from playmart.operators.windows import following, previous, running_sum, with_running
from playmart.sources.files import Location
from playmart.sources.layers import LayeredTable
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import materialize, temporary_steps

PERIODS = TableLayout(
    "level_history.parquet",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from": "bigint",
        "valid_to": "bigint",
        "is_current": "boolean",
    },
    key=("user_id",),
)
LEVEL_OBSERVATIONS = TableLayout(
    "level_sightings.parquet",
    {"user_id": "string", "ts": "bigint", "level": "string", "month": "date"},
    partition_by=("month",),
)


def level_sightings(log: DataFrame) -> DataFrame:
    """Return one level observation per identified account and timestamp, from events on any page."""
    valid_events = log.where(is_non_empty("userid") & all_not_null("ts", "level"))
    return _deduplicate_by_timestamp(
        valid_events.withColumnRenamed("userid", "user_id")
    )


def _deduplicate_by_timestamp(observations: DataFrame) -> DataFrame:
    """Keep the maximum level for each account and timestamp."""
    return observations.groupBy("user_id", "ts").agg(F.max("level").alias("level"))


def level_periods(observations: DataFrame) -> DataFrame:
    """Collapse each account's consecutive `level_sightings` rows with the same level into one period."""
    hour = clock.floor_to(col("ts"), clock.HOUR_MS)
    lagged = with_running(
        observations, ["user_id"], ["ts"], hour, level_before=previous(col("level"))
    )
    changes = materialize(
        lagged.where(~col("level").eqNullSafe(col("level_before"))).drop("level_before")
    )
    periods = with_running(
        changes,
        ["user_id"],
        ["ts"],
        hour,
        version=running_sum(lit(1)),
        valid_to=following(col("ts")),
    )
    return periods.select(
        "user_id",
        col("version").cast("int"),
        "level",
        col("ts").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


class LevelHistory:
    """Manages the validity periods under an output root and the observations they are derived from.

    Observations are retained because periods alone are not enough to merge a late event: when it splits
    a period, the next observation is needed to determine when the previous level resumed.
    """

    def __init__(self, spark: SparkSession, output_root: str):
        self.periods = LayeredTable(spark, output_root, PERIODS)
        self.sightings = StoredTable(spark, output_root, LEVEL_OBSERVATIONS)

    @temporary_steps()
    def store(self, log: DataFrame, mode: str = "error") -> None:
        """Build the history from an initial load."""
        self.sightings.write(_with_month_partition(level_sightings(log)), mode)
        self.periods.write(level_periods(self.sightings.read().drop("month")), mode)

    @temporary_steps()
    def merge(self, delivery: DataFrame) -> None:
        """Merge a log delivery incrementally, producing the same result as a full rebuild.

        Only accounts with an observation that does not match their periods are recomputed. Stored observations
        are needed from the mismatch to the end of that period; elsewhere the period starts are sufficient.
        """
        incoming = materialize(level_sightings(delivery))
        stored_periods = materialize(self.periods.read_keys(incoming))
        unmatched = materialize(_find_unmatched_observations(incoming, stored_periods))
        accounts = unmatched.select("user_id").distinct()
        period_starts = stored_periods.select(
            "user_id", col("valid_from").alias("ts"), "level"
        )
        observations = union_all(
            period_starts, incoming, self._sightings_after(unmatched)
        )
        periods = level_periods(
            materialize(
                _deduplicate_by_timestamp(
                    skew_join(observations, accounts, ["user_id"], "left_semi")
                )
            )
        )

        with_month = _with_month_partition(incoming)
        existing = skew_join(
            self.sightings.read(LEVEL_OBSERVATIONS.folders_of(with_month)),
            incoming,
            incoming.columns,
            "left_semi",
        )
        self.sightings.write(
            with_month.join(existing, incoming.columns, "left_anti"), "append"
        )
        self.periods.replace(periods)

    def _sightings_after(self, unmatched: DataFrame) -> DataFrame:
        """Read stored observations for the months from each unmatched observation to the end of its period."""
        within_period = unmatched.where(isnotnull("until"))
        spans = (
            within_period.groupBy(_partition_month(col("ts")))
            .agg(F.max(_partition_month(col("until"))))
            .collect()
        )
        partition_ranges = [
            [LEVEL_OBSERVATIONS.folder(month) for month in span] for span in spans
        ]
        existing = (
            Location(self.sightings.spark, self.sightings.path).child_names()
            if spans
            else []
        )
        partitions = (
            name
            for name in existing
            if any(first <= name <= last for first, last in partition_ranges)
        )
        return self.sightings.read(partitions).drop("month")


def _find_unmatched_observations(incoming: DataFrame, periods: DataFrame) -> DataFrame:
    """Return observations outside any period or in a period with a different level, with its end as `until`."""
    period = struct(
        "level", coalesce("valid_to", lit(clock.MAX_MS)).alias("until")
    ).alias("period")
    period_starts = periods.select("user_id", col("valid_from").alias("ts"), period)
    timeline = union_all(period_starts, incoming).withColumn(
        "is_delivered", isnull("period")
    )
    hour = clock.floor_to(col("ts"), clock.HOUR_MS)
    active_period = previous(col("period"))
    with_period = with_running(
        timeline, ["user_id"], ["ts", "is_delivered"], hour, around=active_period
    ).where("is_delivered")
    return with_period.where(~equal_null("level", "around.level")).select(
        "user_id", "ts", "around.until"
    )


def _with_month_partition(observations: DataFrame) -> DataFrame:
    return observations.withColumn("month", _partition_month(col("ts")))


def _partition_month(ts: Column) -> Column:
    """Return the UTC month of `ts`, clamping out-of-range timestamps so that partitions sort chronologically."""
    min_ts, max_ts = (lit(clock.midnight_ms(date(year, 1, 1))) for year in (1970, 9999))
    return trunc(clock.utc_date(least(greatest(ts, min_ts), max_ts)), "month")
