"""Table size estimation, hot key detection and salting."""

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playmart.sources.workspace import get_shuffle_partitions

# Session config key and default for the maximum number of rows of one key per task.
ROWS_PER_SALT_BUCKET = "spark.playmart.rowsPerLane"
_DEFAULT_ROWS_PER_SALT_BUCKET = "100000"
_SAMPLED_ROWS_PER_SALT_BUCKET = 100
# Caps the number of keys collected and broadcast. Any remaining key has under 1/10,000 of the rows
# and is joined without salting.
_MAX_HOT_KEYS = 10_000


def is_small(rows: DataFrame, shared_by: int = 1) -> bool:
    """Whether Spark's estimate of `rows`, or of one of that many equal parts, is small enough for a
    task to hold, going by `spark.sql.autoBroadcastJoinThreshold`. Runs no job.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold * shared_by
    )


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> bool:
    """Return whether a sample shows a key with more rows than both a salt bucket and an average shuffle partition."""
    if is_small(rows):
        return False
    buckets_per_partition = F.sum("lanes") / get_shuffle_partitions(rows.sparkSession)
    return bool(
        _estimate_salt_buckets(rows, on)
        .agg(F.max("lanes") > greatest(buckets_per_partition, lit(1)))
        .first()[0]
    )


class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    Hot keys are detected by sampling, which affects only partitioning, never the join result.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        salt_col: str = "_lane",
        partners: int = 1,
    ):
        spark = rows.sparkSession
        self.lane = salt_col
        self._key = xxhash64(*on)
        self._key_types = dict(rows.select(*on).dtypes)
        hot_keys = (
            _estimate_salt_buckets(rows, on, partners)
            .where("lanes > 1")
            .orderBy(desc("lanes"))
            .take(_MAX_HOT_KEYS)
        )
        max_buckets = 4 * get_shuffle_partitions(spark)
        bucket_counts = {
            "_key": [row.key for row in hot_keys],
            "_lanes": [min(ceil(row.lanes), max_buckets) for row in hot_keys],
        }
        self._lanes = (
            broadcast(spark.createDataFrame(pa.table(bucket_counts)))
            if hot_keys
            else None
        )

    def __bool__(self) -> bool:
        """Return whether any hot keys were found."""
        return self._lanes is not None

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if self._lanes is None:
            return rows.withColumn(self.lane, lit(0))
        # Salt by input partition ID: unlike a random number, it is stable across task retries, and
        # unlike a row hash, it also spreads out duplicate rows.
        salt = spark_partition_id() % coalesce("_lanes", lit(1))
        return self._with_lanes(rows).withColumn(self.lane, salt).drop("_lanes")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if self._lanes is None:
            return rows.withColumn(self.lane, lit(0))
        salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
        return (
            self._with_lanes(rows).withColumn(self.lane, explode(salts)).drop("_lanes")
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Join salted `rows` to a replicated `lookup`, so that each pair matches in exactly one salt bucket.

        If each lookup partition fits in a task's memory, use a shuffle hash join to avoid sorting `rows`.
        """
        replicated_df = self.replicate(lookup)
        if is_small(lookup, shared_by=get_shuffle_partitions(rows.sparkSession)):
            replicated_df = replicated_df.hint("shuffle_hash")
        return (
            self.scatter(rows)
            .join(replicated_df, [*on, self.lane], how)
            .drop(self.lane)
        )

    def _with_lanes(self, rows: DataFrame) -> DataFrame:
        if not self._key_types.items() <= set(rows.dtypes):
            raise TypeError(
                f"Both sides need keys of the same types to hash alike: {self._key_types}"
            )
        return (
            rows.withColumn("_key", self._key)
            .join(self._lanes, "_key", "left")
            .drop("_key")
        )


def _estimate_salt_buckets(
    rows: DataFrame, on: Sequence[str], partners: int = 1
) -> DataFrame:
    """Return the hash of each sampled key (`key`) and the estimated number of salt buckets it needs (`lanes`)."""
    rows_per_bucket = max(
        int(
            rows.sparkSession.conf.get(
                ROWS_PER_SALT_BUCKET, _DEFAULT_ROWS_PER_SALT_BUCKET
            )
        )
        // partners,
        1,
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    sample_by_key = (
        rows.select(*on).sample(fraction, seed=0).groupBy(xxhash64(*on).alias("key"))
    )
    return sample_by_key.agg((count("*") / (fraction * rows_per_bucket)).alias("lanes"))
