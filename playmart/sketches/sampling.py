"""Deterministic log sampling that preserves each sampled account's full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from playmart import schemas
from playmart.functions.values import is_non_empty, unit_hash
from playmart.sources.tables import TableLayout

SAMPLED_LOG = TableLayout("activity_log.parquet", schemas.DELIVERED_EVENT)


def is_sampled(rate: float, seed: int) -> Column:
    """Return whether a row's account is sampled. A higher rate selects a superset of a lower rate's accounts."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    return is_non_empty("userid") & (
        unit_hash(lit(seed).cast("bigint"), col("userid")) < rate
    )


def sample_accounts(log: DataFrame, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for the sampled accounts. This is a plain filter, so it needs no shuffle."""
    return log.where(is_sampled(rate, seed))


def build_sample_report(log: DataFrame, sample: DataFrame) -> DataFrame:
    """Count each account's events in the full log and in the sample."""
    combined = log.select("userid", lit(False).alias("sampled")).union(
        sample.select("userid", lit(True))
    )
    return (
        combined.where(is_non_empty("userid"))
        .groupBy(col("userid").alias("user_id"))
        .agg(
            count_if(~col("sampled")).alias("events"),
            bool_or("sampled").alias("chosen"),
            count_if("sampled").alias("sampled_events"),
        )
    )
