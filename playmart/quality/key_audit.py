"""Checks for null, duplicate and orphaned keys in the star schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from playmart.operators.rowsets import tagged_union

DIMENSION_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
}


def audit_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of key uniqueness and referential integrity metrics per dimension.

    `joined_rows` is the row count that joining the facts to the dimension would produce. It is derived
    from per-key counts, so the audit stays cheap even when that join would explode.
    """
    audits = {
        name: _audit_dimension(facts, dimension, DIMENSION_KEYS[name])
        for name, dimension in dimensions.items()
    }
    return tagged_union(audits, "dimension")


def _audit_dimension(
    facts: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    counts_by_key = (
        dimension.select(join_key, lit(1).alias("rows"), lit(0).alias("facts"))
        .union(facts.select(join_key, lit(0), lit(1)))
        .groupBy(join_key)
        .agg(F.sum("rows").alias("rows"), F.sum("facts").alias("facts"))
    )
    has_key = col(join_key).isNotNull()
    dim_count = col("rows")
    fact_count = col("facts")

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    return counts_by_key.agg(
        sum_or_zero(dim_count).alias("dimension_rows"),
        sum_or_zero(when(~has_key, dim_count)).alias("null_key_rows"),
        count_if(has_key & (dim_count > 0)).alias("distinct_keys"),
        count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
        sum_or_zero(when(~has_key | (dim_count == 0), fact_count)).alias(
            "orphan_facts"
        ),
        count_if(has_key & (fact_count == 0)).alias("unused_keys"),
        sum_or_zero(when(has_key, dim_count * fact_count)).alias("joined_rows"),
    )
