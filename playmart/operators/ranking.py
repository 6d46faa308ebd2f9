"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the limit in every task before the shuffle, so a group of any size shuffles at most
    `limit` rows per task. This applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1).drop("position")
