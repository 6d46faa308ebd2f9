"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from playmart.sources.workspace import get_shuffle_partitions

# Temp view names are shared by all threads of a session.
_name_binding_lock = Lock()


def project(
    df: DataFrame, columns: Iterable[str], column_map: Mapping[str, str]
) -> DataFrame:
    """Select `columns`, applying the renames in `column_map` (output name to source name)."""
    return df.select(*(col(column_map.get(name, name)).alias(name) for name in columns))


def with_computed_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Like `withColumn`, but prevent Spark from inlining the expression into each filter or lambda that uses it."""
    return df.withColumn(output_col, explode(array(expr)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition distinct rows across all tasks before a fan-out, since Spark partitions by their current size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)


def union_all(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def tagged_union(tables: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Like `union_all`, but prepend `tag_col` with the name of each row's source table."""
    return union_all(
        *(df.select(lit(name).alias(tag_col), "*") for name, df in tables.items())
    )


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether both DataFrames have the same rows, counting duplicates and treating nulls as equal."""
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    diff_df = signed_df.groupBy(*left_df.columns).agg(F.sum("_sign").alias("_surplus"))
    return diff_df.where(col("_surplus") != 0).isEmpty()


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each table as a temp view, then run the SQL statement.

    Views stay registered for later statements. Reusing a name replaces the view, but does not
    affect DataFrames that were returned earlier.
    """
    with _name_binding_lock:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
