"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and materialized, so losing an executor cannot move a row to another partition.
Only one total per partition is collected, and each partition is offset by the totals of those before it.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.sources.workspace import materialize, materialize_and_measure

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
_ROW_INDEX_BITS = 33
# `approx_top_k` is exact for up to this many distinct values, the most that Spark can track.
_COUNTERS = 1_000_000


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend `output_col`, which numbers the rows 1..N in the given order.

    Ties are split by input partition ID, so even a huge group of identical rows is spread across
    tasks. The result stays range-partitioned and sorted, and can be written without another shuffle.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    partitioned_df, partition_sizes = _materialize_and_count_ranges(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": spark_partition_id(), "_place": row_index})
    )
    offset = _range_offset(partition_sizes)
    return partitioned_df.select(
        (offset + col("_place") + 1).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], **counts: Column
) -> DataFrame:
    """For each integer column in `counts`, add `<name>_so_far`, the running total including the
    current row and its ties, and `<name>_in_all`, the grand total.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = (
        partitioned_df.groupBy("_range")
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
        .collect()
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    total_columns = {}
    for name, count in counts.items():
        partition_totals = {row["_range"]: row[name] for row in sums}
        total_columns[f"{name}_so_far"] = _range_offset(partition_totals) + F.sum(
            count
        ).over(window)
        total_columns[f"{name}_in_all"] = lit(sum(partition_totals.values())).cast(
            "bigint"
        )
    return partitioned_df.withColumns(total_columns).drop("_range")


def _materialize_and_count_ranges(
    partitioned_df: DataFrame,
) -> tuple[DataFrame, dict[int, int]]:
    """Return the materialized DataFrame and the exact row count per `_range`, measured during the write."""
    range_counts = call_function(
        "approx_top_k", col("_range"), lit(_COUNTERS), lit(_COUNTERS)
    )
    materialized_df, metrics = materialize_and_measure(
        partitioned_df, sizes=range_counts, last=F.max("_range")
    )
    is_exact = (metrics["last"] or 0) < _COUNTERS
    return materialized_df, dict(
        metrics["sizes"]
        if is_exact
        else materialized_df.groupBy("_range").count().collect()
    )


def _range_offset(partition_totals: Mapping[int, int]) -> Column:
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
