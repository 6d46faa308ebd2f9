"""Equi-joins for skewed join keys.

Spark's adaptive skew join optimization only applies to joins directly above two shuffles. It skips
joins with an aggregated side, and most lookups are aggregated, so hot keys are salted explicitly here.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from playmart.operators.skew import HotKeys, is_small
from playmart.sources.workspace import cached


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_lookup: bool = False,
    partners: int = 1,
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, on, how)`, salting the hot keys of `rows` to spread them across tasks.

    If either side is small, use a plain join and let Spark broadcast it. Otherwise, salt the hot keys and
    replicate only their lookup rows to each salt bucket. `hot_lookup` also salts the lookup's hot keys (inner
    joins only). `partners` is the expected number of matches per row; the bucket size is divided by it.
    If `rows` is an expensive aggregate, pass its input as `source` to sample that for hot keys instead.
    """
    if how not in (
        ("inner",) if hot_lookup else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(
            f"Repeating rows across lanes would change the result of a {how} join"
        )
    if is_small(lookup) or is_small(rows):
        return rows.join(lookup, list(on), how)
    hot_keys = HotKeys(rows if source is None else source, on, partners=partners)
    if not hot_lookup:
        return hot_keys.join(rows, lookup, on, how)
    lookup_hot_keys = HotKeys(lookup, on, "_lookup_lane")
    joined_df = hot_keys.join(
        lookup_hot_keys.replicate(rows),
        lookup_hot_keys.scatter(lookup),
        [*on, lookup_hot_keys.lane],
        how,
    )
    return joined_df.drop(lookup_hot_keys.lane)


def add_lookups(
    rows: DataFrame, *lookups: tuple[DataFrame, Sequence[str]]
) -> DataFrame:
    """Apply a left `skew_join` for each (lookup, join keys) pair in order.

    Hot keys are always sampled from the original `rows`. Chaining `skew_join` calls would recompute
    each join to sample it for the next one.
    """
    joined_df = rows
    for lookup, on in lookups:
        if is_small(lookup) or is_small(rows):
            joined_df = joined_df.join(lookup, list(on), "left")
        else:
            joined_df = HotKeys(rows, on).join(joined_df, lookup, on, "left")
    return joined_df


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that performs a `skew_join` of `rows` with a given lookup, for iterative jobs.

    If `rows` is large, it is salted and shuffled once, so each join shuffles only its lookup.
    """
    if is_small(rows):
        yield lambda lookup: rows.join(lookup, list(on), how)
        return
    hot_keys = HotKeys(rows, on)
    # Spark optimizes a constant salt out of the join keys, which would then no longer match the partitioning.
    join_keys = [*on, hot_keys.lane] if hot_keys else list(on)
    with cached(
        hot_keys.scatter(rows).repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_df:
        yield lambda lookup: partitioned_df.join(
            hot_keys.replicate(lookup), join_keys, how
        ).drop(hot_keys.lane)


def with_group_total(
    rows: DataFrame, group_by: Sequence[str], agg_expr: Column, output_col: str
) -> DataFrame:
    """Add a group-level aggregate to each row, without shuffling a whole group to one task as a window would.

    `rows` is read twice, so materialize it if it is expensive. Nulls form a group like any other value.
    """
    keyed_df = rows.withColumn("_group", struct(*group_by))
    return skew_join(
        keyed_df, keyed_df.groupBy("_group").agg(agg_expr.alias(output_col)), ["_group"]
    ).drop("_group")
