"""Tests that skew-resistant operators match native Spark results while distributing hot keys across tasks."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, when

from playmart.operators import joins, rowsets, skew
from playmart.operators.concurrency import run_concurrently
from playmart.operators.numbering import number_rows, with_running_totals
from playmart.operators.ranking import top_per_group
from tests.comparing import assert_same_rows, largest_partition_share, get_physical_plan
from tests.measuring import shuffled


def create_skewed_df(spark, num_rows, value_col="id"):
    """Create a DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 97)
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), col("id").alias(value_col)
    )


def labels(spark):
    return spark.range(60).select(
        col("id").alias("key"), (col("id") * 10).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, large_tables, how):
    df = create_skewed_df(spark, 2000)
    lookup_df = labels(spark).union(create_skewed_df(spark, 6))
    assert_same_rows(
        joins.skew_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_skew_join_handles_hot_key_on_both_sides(spark, large_tables):
    df = create_skewed_df(spark, 300)
    lookup_df = create_skewed_df(spark, 200, "other")
    joined_df = joins.skew_join(df, lookup_df, ["key"], hot_lookup=True)
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    assert largest_partition_share(joined_df) < 0.3


def test_salted_join_matches_signed_zero_and_nan_keys(spark, large_tables):
    df = spark.range(200, numPartitions=8).select(
        explode(lit([-0.0, float("nan")])).alias("key")
    )
    lookup_df = spark.range(1).select(explode(lit([0.0, float("nan")])).alias("key"))
    assert joins.skew_join(df, lookup_df, ["key"]).count() == 400


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: joins.skew_join(df, lookup_df, ["key"], "left"),
        lambda df, lookup_df: joins.add_lookups(
            df, (lookup_df, ["key"]), (lookup_df.toDF("key", "second"), ["key"])
        ),
    ],
    ids=["skew_join", "add_lookups"],
)
def test_hot_key_is_distributed_across_partitions(spark, large_tables, configure, join):
    configure("spark.sql.shuffle.partitions", 32)
    df = create_skewed_df(spark, 30_000)
    assert largest_partition_share(df.join(labels(spark), "key", "left")) >= 0.5
    assert largest_partition_share(join(df, labels(spark))) < 0.2


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        joins.skew_join(create_skewed_df(spark, 10**10), labels(spark), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


@pytest.mark.parametrize(
    ("lookup_rows", "strategy"),
    [(1000, "ShuffledHashJoin"), (100_000, "SortMergeJoin")],
)
def test_uses_sort_merge_join_only_when_lookup_is_too_large_to_hash(
    spark, configure, lookup_rows, strategy
):
    configure("spark.sql.autoBroadcastJoinThreshold", 4000)
    configure(skew.ROWS_PER_SALT_BUCKET, 100)
    df = create_skewed_df(spark, 2000)
    lookup_df = spark.range(50, lookup_rows).toDF("key")
    joined_df = joins.skew_join(df, lookup_df, ["key"], "left_anti")
    assert strategy in get_physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left_anti"))


def test_skew_join_rejects_joins_that_are_unsafe_to_salt(spark, large_tables):
    df = create_skewed_df(spark, 500)
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(df, labels(spark), ["key"], "full")
    with pytest.raises(ValueError, match="left"):
        joins.skew_join(df, labels(spark), ["key"], "left", hot_lookup=True)
    with pytest.raises(TypeError, match="same types"):
        joins.skew_join(
            df, labels(spark).withColumn("key", col("key").cast("int")), ["key"]
        )


def test_repeated_join_supports_multiple_lookups(spark, large_tables):
    df = create_skewed_df(spark, 2000)
    with joins.repeated_join(df, ["key"]) as join_lookup:
        for lookup_df in (labels(spark), labels(spark).where("key < 5")):
            assert rowsets.has_same_rows(
                join_lookup(lookup_df), df.join(lookup_df, "key")
            )


def test_repeated_join_without_skew_shuffles_only_lookup(spark, large_tables):
    with joins.repeated_join(
        spark.range(2000).toDF("key"), ["key"]
    ) as join_lookup, shuffled(spark) as shuffle_metrics:
        assert_same_rows(join_lookup(labels(spark)), labels(spark))
    assert shuffle_metrics["rows"] == 60


def test_group_total_treats_null_as_a_group(spark, large_tables):
    df = create_skewed_df(spark, 500)
    expected = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(
        joins.with_group_total(df, ["key"], F.sum("id"), "total"), expected
    )


@pytest.mark.parametrize("rows", [0, 1, 3000])
def test_number_rows_matches_global_window(spark, large_tables, rows):
    df = create_skewed_df(spark, rows).withColumn("id", col("id") % 5)
    order_by = ["key", desc("id")]
    expected = df.select(row_number().over(Window.orderBy(*order_by)), "*")
    assert_same_rows(number_rows(df, order_by, "number"), expected)


def test_number_rows_counts_range_partitions_without_extra_shuffle(spark, large_tables):
    with shuffled(spark) as shuffle_metrics:
        number_rows(spark.range(3000), ["id"], "number")
    assert shuffle_metrics["rows"] == 3000


@pytest.mark.parametrize("counters", [2, 48])
def test_number_rows_handles_null_and_duplicate_keys_regardless_of_counter_limit(
    spark, large_tables, configure, monkeypatch, counters
):
    configure("spark.sql.shuffle.partitions", 48)
    monkeypatch.setattr("playmart.operators.numbering._COUNTERS", counters)
    df = spark.range(5000).select(
        when(col("id") % 50 > 0, col("id") % 700).alias("key")
    )
    expected = df.select(row_number().over(Window.orderBy("key")), "key")
    assert_same_rows(number_rows(df, ["key"], "number"), expected)


@pytest.mark.parametrize("condition", ["false", "id % 2 = 2"])
def test_number_rows_handles_input_filtered_to_empty(spark, condition):
    assert (
        number_rows(spark.range(10).where(condition), ["id"], "number").collect() == []
    )


def test_number_rows_distributes_identical_rows_across_partitions(spark, large_tables):
    numbered_df = number_rows(
        spark.range(50_000, numPartitions=32).select(lit("same").alias("text")),
        ["text"],
        "n",
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 50_001))
    assert largest_partition_share(numbered_df) < 0.3


def test_running_totals_match_global_window(spark, large_tables):
    df = create_skewed_df(spark, 1000)
    delta = col("id") - 700
    expected = df.select(
        "*",
        F.sum(delta).over(Window.orderBy("key")),
        F.sum(delta).over(Window.partitionBy()),
    )
    assert_same_rows(with_running_totals(df, ["key"], change=delta), expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(create_skewed_df(spark, 1000), ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert_same_rows(
        top_df.where("key = 0 OR key IS NULL"),
        [(0, 998, 1), (0, 996, 2), (None, 991, 1), (None, 981, 2)],
    )


def test_has_same_rows_counts_duplicates(spark):
    keys_df = create_skewed_df(spark, 100).select("key")
    assert rowsets.has_same_rows(keys_df, keys_df.repartition(3))
    assert not rowsets.has_same_rows(keys_df, keys_df.distinct())


def test_reusing_view_name_does_not_affect_earlier_result(spark):
    first, second = (
        rowsets.run_sql(spark, "SELECT count(*) FROM bound", {"bound": spark.range(n)})
        for n in (2, 5)
    )
    assert (first.first()[0], second.first()[0]) == (2, 5)


def test_concurrent_queries_with_same_view_name_are_isolated(spark):
    statements = (
        partial(
            rowsets.run_sql, spark, "SELECT * FROM bound", {"bound": spark.range(n)}
        )
        for n in range(12)
    )
    assert [result.count() for result in run_concurrently(spark, *statements)] == list(
        range(12)
    )


def test_remaining_concurrent_actions_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
