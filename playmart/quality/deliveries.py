"""Column profiling and row count reconciliation for the log, by delivery period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from playmart import schemas
from playmart.functions import clock
from playmart.plans import events
from playmart.plans.catalog_match import RECORDING_KEY, select_recordings


def profile_fields(log: DataFrame) -> DataFrame:
    """Compute exact counts of rows, nulls, empty strings, distinct values and the most frequent value
    for each event field and delivery month. All fields are profiled in a single pass.
    """
    value_columns = {"text": "string", "whole": "bigint", "fraction": "double"}

    def to_field_struct(field: str, sql_type: str) -> Column:
        widened_type = "bigint" if sql_type == "int" else sql_type
        values = (
            (col(field) if dtype == widened_type else lit(None)).cast(dtype)
            for dtype in value_columns.values()
        )
        return struct(
            lit(field).alias("column_name"),
            *(value.alias(name) for value, name in zip(values, value_columns)),
        )

    unpivoted_fields = inline(
        array(
            *(
                to_field_struct(field, sql_type)
                for field, sql_type in schemas.EVENT.items()
            )
        )
    )
    frequencies = (
        log.select(
            trunc("file_date", "month").alias("delivery_month"), unpivoted_fields
        )
        .groupBy("delivery_month", "column_name", *value_columns)
        .agg(count("*").alias("times"))
    )
    is_null = col("text").isNull() & col("whole").isNull() & col("fraction").isNull()

    def frequency_if(condition: Column) -> Column:
        return when(condition, col("times")).otherwise(0)

    return frequencies.groupBy("delivery_month", "column_name").agg(
        F.sum("times").alias("row_count"),
        F.sum(frequency_if(is_null)).alias("null_count"),
        F.sum(frequency_if(col("text") == "")).alias("empty_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(frequency_if(~is_null)).alias("top_count"),
    )


def reconcile_days(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile raw log row counts with fact row counts for each daily delivery.

    Invariant: `facts = plays - unmatched_plays + surplus_facts`. Among duplicate events, the first
    delivered is the original and the rest count as `repeated_rows`.
    """
    count_exprs = {
        "log_rows": count("*"),
        "late_rows": count_if(
            col("ts") < unix_date("file_date").cast("bigint") * clock.DAY_MS
        ),
        "incomplete_rows": count_if(events.is_play_page() & ~events.is_complete()),
        "plays": count_if(events.is_play()),
    }
    # Pre-aggregate both sides so that even a popular song contributes only one row per day to the join.
    log_counts = log.groupBy("file_date", *RECORDING_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    catalog_counts = (
        select_recordings(catalog)
        .groupBy(*RECORDING_KEY)
        .agg(count("*").alias("copies"))
    )
    received_counts = (
        log_counts.join(catalog_counts, list(RECORDING_KEY), "left")
        .groupBy("file_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.sum(when(isnotnull("copies"), col("plays"))).alias("matched_plays"),
            F.sum(col("plays") * col("copies")).alias("facts"),
        )
    )
    first_seen_counts = (
        log.groupBy(events.event_digest())
        .agg(F.min("file_date").alias("file_date"))
        .groupBy("file_date")
        .agg(count("*").alias("originals"))
    )
    daily_counts = received_counts.join(first_seen_counts, "file_date", "left").fillna(
        0
    )
    return daily_counts.select(
        "file_date",
        "log_rows",
        (col("log_rows") - col("originals")).alias("repeated_rows"),
        "late_rows",
        "incomplete_rows",
        "plays",
        (col("plays") - col("matched_plays")).alias("unmatched_plays"),
        (col("facts") - col("matched_plays")).alias("surplus_facts"),
        "facts",
    )
