"""Listener churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, lit, log1p, when

from playmart.functions.clock import DAY_MS, elapsed_ms
from playmart.models.learning import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
)
from playmart.operators.rowsets import union_all
from playmart.plans.events import is_closing, is_paid, is_play
from playmart.sources.workspace import materialize


def predict_churn(log: DataFrame, cutoff: int, horizon_days: int = 28) -> ModelResult:
    """For each listener with a play before the cutoff, return the predicted `risk` of no plays in the next
    `horizon_days` days and the actual `churned` label.

    The model is trained on snapshots taken one and two horizons earlier, whose labels are fully
    known before the cutoff.
    """
    day = floor(elapsed_ms(lit(cutoff), col("ts")) / DAY_MS).alias("day")
    daily_activity = materialize(
        log.where(is_play() | is_closing())
        .groupBy(col("userid").alias("user_id"), day)
        .agg(
            count_if(is_play()).alias("plays"),
            count_if(is_play() & is_paid()).alias("paid_plays"),
            bool_or(is_closing()).alias("closed"),
        )
    )
    history = daily_activity.where(col("day") < 0)
    training_data = union_all(
        *(
            _build_listener_snapshot(history, -lag * horizon_days, horizon_days)
            for lag in (1, 2)
        )
    )
    risk = fit_logistic_regression(training_data, _features(), "churned").alias("risk")
    scored = materialize(
        _build_listener_snapshot(daily_activity, 0, horizon_days).select(
            "user_id", "plays_before", "churned", risk
        )
    )
    return ModelResult(
        scored, {"area_under_roc": area_under_roc(scored, "risk", "churned")}
    )


def _build_listener_snapshot(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Return each listener's features as of the start of `as_of_day`, with the churn label for the next horizon."""
    days_ago = as_of_day - col("day")
    has_plays = col("plays") > 0
    is_past = days_ago > 0
    is_recent = days_ago.between(1, horizon_days)
    listeners = daily_activity.groupBy("user_id").agg(
        F.sum(when(is_past, col("plays"))).alias("plays_before"),
        F.sum(when(is_past, col("paid_plays"))).alias("paid_plays"),
        count_if(has_plays & is_past).alias("active_days"),
        count_if(has_plays & is_recent).alias("recent_active_days"),
        F.min(when(has_plays & is_past, days_ago)).alias("days_silent"),
        F.max(when(has_plays & is_past, days_ago)).alias("days_known"),
        (count_if(col("closed") & is_past) > 0).alias("closed"),
        (count_if(has_plays & days_ago.between(1 - horizon_days, 0)) == 0).alias(
            "churned"
        ),
    )
    return listeners.where(col("plays_before") > 0)


def _features() -> list[Column]:
    typical_gap_days = (col("days_known") - col("days_silent") + 7) / col("active_days")
    return [
        *map(
            log1p,
            (
                "plays_before",
                "active_days",
                "recent_active_days",
                "days_silent",
                "days_known",
            ),
        ),
        log1p(col("days_silent") / typical_gap_days),
        col("paid_plays") / col("plays_before"),
        col("closed").cast("double"),
    ]
