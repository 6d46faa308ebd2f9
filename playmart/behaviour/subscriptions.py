"""Monthly subscription movements and survival analysis for paid accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    when,
)

from playmart.functions import clock
from playmart.operators.joins import skew_join
from playmart.operators.numbering import with_running_totals
from playmart.operators.rowsets import union_all
from playmart.operators.windows import following, with_running
from playmart.plans.events import is_closing, is_paid
from playmart.sources.workspace import materialize

_MOVEMENT_COLUMNS = ("first_seen_paid", "upgrades", "downgrades")
# Logarithms are summed as fixed-point integers in this unit, which is smaller than a double's machine epsilon.
_LOG_UNIT = 2.0**-56


def monthly_movements(
    periods: DataFrame, time_zone: str = clock.DEFAULT_ZONE
) -> DataFrame:
    """Count `first_seen_paid` accounts, `upgrades`, `downgrades` and month-end `paid_accounts`
    for each local month in which a paid period started or ended.

    `periods` is the subscription history from `playmart.maintenance.level_history`. An account counts
    as paid while its last observed level is paid.
    """
    start_type = when(col("version") == 1, "first_seen_paid").otherwise("upgrades")
    movement_timestamps = create_map(
        start_type, col("valid_from"), lit("downgrades"), col("valid_to")
    )
    monthly_counts = (
        periods.where(is_paid())
        .select(explode(movement_timestamps).alias("movement", "ts"))
        .withColumns(clock.year_and_month(clock.local_time(col("ts"), time_zone)))
        .where(col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            *(
                count_if(col("movement") == name).alias(name)
                for name in _MOVEMENT_COLUMNS
            )
        )
    )
    net_growth = col("first_seen_paid") + col("upgrades") - col("downgrades")
    running_totals = with_running_totals(
        monthly_counts, ["year", "month"], growth=net_growth
    )
    return running_totals.select(
        *monthly_counts.columns, col("growth_so_far").alias("paid_accounts")
    )


def survival_curve(periods: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of subscription survival beyond each `age_days`.

    A subscription is a paid period with an observed start. It counts as `ended` when the period ends or the
    account is closed. Otherwise it is `censored` and counts as `at_risk` only until the account's last event.
    """
    counts_by_age = (
        _subscription_durations(periods, log)
        .groupBy("age_days")
        .agg(
            count_if("has_ended").alias("ended"),
            count_if(~col("has_ended")).alias("censored"),
        )
    )
    risk_table = with_running_totals(
        counts_by_age, [desc("age_days")], leaving=col("ended") + col("censored")
    )
    risk_table = materialize(
        risk_table.select(
            "age_days", col("leaving_so_far").alias("at_risk"), "ended", "censored"
        )
    )
    # The logarithm of a zero factor is undefined. Only the last factor can be zero, as it leaves nobody at risk.
    log_factor = log1p(-col("ended") / col("at_risk"))
    log_sums = with_running_totals(
        risk_table,
        ["age_days"],
        logs=coalesce(log_factor / _LOG_UNIT, lit(0)).cast("long"),
    )
    survival = when(
        col("ended") < col("at_risk"), exp(col("logs_so_far") * _LOG_UNIT)
    ).otherwise(0.0)
    return log_sums.select(*risk_table.columns, survival.alias("survival"))


def _subscription_durations(periods: DataFrame, log: DataFrame) -> DataFrame:
    events = log.where(isnotnull("ts")).withColumn("user_id", col("userid"))
    upgrades = periods.where(is_paid() & (col("version") > 1)).withColumnRenamed(
        "valid_from", "ts"
    )
    closures = (
        events.where(is_closing())
        .select("user_id", "ts", col("ts").alias("closing"))
        .distinct()
    )
    timeline = materialize(
        union_all(upgrades.select("user_id", "ts", "valid_to"), closures)
    )
    day = clock.floor_to(col("ts"), clock.DAY_MS)
    closed_at = following(col("closing"))
    with_next_closure = with_running(
        timeline, ["user_id"], ["ts", "closing"], day, closed_at=closed_at
    )
    subscriptions = with_next_closure.where(isnull("closing"))

    last_seen = events.groupBy("user_id").agg(F.max("ts").alias("last_seen"))
    end = least("valid_to", "closed_at")
    age = call_function(
        "div",
        coalesce(end, "last_seen").cast("decimal(20, 0)") - col("ts"),
        lit(clock.DAY_MS),
    )
    return skew_join(subscriptions, last_seen, ["user_id"]).select(
        age.alias("age_days"), end.isNotNull().alias("has_ended")
    )
