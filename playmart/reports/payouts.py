"""Monthly artist payout shares based on paid plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from playmart.functions import clock
from playmart.functions.values import is_non_empty
from playmart.operators.joins import skew_join, with_group_total
from playmart.plans.catalog_match import RECORDING_KEY, select_recordings
from playmart.plans.events import is_paid
from playmart.sources.workspace import materialize


def artist_shares(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute pro-rata and user-centric shares per local month and artist. Each sums to 1 within a month.

    `pooled_share` weights paid plays equally; `listener_share` weights paying listeners equally. Each play
    is credited once, to the smallest matching artist ID, so duplicate catalog rows don't affect payouts.
    """
    month_columns = ["year", "month"]
    payees = (
        select_recordings(catalog.where(is_non_empty("artist_id")), "artist_id")
        .groupBy(*RECORDING_KEY)
        .agg(F.min("artist_id").alias("artist_id"))
    )
    user_artist_plays = materialize(
        skew_join(plays.where(is_paid()), payees, RECORDING_KEY)
        .withColumns(clock.year_and_month(col("start_time")))
        .groupBy(*month_columns, "userid", "artist_id")
        .agg(count("*").alias("plays"))
    )
    artist_totals = materialize(
        with_group_total(
            user_artist_plays,
            [*month_columns, "userid"],
            F.sum("plays"),
            "listener_plays",
        )
        .groupBy(*month_columns, "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(col("plays") / col("listener_plays")).alias("listeners"),
        )
    )
    month_totals = struct(
        F.sum("plays").alias("plays"), F.round(F.sum("listeners")).alias("listeners")
    )
    return with_group_total(artist_totals, month_columns, month_totals, "total").select(
        *month_columns,
        "artist_id",
        "plays",
        (col("plays") / col("total.plays")).alias("pooled_share"),
        (col("listeners") / col("total.listeners")).alias("listener_share"),
    )
