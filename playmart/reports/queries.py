"""Report queries that run against a landing directory."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.plans.landed import read_landed_catalog, read_landed_plays
from playmart.reports import charts, masked, payouts, totals, wide
from playmart.sources.workspace import new_shared_path


def songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of facts and their dimension attributes, partitioned by month."""
    plays = read_landed_plays(spark, data_dir)
    catalog = read_landed_catalog(spark, data_dir)
    dimensions = star.songs(catalog), star.artists(catalog), star.users(plays)
    return wide.write_wide_table(
        new_shared_path(spark, "wide"), star.songplays(plays, catalog), *dimensions
    ).read()


def export_masked_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts for external analysts, generalizing rare locations and pseudonymizing with a one-time secret."""
    facts = star.facts(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )
    return masked.export_masked(
        new_shared_path(spark, "extract"), facts, secret=secrets.token_bytes()
    ).read()


def songplays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, listeners and songs by day, month, year and overall, per level and in total."""
    return totals.period_rollup(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by local weekday and hour, with plays split into free and paid."""
    return totals.plays_by_weekday_hour(read_landed_plays(spark, data_dir))


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device platform's share of monthly plays."""
    return totals.platform_shares(read_landed_plays(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top 100 songs, with last week's position and weeks on the chart."""
    return charts.weekly_chart(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most played artists in each location, with the lift over their overall share."""
    return charts.top_local_artists(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity distribution of all catalog songs, including those with no plays."""
    return charts.popularity_curve(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def artist_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a one-degree grid."""
    return charts.origin_map(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of paid listening, pooled and per listener."""
    return payouts.artist_shares(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )
