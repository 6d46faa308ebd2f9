"""Approximate and sampling queries that run against a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.landed import read_landed_log, read_landed_plays
from playmart.sketches import estimates, sampling
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import new_shared_path


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per artist and month, then estimate monthly and all-time listeners from them."""
    sketch_table = StoredTable(
        spark, new_shared_path(spark, "sketches"), estimates.AUDIENCE_SKETCHES
    )
    sketch_table.write(estimates.audience_sketches(read_landed_plays(spark, data_dir)))
    return estimates.estimate_audiences(sketch_table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quartiles and tail percentiles per month."""
    return estimates.session_quantiles(read_landed_log(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all plays and therefore skew the catalog join."""
    return estimates.find_heavy_hitter_songs(read_landed_plays(spark, data_dir))


def sample_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of a 10% account sample for development, and return a report covering all accounts."""
    log = read_landed_log(spark, data_dir)
    sample_table = StoredTable(
        spark, new_shared_path(spark, "sample"), sampling.SAMPLED_LOG
    )
    sample_table.write(sampling.sample_accounts(log))
    return sampling.build_sample_report(log, sample_table.read())
