"""Helpers for reading common query inputs from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.events import extract_plays
from playmart.plans.load import Tables, write_tables
from playmart.sources.landing import read_landed
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import new_shared_path


def read_landed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "song_catalog")


def read_landed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "activity_log")


def read_all_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the historical log and the next incremental batch."""
    return read_landed_log(spark, data_dir).union(
        read_landed(spark, data_dir, "activity_batch")
    )


def read_landed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_plays(read_landed_log(spark, data_dir))


def load_landed_tables(spark: SparkSession, data_dir: str, *table_names: str) -> Tables:
    """Load the named star schema tables from the landed historical data into a new working directory."""
    catalog = read_landed_catalog(spark, data_dir)
    log = read_landed_log(spark, data_dir)
    return write_tables(
        spark, new_shared_path(spark, "star"), table_names, catalog=catalog, log=log
    )


def load_landed_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> StoredTable:
    return load_landed_tables(spark, data_dir, table_name)[table_name]
