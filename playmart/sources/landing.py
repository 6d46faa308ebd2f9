"""Readers for the landing directory, which stores each feed as received in its own Parquet table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.sources.files import Location, create_file_stream_reader, join_glob
from playmart.sources.line_archive import matches_globs, restore_tree

TABLE_SCHEMAS: dict[str, schemas.Columns] = {
    "activity_log": schemas.DELIVERED_EVENT,  # previously loaded events
    "activity_batch": schemas.DELIVERED_EVENT,  # incoming batch of events
    "song_catalog": schemas.CATALOG,  # previously loaded catalog records
    "catalog_batch": schemas.DELIVERED_CATALOG,  # incoming batch of catalog records
    "log_lines": schemas.ARCHIVED_LINE,  # archive of raw log files
    "catalog_lines": schemas.ARCHIVED_LINE,  # archive of raw catalog files
}


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table using its schema from `TABLE_SCHEMAS`."""
    reader = spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table]))
    return reader.parquet(join_glob(data_dir, f"{table}.parquet"))


def stream_landed(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table from `TABLE_SCHEMAS` as a file stream, including files added later."""
    is_directory = Location(spark, data_dir, f"{table}.parquet").is_folder()
    # File streams require a directory or a glob, so use a glob for single-file tables.
    pattern = f"{table}.parquet" if is_directory else f"{{{table}.parquet}}"
    return create_file_stream_reader(
        spark, schemas.to_ddl(TABLE_SCHEMAS[table]), files_per_batch
    ).parquet(join_glob(data_dir, pattern))


def restore_feeds(
    spark: SparkSession,
    data_dir: str,
    *archives: str,
    only: Sequence[str] | None = None,
) -> str:
    """Restore line archives as JSON files, optionally filtered by the globs in `only`, and return their input root."""
    lines = reduce(
        DataFrame.union, (read_landed(spark, data_dir, archive) for archive in archives)
    )
    return restore_tree(lines.where(matches_globs(only)) if only else lines)
