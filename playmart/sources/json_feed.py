"""Readers for the raw feeds: directory trees of line-delimited JSON files under one input root.

    song_data/X/Y/Z/*.json       the song catalog
    log_data/YYYY/MM/*.json      the activity log, by delivery month

Parsing is permissive. A malformed line produces one all-null row, a type mismatch produces a null field,
and an array produces one row per object; `playmart.quality.quarantine` detects such lines.
Reading a glob that matches no files raises an error.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.sources.files import (
    Location,
    escape_glob,
    create_file_stream_reader,
    join_glob,
    join_path,
    relative_path,
)

Month = tuple[int, int]
"""A (year, month) pair."""

# By default, Spark parses the strings "NaN" and "Infinity" as numbers, unlike any other string.
PARSER_OPTIONS = {"allowNonNumericNumbers": "false"}

_CATALOG_DEPTH = 3
_LOG_PATH_PARTS = 4


def catalog_glob(prefix: str = "") -> str:
    """Return the relative glob for catalog files under a prefix such as `A/A`; an empty prefix selects all."""
    levels = [level for level in prefix.split("/") if level]
    if len(levels) > _CATALOG_DEPTH:
        raise ValueError(
            f"A catalog prefix has at most {_CATALOG_DEPTH} levels, not {prefix!r}"
        )
    wildcards = ["*"] * (_CATALOG_DEPTH - len(levels))
    return join_path("song_data", *levels, *wildcards, "*.json")


def log_globs(months: Sequence[Month] | None = None) -> list[str]:
    """Return relative globs for log files delivered in the given months; `None` selects all."""
    if months is None:
        month_dirs = ["*/*"]
    elif not months:
        raise ValueError("Name at least one month, or pass None to read all of them")
    else:
        month_dirs = sorted({f"{year:04d}/{month:02d}" for year, month in months})
    return [join_path("log_data", month_dir, "*.json") for month_dir in month_dirs]


def read_catalog(spark: SparkSession, input_root: str, prefix: str = "") -> DataFrame:
    """Read the catalog records under a directory prefix, with schema `schemas.CATALOG`."""
    reader = spark.read.schema(schemas.to_ddl(schemas.CATALOG)).options(
        **PARSER_OPTIONS
    )
    return reader.json(join_glob(input_root, catalog_glob(prefix)))


def read_log(
    spark: SparkSession, input_root: str, months: Sequence[Month] | None = None
) -> DataFrame:
    """Read the events delivered in the given months, with schema `schemas.EVENT`."""
    return _parse_log(spark, input_root, log_globs(months)).toDF(*schemas.EVENT)


def list_log_files(
    spark: SparkSession, input_root: str, months: Sequence[Month] | None = None
) -> dict[str, int]:
    """Return the sizes of the files `read_log` would read, keyed by relative path. The result may be empty."""
    listings = (
        Location(spark, join_glob(input_root, glob)).matching_files()
        for glob in log_globs(months)
    )
    return {
        "/".join(path.split("/")[-_LOG_PATH_PARTS:]): size
        for files in listings
        for path, size in files.items()
    }


def read_log_files(
    spark: SparkSession, input_root: str, paths: Collection[str]
) -> DataFrame:
    """Read events from the given `list_log_files` paths, adding a `file_path` column."""
    if not paths:
        return spark.createDataFrame(
            [], schemas.to_ddl({**schemas.EVENT, "file_path": "string"})
        )
    parsed = _parse_log(spark, input_root, map(escape_glob, paths))
    return parsed.select("*", relative_path(_LOG_PATH_PARTS)).toDF(
        *schemas.EVENT, "file_path"
    )


def stream_log(
    spark: SparkSession, input_root: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Like `read_log`, but return a stream that processes each file once as it arrives."""
    (glob,) = log_globs()
    reader = create_file_stream_reader(
        spark, schemas.to_ddl(schemas.LOG_JSON), files_per_batch
    ).options(**PARSER_OPTIONS)
    return reader.json(join_glob(input_root, glob)).toDF(*schemas.EVENT)


def _parse_log(spark: SparkSession, input_root: str, globs: Iterable[str]) -> DataFrame:
    reader = spark.read.schema(schemas.to_ddl(schemas.LOG_JSON)).options(
        **PARSER_OPTIONS
    )
    return reader.json([join_glob(input_root, glob) for glob in globs])
