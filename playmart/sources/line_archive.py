"""Archive and restore raw feed files using a table with one row per line (`schemas.ARCHIVED_LINE`)."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    spark_partition_id,
    when,
)

from playmart import schemas
from playmart.sources.files import Location, join_glob, relative_path
from playmart.sources.json_feed import PARSER_OPTIONS
from playmart.sources.task_side import resolve_arrow_path, ship_package
from playmart.sources.workspace import materialize, new_work_path

_PATH_TRAVERSAL_PATTERN = r"(^|/)\.\.(/|$)"


def archive_files(
    spark: SparkSession, input_root: str, globs: Sequence[str]
) -> DataFrame:
    """Read files matching the relative globs into one row per line, with relative path and line number.

    Large files are split into blocks across tasks. Each task numbers its own lines, and those numbers
    are then offset by the line counts of the preceding blocks.
    """
    (depth,) = {glob.count("/") + 1 for glob in globs}
    lines = materialize(
        spark.read.text([join_glob(input_root, glob) for glob in globs]).select(
            relative_path(depth).alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets = materialize(
        blocks.select(
            "file", "block", (last_line_no - col("last_place")).alias("shift")
        )
    )
    return lines.join(offsets, ["file", "block"]).select(
        col("file").alias("file_path"),
        (col("place") + col("shift")).alias("line_no"),
        "line_text",
    )


def is_blank() -> Column:
    return ~col("line_text").rlike(r"[^ \t\r]")


def filter_json_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of `.json` files, which are the lines a load would parse."""
    return lines.where(col("file_path").endswith(".json") & ~is_blank())


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines as `json_feed.read_log` does, with `file_path` and `line_no` as the leading columns."""
    event_ddl = f"struct<{schemas.to_ddl(schemas.LOG_JSON)}>"
    as_struct, as_array = (
        from_json("line_text", ddl, PARSER_OPTIONS)
        for ddl in (event_ddl, f"array<{event_ddl}>")
    )
    events = coalesce(
        when(col("line_text").rlike(r"^\s*\["), as_array), array(as_struct)
    )
    parsed = lines.where(~is_blank()).select("file_path", "line_no", inline(events))
    return parsed.toDF("file_path", "line_no", *schemas.EVENT)


def matches_globs(globs: Sequence[str]) -> Column:
    """Return whether `file_path` matches any of the relative globs. Only the `*` wildcard is supported."""
    patterns = (re.escape(glob).replace(r"\*", "[^/]*") for glob in globs)
    return col("file_path").rlike(rf"\A({'|'.join(patterns)})\z")


def restore_tree(lines: DataFrame) -> str:
    """Restore archived lines to a file tree in a working directory, without a shuffle, and return its root.

    Each line keeps its original directory and file extension, so globs select the same data as in
    the original tree. Within a directory, lines are regrouped as `lines-<task>.<extension>`, which
    splits large files across tasks and compacts small ones.
    """
    directory = regexp_extract("file_path", r"^(.*/)", 1)
    extension = regexp_extract("file_path", r"(\.[^./]*)$", 1)
    target_path = concat(
        directory, lit("lines-"), spark_partition_id().cast("string"), extension
    )
    root = new_work_path(lines.sparkSession, "feed")
    _write_files(lines.withColumn("file_path", target_path), root)
    return root


def restore_files(lines: DataFrame, root: str) -> None:
    """Restore each archived file to its original path under `root`, preserving line order.

    A single task streams each file to a temporary path and renames it on completion, overwriting any existing file.
    """
    _write_files(lines.repartition("file_path"), root)


def _write_files(lines: DataFrame, root: str) -> None:
    ship_package(lines.sparkSession)
    uri = Location(lines.sparkSession, root).make_folder().resolved_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(uri)
        for file_path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
            directory = posixpath.dirname(f"{base_path}/{file_path}")
            temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
            file_system.create_dir(directory)
            with file_system.open_output_stream(temp_path, compression=None) as file:
                file.writelines(chunk for _, chunk in chunks)
            file_system.move(temp_path, f"{base_path}/{file_path}")
        return iter(())

    path = col("file_path")
    path_error = raise_error(concat(lit("Archived path leaves the input root: "), path))
    validated = lines.withColumn(
        "file_path",
        when(~path.rlike(_PATH_TRAVERSAL_PATTERN), path).otherwise(path_error),
    )
    sorted_lines = validated.sortWithinPartitions("file_path", "line_no")
    binary_lines = sorted_lines.select("file_path", col("line_text").cast("binary"))
    binary_lines.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        lines = batch["line_text"].to_pylist()
        run_ends = path_runs.run_ends.to_pylist()
        for file_path, start, end in zip(
            path_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_path, b"\n".join([*lines[start:end], b""])
