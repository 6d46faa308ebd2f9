"""Compact the songs table, which is partitioned by year and artist, into a few large files per year."""

from dataclasses import replace
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    least,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from playmart.operators.rowsets import has_same_rows
from playmart.plans import star
from playmart.sources.tables import StoredTable
from playmart.sources.workspace import cached

SONGS_BY_YEAR = replace(
    star.SONGS, directory="songs_by_year.parquet", partition_by=("year",), spread_by=()
)


def compact_songs(
    songs: StoredTable,
    output_root: str,
    target_file_bytes: int = 128 * 2**20,
    mode: str = "error",
) -> DataFrame:
    """Compact a songs table into `SONGS_BY_YEAR`, verify that the rows match, and return per-year statistics.

    The source table is not modified.
    """
    compacted = StoredTable(songs.spark, output_root, SONGS_BY_YEAR)
    columns = list(SONGS_BY_YEAR.columns)
    with cached(
        songs.read().select("*", "_metadata.file_size", "_metadata.row_index")
    ) as df:
        plan_df, n_files = _plan_output_files(df, target_file_bytes)
        file_index = col("first_file") + pmod(xxhash64(*columns), col("files"))
        compacted.write(
            _join_file_plan(df, plan_df).repartitionById(
                n_files, file_index.cast("int")
            ),
            mode,
            clustered=True,
        )
        if not has_same_rows(df.select(*columns), compacted.read()):
            raise RuntimeError(
                f"{compacted.path} does not hold the rows of {songs.path}"
            )
    by_year = compacted.read().select("*", "_metadata.file_path").groupBy("year")
    report_df = by_year.agg(
        count("*").alias("song_rows"),
        count_distinct("song_id").alias("songs"),
        count_distinct("artist_id").alias("artists"),
        count_distinct("file_path").alias("files_after"),
    )
    return _join_file_plan(report_df, plan_df).select(
        "year", "song_rows", "songs", "artists", "files_before", "files_after"
    )


def _plan_output_files(df: DataFrame, target_file_bytes: int) -> tuple[DataFrame, int]:
    """Return the output file assignments, one row per year partition, and the total file count.

    On-disk size and raw value size both overestimate a partition: small files are mostly Parquet footer,
    and raw values are uncompressed. The smaller estimate is used.
    """
    is_first_in_file = col("row_index") == 0
    value_bytes = octet_length(concat_ws("", "song_id", "title", "artist_id")) + 8
    year_stats = (
        df.groupBy("year")
        .agg(
            count_if(is_first_in_file).alias("files"),
            least(
                F.sum(when(is_first_in_file, col("file_size"))), F.sum(value_bytes)
            ).alias("bytes"),
        )
        .collect()
    )
    file_counts = [
        min(row.files, ceil(row.bytes / target_file_bytes)) for row in year_stats
    ]
    plan = {
        "planned_year": pa.array([row.year for row in year_stats], pa.int32()),
        "files_before": pa.array([row.files for row in year_stats], pa.int64()),
        "files": pa.array(file_counts, pa.int64()),
        "first_file": pa.array([*accumulate(file_counts, initial=0)][:-1], pa.int64()),
    }
    return df.sparkSession.createDataFrame(pa.table(plan)), max(sum(file_counts), 1)


def _join_file_plan(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    return df.join(plan_df, col("year").eqNullSafe(col("planned_year")))
