"""Write tables with many small partitions to a local or mounted file system.

On these file systems, Spark's writer spawns a process to set permissions on each directory, file and checksum file,
which takes far longer than writing a few rows. Tasks write the same Parquet files through Arrow instead.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.sources.files import Location
from playmart.sources.task_side import resolve_arrow_path, ship_package

FOLDER_COLUMN = "_folder"


def write_small_partitions(df: DataFrame, table_dir: Location) -> None:
    """Write each row to its `FOLDER_COLUMN` directory, with one file per directory and Spark partition.

    The target table must be empty. Files stay in a hidden staging directory until all are written.
    Partitioning must be deterministic so that a retried task receives the same rows.
    """
    spark = df.sparkSession
    schema = to_arrow_schema(df.drop(FOLDER_COLUMN).schema)
    ship_package(spark)
    staging = Location(
        spark, table_dir.uri, f"_staging-{uuid.uuid4().hex}"
    ).make_folder()
    staging_uri = staging.resolved_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, root), task = resolve_arrow_path(staging_uri), TaskContext.get()
        for partition_dir, chunks in groupby(
            _split_batches_by_folder(batches), itemgetter(0)
        ):
            file_system.create_dir(f"{root}/{partition_dir}")
            temp_path = f"{root}/{partition_dir}/.attempt-{task.taskAttemptId()}"
            with pq.ParquetWriter(
                temp_path,
                schema,
                file_system,
                store_schema=False,
                write_page_checksum=True,
            ) as writer:
                for _, chunk in chunks:
                    writer.write_batch(
                        chunk if chunk.schema == schema else chunk.cast(schema)
                    )
            file_system.move(
                temp_path,
                f"{root}/{partition_dir}/part-{task.partitionId():05d}.snappy.parquet",
            )
        yield from ()

    df.sortWithinPartitions(FOLDER_COLUMN).mapInArrow(
        write_partition, "nothing int"
    ).collect()
    for name in staging.child_names():
        staging.move_child(name, table_dir)
    staging.file_system.delete(staging.path, False)


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (partition directory, batch slice) for each run of consecutive rows with the same directory."""
    for batch in batches:
        partition_runs = pc.run_end_encode(batch[FOLDER_COLUMN])
        data = batch.drop_columns(FOLDER_COLUMN)
        run_ends = partition_runs.run_ends.to_pylist()
        for partition_dir, start, end in zip(
            partition_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield partition_dir, data[start:end]
