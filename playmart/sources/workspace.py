"""Work folders below `spark.checkpoint.dir`, which all executors share and which outlives them."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.sources.files import Location, escape_glob, join_path

_scoped_work_folders: ContextVar[list[Location]] = ContextVar("temporary_steps")


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(get_shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch path that is deleted on success and kept for recovery on failure."""
    scratch_dir = Location(spark, new_shared_path(spark, purpose))
    yield scratch_dir.uri
    scratch_dir.file_system.delete(scratch_dir.path, True)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, deleted when the enclosing `temporary_steps` block exits, or else on application exit."""
    work_dir = Location(spark, new_shared_path(spark, purpose)).make_folder()
    work_dir.file_system.deleteOnExit(work_dir.path)
    _scoped_work_folders.get([]).append(work_dir)
    return join_path(work_dir.uri, "data")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet at a `new_work_path` and read them back, so the result survives executor loss.

    This truncates the lineage, and downstream joins are planned with the actual size instead of an estimate.
    """
    path = new_work_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the tables that `materialize` creates in this block or decorated function when it exits.

    Intended for jobs that write out their result. It keeps streams from filling the shared directory
    and ensures that no intermediate copy of personal data remains after a load.
    """
    with _track_work_folders() as work_dirs:
        try:
            yield
        finally:
            _delete_work_folders(work_dirs)


class IterationState:
    """Materialized state of an iterative job. Only the latest iteration's tables are retained, to bound storage."""

    def __init__(self) -> None:
        self._carried: list[Location] = []
        self._owner = _scoped_work_folders.get([])

    @contextmanager
    def step(self) -> Iterator[None]:
        """Scope one iteration. Tables materialized in it are deleted on exit, unless retained by `carry` or `carrying`.

        If the iteration retains any tables, they replace all previously retained ones.
        """
        previous_dirs, self._carried = self._carried, []
        with temporary_steps():
            yield
        if self._carried:
            _delete_work_folders(previous_dirs)
        else:
            self._carried = previous_dirs

    @contextmanager
    def carrying(self) -> Iterator[None]:
        """Retain the tables materialized in this block for the next iteration."""
        with _track_work_folders() as work_dirs:
            yield
        self._carried += work_dirs
        self._owner += work_dirs

    def carry(self, rows: DataFrame) -> DataFrame:
        with self.carrying():
            return materialize(rows)


@contextmanager
def _track_work_folders() -> Iterator[list[Location]]:
    work_dirs: list[Location] = []
    token = _scoped_work_folders.set(work_dirs)
    try:
        yield work_dirs
    finally:
        _scoped_work_folders.reset(token)


def _delete_work_folders(work_dirs: list[Location]) -> None:
    for work_dir in work_dirs:
        work_dir.file_system.delete(work_dir.path, True)
        work_dir.file_system.cancelDeleteOnExit(work_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        rows.persist(StorageLevel.MEMORY_AND_DISK).count()
        yield rows
    finally:
        rows.unpersist()
