"""Parquet tables with explicit schemas and Hive-style partitions. Assumes a single writer per table."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, isnull, lit

from playmart.schemas import Columns, to_ddl
from playmart.sources.files import Location, escape_glob, join_path
from playmart.sources.small_folders import FOLDER_COLUMN, write_small_partitions
from playmart.sources.workspace import scratch_folder, get_shuffle_partitions

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """The directory, schema and partitioning of a table under an output root.

    Set `spread_by` for a table with many small partitions. Its write time depends on partition count rather
    than data size, so rows are range-partitioned across all tasks by the partition columns and these columns.
    Set `key` for a table that is upserted by key; see `playmart.sources.layers`.
    """

    directory: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    spread_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def folder(self, *values: object) -> str:
        """Relative path of the folder with these numbers or dates, such as `year=2018/month=11`."""
        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(
            f"{key}={_NULL_PARTITION if value is None else value}"
            for key, value in pairs
        )

    def folder_of_row(self) -> Column:
        """Return a column with each row's partition path, in the same format as `folder`."""
        values = {
            key: coalesce(col(key).cast("string"), lit(_NULL_PARTITION))
            for key in self.partition_by
        }
        return concat_ws(
            "/", *(concat(lit(f"{key}="), value) for key, value in values.items())
        )

    def folders_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition paths of `rows`. Intended for date partitions, which have bounded cardinality."""
        return {
            self.folder(*row)
            for row in rows.select(*self.partition_by).distinct().collect()
        }


class StoredTable:
    """A table at `root/<layout.directory>`."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.root = str(root)
        self.layout = layout
        self.path = join_path(root, layout.directory)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def is_complete(self) -> bool:
        """Return whether a write succeeded and the table has not been marked as outdated since."""
        return (
            Location(self.spark, self.path, "_SUCCESS").exists()
            and not self._outdated_mark().exists()
        )

    def mark_outdated(self) -> None:
        """Mark the table as pending an overwrite. It stays readable, but is no longer considered complete."""
        if self.exists():
            self._outdated_mark().write_note()

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the table with its declared types and column order, including partition columns.

        If `folders` is given, only those partitions are listed, and missing ones are treated as empty.
        An empty string in a partition column is read back as null, because both map to the default partition.
        """
        if folders is None:
            paths = [self.path]
        elif Location(self.spark, self.path, "_spark_metadata").exists():
            # Spark only honors a streaming file sink's commit log when the table is read from its root.
            return self.read().where(self.layout.folder_of_row().isin(*folders))
        else:
            candidates = (
                Location(self.spark, self.path, partition)
                for partition in sorted(folders)
            )
            paths = [candidate.uri for candidate in candidates if candidate.exists()]
        if not paths:
            return self.no_rows()
        reader = self.spark.read.schema(to_ddl(self.layout.columns)).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(escape_glob, paths)).select(*self.layout.columns)
        # Coalesce so that Spark does not launch a task for every few small files.
        return (
            df.coalesce(get_shuffle_partitions(self.spark))
            if self.layout.spread_by
            else df
        )

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else self.no_rows()

    def no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(sql_type).alias(name)
            for name, sql_type in self.layout.columns.items()
        )
        return self.spark.range(0, numPartitions=1).select(*null_columns)

    def write(
        self, rows: DataFrame, mode: str = "error", *, clustered: bool = False
    ) -> None:
        """Write `rows` with the given save mode: `error`, `overwrite` or `append`.

        Rows are first rebalanced by the partition columns, splitting large partitions across tasks. Pass
        `clustered` to skip that shuffle when each Spark partition already covers only a few table partitions.
        """
        if mode not in ("error", "overwrite", "append"):
            raise ValueError(f"mode must be error, overwrite or append, not {mode!r}")
        self._save(rows, mode, "static", clustered)
        if mode != "append" and self._revision_note().exists():
            self._revision_note().write_note()

    def overwrite_folders(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite). This is idempotent.

        Use `revise` instead if the rows are derived from this table.
        """
        self._save(rows, "overwrite", "dynamic", clustered=False)

    def revise(
        self,
        rows: DataFrame,
        folders: Iterable[str] | None = None,
        *,
        label: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table, or only the partitions in `folders`, with rows that may be derived from it.

        The rows are staged in shared storage and recorded in a sidecar file before the table is modified,
        so a failure at any point loses no data. Call `recover` before reading a table to revise it.
        `label` identifies the revision for jobs that must not apply it twice; see `last_revision`.
        """
        folders = None if folders is None else sorted(folders)
        if folders == []:
            return
        with scratch_folder(self.spark, "revision") as staging:
            StoredTable(self.spark, staging, self.layout).write(
                rows, clustered=clustered
            )
            self._revision_note().write_note(
                label=label, staging=staging, folders=folders
            )
            self._publish(label, staging, folders)

    def recover(self) -> None:
        """Finish a revision that was interrupted while it was overwriting the table, if there is one."""
        revision = self._revision_note().read_note()
        if "staging" in revision:
            self._publish(**revision)

    def last_revision(self) -> str | None:
        """Return the label of the latest revision."""
        return self._revision_note().read_note().get("label")

    def _publish(
        self, label: str | None, staging: str, folders: list[str] | None
    ) -> None:
        staging_table = StoredTable(self.spark, staging, self.layout)
        self._save(
            staging_table.read(),
            "overwrite",
            "static" if folders is None else "dynamic",
            clustered=True,
        )
        for partition in folders or ():
            target = Location(self.spark, self.path, partition)
            if (
                not Location(self.spark, staging_table.path, partition).exists()
                and target.exists()
            ):
                self.no_rows().drop(*self.layout.partition_by).write.parquet(
                    target.uri, mode="overwrite"
                )
        self._revision_note().write_note(label=label)

    def _outdated_mark(self) -> Location:
        """Return the marker's location. It is inside the table directory, so the pending overwrite clears it."""
        return Location(self.spark, self.path, "_OUTDATED")

    def _revision_note(self) -> Location:
        return Location(self.spark, self.root, f"_{self.layout.directory}.revision")

    def _save(
        self, rows: DataFrame, mode: str, overwrite_mode: str, clustered: bool
    ) -> None:
        partition_columns = self.layout.partition_by
        rows = rows.select(*self.layout.columns)
        if self.layout.spread_by and not clustered:
            if (
                mode != "append"
                and overwrite_mode == "static"
                and Location(self.spark, self.path).is_mounted()
            ):
                rows = self._begin_with_plain_folders(rows, mode)
                mode = "append"
            rows = self._spread(rows)
        elif partition_columns and not clustered:
            rows = rows.hint("rebalance", *partition_columns)
        self._write_files(rows, mode, overwrite_mode, completes=True)

    def _begin_with_plain_folders(self, rows: DataFrame, mode: str) -> DataFrame:
        """Initialize the table with the partitions whose paths need no escaping, and return the remaining rows."""
        partition_columns = self.layout.partition_by
        is_path_safe = reduce(
            and_,
            (
                isnull(name) | col(name).cast("string").rlike(r"\A[\w-]+\z")
                for name in partition_columns
            ),
        )
        self._write_files(self.no_rows(), mode, "static", completes=False)
        path_safe_df = self._spread(rows.where(is_path_safe)).withColumn(
            FOLDER_COLUMN, self.layout.folder_of_row()
        )
        write_small_partitions(
            path_safe_df.drop(*partition_columns), Location(self.spark, self.path)
        )
        return rows.where(~is_path_safe)

    def _spread(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(
            get_shuffle_partitions(self.spark),
            *self.layout.partition_by,
            *self.layout.spread_by,
        )

    def _write_files(
        self, rows: DataFrame, mode: str, overwrite_mode: str, completes: bool
    ) -> None:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": completes,
        }
        rows.write.options(**options).partitionBy(*self.layout.partition_by).parquet(
            self.path, mode=mode
        )
