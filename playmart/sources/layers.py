"""Merge-on-read tables where upserting a few keys costs little more than writing their rows.

Each upsert is written as a new layer in its own directory, and a key's rows are read from the newest layer
that contains it. A manifest lists the active layers, so commits are atomic and do not affect concurrent
readers. Preceding layers that are not much larger are compacted into the new one. This keeps the layer
count logarithmic in the row count. Directories of inactive layers are reused.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from playmart.operators.joins import skew_join
from playmart.operators.rowsets import union_all
from playmart.sources.files import Location, join_path
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.workspace import cached

# Each layer's row count exceeds that of the next newer layer by more than this factor.
_LAYER_GROWTH_FACTOR = 3

KeyFilter = Callable[[DataFrame], DataFrame]
"""A filter that keeps either all or none of the rows for each key."""


class LayeredTable:
    """A table at `root/<layout.directory>` that supports upserts by `layout.key`. Key matching is null-safe."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.root = str(root)
        self.layout = layout
        self.path = join_path(root, layout.directory)
        self._note = Location(spark, self.path, "_layers")

    def exists(self) -> bool:
        return self._note.exists()

    def last_revision(self) -> str | None:
        """Return the label of the latest commit, so idempotent jobs can avoid reapplying it."""
        return self._note.read_note().get("label")

    def read(
        self, partitions: Iterable[str] | None = None, only: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit and stays valid through one more commit.

        The `partitions` and `only` filters are applied before the layers are merged.
        """
        layers = [self._layer(name).read(partitions) for name in self._layers()] or [
            self._layer("").no_rows()
        ]
        return self._newest([only(layer) for layer in layers] if only else layers)

    def read_keys(self, requested_keys: DataFrame) -> DataFrame:
        """Read the current rows for the non-null keys in `requested_keys`."""
        keys = requested_keys.select(*self.layout.key).distinct()
        return self.read(
            only=lambda rows: skew_join(rows, keys, self.layout.key, "left_semi")
        )

    def write(self, rows: DataFrame, mode: str = "error") -> None:
        """Write `rows` as the entire table. `mode` sets the behavior if the table exists: `error` or `overwrite`.

        Previous rows are purged from all files, so this is also the way to hard-delete rows.
        """
        if mode not in ("error", "overwrite"):
            raise ValueError(f"mode must be error or overwrite, not {mode!r}")
        if mode == "error" and self.exists():
            raise FileExistsError(self.path)
        active_layer = self._add_layer({}, rows, label=None)
        for name in Location(self.spark, self.path).child_names():
            if name.startswith("layer-") and name != active_layer:
                self._layer(name).write(self._layer(name).no_rows(), "overwrite")

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert `rows`, replacing all stored rows with matching keys. `rows` may be derived from this table."""
        retained, to_compact = self._layers(), []
        if not retained:
            self._add_layer(retained, rows, label)
            return
        with cached(rows.select(*self.layout.columns)) as rows:
            if not (row_count := rows.count()):
                return
            while (
                retained
                and next(reversed(retained.values()))
                <= _LAYER_GROWTH_FACTOR * row_count
            ):
                name, layer_row_count = retained.popitem()
                to_compact, row_count = [name, *to_compact], row_count + layer_row_count
            layers = [*(self._layer(name).read() for name in to_compact), rows]
            self._add_layer(retained, self._newest(layers), label)

    def _layers(self) -> dict[str, int]:
        """Return the row count of each active layer, keyed by layer name, oldest first."""
        return self._note.read_note().get("layers", {})

    def _layer(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path, replace(self.layout, directory=name))

    def _add_layer(
        self, base_layers: dict[str, int], rows: DataFrame, label: str | None
    ) -> str:
        active_layers = self._layers()
        name = next(
            name for index in count() if (name := f"layer-{index}") not in active_layers
        )
        partition_cols = self.layout.partition_by
        # Sort by key so that Parquet can skip most of a layer when looking up a few keys.
        sorted_rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, *self.layout.key
        )
        self._layer(name).write(sorted_rows, "overwrite", clustered=True)
        self._note.write_note(
            layers=base_layers | {name: self._layer(name).read().count()}, label=label
        )
        return name

    def _newest(self, layers: list[DataFrame]) -> DataFrame:
        """Merge layers, keeping each key's rows from the newest layer that contains it.

        Only keys from the newer layers are aggregated. If there are few, the oldest layer is not shuffled.
        """
        if len(layers) == 1:
            return layers[0]
        key = struct(*self.layout.key)
        with_age = [
            rows.withColumns({"_whole_key": key, "_age": lit(-index)})
            for index, rows in enumerate(layers)
        ]
        min_age_by_key = (
            union_all(*with_age[1:])
            .groupBy("_whole_key")
            .agg(F.min("_age").alias("_youngest"))
        )
        joined = skew_join(union_all(*with_age), min_age_by_key, ["_whole_key"], "left")
        return joined.where(col("_age") == coalesce("_youngest", lit(0))).select(
            *self.layout.columns
        )


def open_table(
    spark: SparkSession, root: str, layout: TableLayout
) -> StoredTable | LayeredTable:
    """Return a `LayeredTable` if the layout has a key, otherwise a `StoredTable`. The table need not exist yet."""
    return (LayeredTable if layout.key else StoredTable)(spark, root, layout)
