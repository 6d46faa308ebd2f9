"""Exact top-k Jaccard similarity search, computing the co-occurrence matrix one tile at a time."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    flatten,
    lit,
)

from playmart.operators.joins import add_lookups, skew_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_per_group
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import materialize, get_shuffle_partitions

# Maximum number of rows and columns per tile, which bounds task memory.
TILE_SIDE = 2048


def top_jaccard(
    memberships: DataFrame, items: DataFrame, size: int, min_overlap: int
) -> DataFrame:
    """Return the `size` most similar candidates (`other`) for each `item`, breaking ties by the smallest `other`.

    `memberships` contains distinct (`basket`, `item`) pairs. `items` has each item's `is_candidate` flag and
    `total` basket count, which may exceed its count in `memberships`. A pair must share at least `min_overlap`
    baskets. A basket is shuffled only to the tiles in which it has both a row and a column.
    """
    ship_package(items.sparkSession)
    row_axis = _MatrixAxis(items, min_blocks=get_shuffle_partitions(items.sparkSession))
    column_axis = _MatrixAxis(items.where("is_candidate"), min_blocks=1)
    tile_shape = (row_axis.side, column_axis.side)
    block_counts = (row_axis.blocks, column_axis.blocks)

    def search_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Fetch one extra result, since an item may match itself.
        row, column, similarity = _top_k_in_tile(
            batches, tile_shape, size + 1, min_overlap
        )
        global_indices = (
            index * count + block.as_py()
            for index, count, block in zip((row, column), block_counts, key)
        )
        yield pa.record_batch(
            [*global_indices, similarity], ["row", "column", "similarity"]
        )

    basket_blocks = row_axis.parts(memberships, "row"), column_axis.parts(
        memberships, "column"
    )
    tiles = (
        skew_join(*basket_blocks, ["basket"], partners=column_axis.blocks)
        .drop("basket")
        .groupBy("row_block", "column_block")
    )
    tile_matches = materialize(
        tiles.applyInArrow(search_tile, "row long, column long, similarity double")
    )
    item_lookups = (row_axis.names.toDF("row", "item"), ["row"]), (
        column_axis.names.toDF("column", "other"),
        ["column"],
    )
    candidates = add_lookups(tile_matches, *item_lookups).where(
        col("item") != col("other")
    )
    return top_per_group(
        candidates, ["item"], [desc("similarity"), "other"], size
    ).select("item", "other")


class _MatrixAxis:
    """One axis of the matrix, with items indexed in sorted order and assigned to blocks round-robin."""

    def __init__(self, items: DataFrame, min_blocks: int):
        self._numbered = number_rows(items.select("item", "total"), ["item"], "number")
        axis_length = self._numbered.count() + 1
        self.names = self._numbered.select("number", "item")
        self.blocks = max(ceil(axis_length / TILE_SIDE), min_blocks)
        self.side = ceil(axis_length / self.blocks)

    def parts(self, memberships: DataFrame, name: str) -> DataFrame:
        """Collect the items' (block-local index, total) pairs into a flat array per basket and block."""
        entry = array(call_function("div", col("number"), lit(self.blocks)), "total")
        block = (col("number") % self.blocks).alias(f"{name}_block")
        indexed_df = skew_join(memberships, self._numbered, ["item"])
        return materialize(
            indexed_df.groupBy("basket", block).agg(
                flatten(collect_list(entry)).alias(f"{name}s")
            )
        )


def _top_k_in_tile(
    batches: Iterator[pa.RecordBatch],
    shape: tuple[int, int],
    size: int,
    min_overlap: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    overlap = np.zeros(shape, np.int64)
    row_totals = np.ones(shape[0])
    column_totals = np.ones(shape[1])
    for batch in batches:
        for basket in zip(batch["rows"], batch["columns"]):
            (row, row_total), (column, column_total) = (
                entries.values.to_numpy().reshape(-1, 2).T for entries in basket
            )
            overlap[np.ix_(row, column)] += 1
            row_totals[row], column_totals[column] = row_total, column_total
    similarity = np.where(
        overlap >= min_overlap,
        overlap / (row_totals[:, None] + column_totals - overlap),
        0,
    )
    top_columns = np.argsort(-similarity, axis=1, kind="stable")[:, :size]
    row, rank = np.nonzero(np.take_along_axis(similarity, top_columns, axis=1))
    return row, top_columns[row, rank], similarity[row, top_columns[row, rank]]
