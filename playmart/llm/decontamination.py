"""Detect and remove benchmark contamination in training data, including lightly edited items.

Texts and items are normalized to lowercase words (runs of letters and digits) separated by single spaces,
so case, punctuation and line breaks do not count as edits. A document is contaminated if some substring
is within `error_rate` edits per character of a whole item; `pigeonhole` finds every such substring.

Items are broadcast in blocks of bounded size, with one pass over the documents per block. The search
does not shuffle documents.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    pmod,
    xxhash64,
)

from playmart.llm.pigeonhole import PieceIndex
from playmart.llm.tasks import MEGABYTE, map_texts
from playmart.llm.verdicts import row_key, with_verdicts
from playmart.llm.words import Words
from playmart.sources.workspace import materialize_and_measure

BLOCK_CHARS = 2_000_000

_CHARS_PER_ITEM = 16
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "passage": pa.string()})
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and matching benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, the closest normalized `passage` and its edit `distance`.
    Texts and items that are null or have no words never match. There is no minimum item length, so exclude
    items that would occur in ordinary prose. Duplicate items count once, duplicate documents produce
    duplicate rows, and null ids pass through.
    """
    return _explode_matches(
        documents,
        col("doc_id"),
        _build_match_columns(benchmark, error_rate, block_chars),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, preserving all columns.

    With one block of items this is a plain filter. A task holds only one block's index, so with multiple
    blocks the matches are aggregated first and then joined back to the documents.
    """
    match_columns = _build_match_columns(benchmark, error_rate, block_chars)
    if len(match_columns) == 1:
        return documents.where(coalesce(array_size(match_columns[0]), lit(0)) == 0)
    match_counts = (
        _explode_matches(documents, row_key(), match_columns).groupBy("row_key").count()
    )
    return (
        with_verdicts(documents, match_counts)
        .where(isnull("count"))
        .select("document.*")
    )


def _build_match_columns(
    benchmark: DataFrame, error_rate: float, block_chars: int
) -> list[Column]:
    """Build one array column per item block, holding that block's matches in `text`."""
    if not 0 <= error_rate <= 0.5:
        raise ValueError("The error rate must be from 0 to 0.5")
    return [
        _match_items(items, error_rate)
        for items in _broadcast_item_blocks(benchmark, block_chars)
    ]


def _explode_matches(
    documents: DataFrame, key: Column, match_columns: list[Column]
) -> DataFrame:
    keyed = documents.select(key, "text")
    return reduce(
        DataFrame.union,
        (keyed.select(keyed.columns[0], inline(matches)) for matches in match_columns),
    )


def _broadcast_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[Broadcast]:
    """Hash-partition the distinct normalized items into one or more broadcast blocks of about `block_chars`."""
    words = map_texts(
        lambda texts: pa.array(Words.of(texts).joined(), pa.string()), "string"
    )
    items = benchmark.select(
        col("item_id").cast("long"), words.alias("words")
    ).distinct()
    items, metrics = materialize_and_measure(
        items, size=F.sum(length("words") + _CHARS_PER_ITEM)
    )
    n_blocks = ceil((metrics["size"] or 1) / block_chars)
    block = pmod(xxhash64("item_id", "words"), lit(n_blocks))
    for block_id in range(n_blocks):
        block_items = items.where((block == block_id) & (col("words") != ""))
        yield benchmark.sparkSession.sparkContext.broadcast(
            block_items.toArrow().to_pydict()
        )


def _match_items(items: Broadcast, error_rate: float) -> Column:
    def search(texts: pa.StringArray) -> pa.ListArray:
        if not (ids := items.value["item_id"]):
            return pa.nulls(len(texts), _MATCHES_TYPE)
        results = _get_piece_index(items, error_rate).search(Words.of(texts).joined())
        return pa.array(
            [
                [(ids[item], *match) for item, match in matches.items()]
                for matches in results
            ],
            _MATCHES_TYPE,
        )

    return map_texts(
        search,
        "array<struct<item_id: long, distance: int, passage: string>>",
        block_bytes=2 * MEGABYTE,
    )


@lru_cache(maxsize=1)
def _get_piece_index(items: Broadcast, error_rate: float) -> PieceIndex:
    """Build the index on each worker and cache only the latest, since it is many times larger than its items."""
    return PieceIndex(items.value["words"], error_rate)
