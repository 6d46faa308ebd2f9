"""Deduplicate boilerplate lines across documents, such as licences, menus and footers.

Most lines are unique, and Bloom filters over their hashes (`bloom`) rule them out. Only candidate duplicates
are shuffled, to count them by exact text and choose the document that keeps them. A false positive
therefore adds a little work but never drops a line.

The filters grow with the corpus. If they are too large to broadcast, the candidate hashes are counted, and
only those frequent enough to be dropped go into a second, much smaller filter. If that is still too
large, their line positions are joined back to the texts.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
)
from xxhash import xxh3_64_intdigest

from playmart.llm.arrays import to_list_array, parent_indices
from playmart.llm.bloom import DuplicateBloomFilter
from playmart.llm.tasks import map_texts, text_or_empty
from playmart.llm.verdicts import MAX_BROADCAST_BYTES, row_key, with_verdicts
from playmart.operators.joins import skew_join
from playmart.sources.workspace import materialize, materialize_and_measure

_WHITE_SPACE = " \t\n\v\f\r"
_LINE_FIELDS = {"position": "int", "key": "string", "hash": "long"}


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    r"""Return one row per input row: the cleaned `document` struct, its original `n_lines`, and `n_dropped`.

    Lines are split on \n and compared by key: the line with ASCII whitespace trimmed and A to Z
    lowercased. A key of at least `min_chars` characters that occurs in at least `min_documents` documents
    is kept only in the one with the smallest ("first") or largest ("last") id, which retains every occurrence.

    A null or empty text counts as one empty line and is unchanged; a text with every line dropped becomes empty.
    Rows that share an id count as one document. So do rows with a null id, which never keep a shared line.
    """
    if min_documents < 2:
        raise ValueError(
            "A line must occur in two documents at least to count as repeated"
        )
    candidates = materialize(
        _find_candidate_duplicates(
            documents, min_chars, min_documents, max_broadcast_bytes
        )
    )
    lines_to_drop = _find_lines_to_drop(
        candidates, min_documents, {"first": F.min, "last": F.max}[keep]
    )
    joined = _with_lines(
        with_verdicts(
            documents, lines_to_drop, 4 * size("positions"), max_broadcast_bytes
        )
    )

    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    cleaned_text = array_join(
        transform(kept_positions, lambda position: get("lines", position)), "\n"
    )
    return joined.select(
        col("document")
        .withField("text", coalesce(cleaned_text, "document.text"))
        .alias("document"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("positions"), lit(0)).cast("long").alias("n_dropped"),
    )


def _find_candidate_duplicates(
    documents: DataFrame, min_chars: int, min_count: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return `row_key`, `position` and `key` for a superset of the long lines occurring at least `min_count` times."""
    # Select the row key before exploding, or it would be recomputed from the full text for every line.
    keyed = documents.select(row_key(), "text")
    lines = keyed.select(
        "row_key", _explode_long_lines(min_chars, ["position", "hash"])
    )
    hashes, metrics = materialize_and_measure(lines, lines=count("*"))
    duplicate_filter = DuplicateBloomFilter(hashes, metrics["lines"])
    if duplicate_filter.size_in_bytes <= max_broadcast_bytes:
        return keyed.select(
            "row_key",
            _explode_long_lines(
                min_chars, ["position", "key"], duplicate_filter.broadcast()
            ),
        )

    counts = duplicate_filter.suspects(hashes.select("hash")).groupBy("hash").count()
    frequent_hashes, metrics = materialize_and_measure(
        counts.where(col("count") >= min_count), hashes=count("*")
    )
    frequent_filter = DuplicateBloomFilter(frequent_hashes, metrics["hashes"])
    if frequent_filter.size_in_bytes <= max_broadcast_bytes:
        return keyed.select(
            "row_key",
            _explode_long_lines(
                min_chars, ["position", "key"], frequent_filter.broadcast("once")
            ),
        )

    candidate_positions = _positions_by_row(
        skew_join(hashes, frequent_hashes, ["hash"], "left_semi")
    )
    joined = _with_lines(
        with_verdicts(
            documents, candidate_positions, 4 * size("positions"), max_broadcast_bytes
        )
    )
    candidates = transform(
        "positions",
        lambda pos: struct(pos.alias("position"), get("lines", pos).alias("line")),
    )
    keys = map_texts(_keys, "string", "line").alias("key")
    return joined.select("row_key", inline(candidates)).select(
        "row_key", "position", keys
    )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_agg: Callable[[Column], Column]
) -> DataFrame:
    doc_id = col("row_key.doc_id")
    doc_keys = candidates.select("key", doc_id).distinct()
    doc_counts = doc_keys.groupBy("key").agg(
        count("*").alias("documents"), keep_agg(col("doc_id")).alias("keeper")
    )
    shared_keys = materialize(
        doc_counts.where(col("documents") >= min_documents).drop("documents")
    )
    return _positions_by_row(
        skew_join(candidates, shared_keys, ["key"]).where(
            ~doc_id.eqNullSafe(col("keeper"))
        )
    )


def _positions_by_row(lines: DataFrame) -> DataFrame:
    return lines.groupBy("row_key").agg(collect_set("position").alias("positions"))


def _with_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("lines", split(text_or_empty("document.text"), "\n"))


def _keys(lines: pa.StringArray) -> pa.StringArray:
    return pc.ascii_lower(pc.ascii_trim(lines, _WHITE_SPACE))


def _explode_long_lines(
    min_chars: int,
    fields: list[str],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Column:
    """Emit a row of `fields` for each line whose key has at least `min_chars` and whose hash passes `hash_filter`."""

    def extract_lines(texts: pa.StringArray) -> pa.ListArray:
        lines = pc.split_pattern(texts, "\n")
        offsets = lines.offsets.to_numpy()
        keys = _keys(lines.values)
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        raw_keys = keys.take(indices).cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxh3_64_intdigest, raw_keys), np.uint64).view(np.int64)
        if hash_filter:
            mask = hash_filter(hashes)
            indices, hashes = indices[mask], hashes[mask]
        positions = (indices - offsets[parent_indices(offsets)[indices]]).astype(
            np.int32
        )
        batch = pa.record_batch(
            {"position": positions, "key": keys.take(indices), "hash": hashes}
        )
        return to_list_array(
            batch.select(fields).to_struct_array(), np.searchsorted(indices, offsets)
        )

    fields_ddl = ", ".join(f"{name}: {_LINE_FIELDS[name]}" for name in fields)
    return inline(map_texts(extract_lines, f"array<struct<{fields_ddl}>>"))
