"""Near-duplicate document detection with SimHash fingerprints (Charikar 2002; Manku et al., WWW 2007).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. The bits are partitioned into
`radius + 2` blocks, and fingerprints within the radius must match on at least two. Each pair of blocks forms
a bucket key, and buckets are searched by bit-sliced comparison (`bit_slices`). Oversized buckets are split
recursively on their unmasked bits, which bounds bucket size without losing any matches.
"""

from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playmart.llm.arrays import run_offsets
from playmart.llm.bit_slices import unpack_bits, find_close_pairs, pack_bits
from playmart.llm.tasks import map_texts
from playmart.llm.verdicts import row_key, with_verdicts
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.operators.ranking import first_per_group
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import (
    materialize,
    materialize_and_measure,
    get_shuffle_partitions,
)

_SEED = 42
_MAX_RADIUS = 8
_ROWS_PER_GROUP = 1 << 18


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and group `component_id` of each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the text's shingles. A text shorter than `shingle_words` counts as one
    shingle, and a null or blank text has fingerprint 0. Fingerprints within Hamming distance `radius` are
    linked, and each connected component forms a group.

    `component_id` is the group's smallest id, or null if it has none. Duplicate ids alone do not link rows.
    """
    fingerprints, groups = _group_near_duplicates(documents, shingle_words, radius)
    joined = skew_join(fingerprints, groups, ["fingerprint"], "left")
    component_id = coalesce("leader.doc_id", "row_key.doc_id").alias("component_id")
    return joined.select("row_key.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row with the smallest id from each of the `near_duplicate_groups`, preserving all columns."""
    fingerprints, groups = _group_near_duplicates(documents, shingle_words, radius)
    members = skew_join(fingerprints, groups, ["fingerprint"])
    key_counts = members.groupBy(
        "row_key", (col("row_key") == col("leader")).alias("leads")
    ).count()
    duplicates = key_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    duplicate_flags, metrics = materialize_and_measure(
        duplicates, repeated_leaders=count_if("leads")
    )
    flagged = with_verdicts(documents, duplicate_flags)
    deduplicated = flagged.where(isnull("leads"))
    if metrics["repeated_leaders"]:
        deduplicated = deduplicated.union(
            first_per_group(flagged.where("leads"), ["row_key"], [to_json("document")])
        )
    return deduplicated.select("document.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 4096
) -> DataFrame:
    """Return edges (`source`, `target`) that connect distinct `fingerprint` values as all pairs within `radius` would.

    Within a bucket, each value links only to the root of its component, which keeps the edge count low.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {_MAX_RADIUS} bits")
    ship_package(fingerprints.sparkSession)
    # Any bucket above this size has enough unmasked bits to be split.
    size_limit = max(max_bucket, 1 << (radius + 2))
    masks = lit(_refine_mask(0, radius)).cast("array<long>")
    masked = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    count = fingerprints.count()
    edges, bucket_keys = [], ["mask", "key"]
    while count or not edges:
        rows = masked.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        sizes = rows.groupBy(*bucket_keys).count().where(col("count") > size_limit)
        oversized, metrics = materialize_and_measure(sizes, members=F.sum("count"))
        if metrics["members"]:
            refined = materialize(
                oversized.select(
                    *bucket_keys, _refine_mask_column("mask", radius).alias("masks")
                )
            )
            # Different buckets can produce the same sub-bucket, so deduplicate its values.
            members = skew_join(rows, refined, bucket_keys).select(
                "fingerprint", explode("masks").alias("mask")
            )
            masked = materialize(members.distinct())
            rows = skew_join(rows, oversized, bucket_keys, "left_anti")
        edges.append(_links_within_buckets(rows, count * comb(radius + 2, 2), radius))
        count = metrics["members"]
    return reduce(DataFrame.union, edges)


def compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(words[start:] for start in range(min(shingle_words, len(words))))
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bits[row] = (
                unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
            )
    return pa.array(pack_bits(bits).view(np.int64))


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `fingerprint`, and a mapping from fingerprint to `leader` row key for multi-row groups."""
    fingerprint = map_texts(
        lambda texts: compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprints = materialize(
        documents.select(row_key(), fingerprint.alias("fingerprint"))
    )
    nulls_last_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = materialize(
        by_fingerprint.agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("rows")
        )
    )

    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), radius)
    ).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = with_roots.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader"), F.sum("rows").alias("size")
    )
    groups = skew_join(with_roots, materialize(leaders.where("size > 1")), ["root"])
    return fingerprints, materialize(groups.select("fingerprint", "leader"))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return masks that extend `mask`. Values within `radius` that match on `mask` also match on one of them."""
    unmasked_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    blocks = [sum(unmasked_bits[block :: radius + 2]) for block in range(radius + 2)]
    return [mask | first | second for first, second in combinations(blocks, 2)]


def _refine_mask_column(mask_col: str, radius: int) -> Column:
    @arrow_udf("array<long>")
    def refine(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_refine_mask(value, radius) for value in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    return refine(mask_col)


def _links_within_buckets(rows: DataFrame, n_rows: int, radius: int) -> DataFrame:
    def find_edges(buckets: pa.Table) -> pa.Table:
        values = buckets["fingerprint"].to_numpy()
        masks = buckets["mask"].to_numpy()
        order = np.lexsort((values, values & masks, masks))
        values, masks = values[order], masks[order]
        offsets = run_offsets(masks, values & masks)
        roots = np.arange(len(values))
        for left, right in find_close_pairs(
            values.view(np.uint64), np.repeat(offsets[1:], np.diff(offsets)), radius
        ):
            roots = _union_sets(roots, left, right)
        return pa.table({"source": values, "target": values[roots]}).filter(
            values != values[roots]
        )

    # Most buckets hold only one or two values, so batch many buckets into each group.
    n_groups = max(
        n_rows // _ROWS_PER_GROUP, 2 * get_shuffle_partitions(rows.sparkSession)
    )
    with_groups = rows.select(
        "fingerprint",
        "mask",
        pmod(xxhash64("mask", "key"), lit(n_groups)).alias("group"),
    )
    return with_groups.groupBy("group").applyInArrow(
        find_edges, "source long, target long"
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`left`, `right`) pair with vectorized union-find, and return every item's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
