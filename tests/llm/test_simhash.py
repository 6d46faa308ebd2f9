"""SimHash fingerprints, links and groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from playmart.llm import queries
from playmart.llm.bit_slices import find_close_pairs
from playmart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm import made_up


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )


def get_component_roots(nodes: set[int], edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(values: set[int], radius: int) -> list[tuple[int, int]]:
    return [
        (first, second)
        for first, second in combinations(values, 2)
        if (first ^ second).bit_count() <= radius
    ]


def cluster_by_brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    roots = get_component_roots(values, find_pairs_within_radius(values, 2))
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    group_ids = {
        roots[value]: doc_id for doc_id, value in sorted(rows_with_id, reverse=True)
    }
    return [
        (doc_id, value, group_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def generate_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    """Generate chains and dense clusters of fingerprints, most within a few bits of an earlier one."""
    values = [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 2, 3, 4, 30]))
        )
        values.append(
            rng.choice([values[0], values[-1], rng.choice(values)]) ^ flip_mask
        )
    return values


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    base_text = made_up.generate_text(rng, 400)
    unrelated_text = made_up.generate_text(rng, 50)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "TWO\twords",
        *[base_text] * 30,
        "a very long text " * 20_000,
    ]
    texts += [made_up.insert_word(rng, base_text, "edit") for _ in range(60)]
    texts += [made_up.generate_text(rng, 40) for _ in range(20)]
    rows = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    return [
        *rows,
        *[(600, unrelated_text)] * 3,
        (600, "another text"),
        (None, base_text),
        (None, "no id"),
        (None, "NO id"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    values = generate_clustered_fingerprints(random.Random(radius), 400)
    bucket_ends = np.repeat([1, 64, 129, 130, 400], [1, 63, 65, 1, 270])
    actual = [
        pair
        for batch in find_close_pairs(np.array(values, np.uint64), bucket_ends, radius)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(400), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius, max_bucket", [(0, 1), (2, 4096), (2, 1), (3, 150)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, max_bucket):
    values = set(generate_clustered_fingerprints(random.Random(7), 900))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(list(values), np.uint64).view(np.int64)})
    )
    links = [
        [endpoint % 2**64 for endpoint in link]
        for link in link_fingerprints(fingerprints_df, radius, max_bucket).collect()
    ]
    assert get_component_roots(values, links) == get_component_roots(
        values, find_pairs_within_radius(values, radius)
    )


def test_groups_match_brute_force_on_edge_cases(spark, no_broadcasts):
    groups = near_duplicate_groups(
        made_up.documents(spark, make_edge_case_rows())
    ).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, group) for doc_id, value, group in groups],
        cluster_by_brute_force(make_edge_case_rows()),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = made_up.documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert set(deduplicated_df.collect()) <= set(documents_df.collect())
    # Two distinct groups share ID 600.
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [
            (600,),
            *{(group,) for *_, group in cluster_by_brute_force(make_edge_case_rows())},
        ],
    )


def test_query_matches_brute_force_on_full_corpus(spark, typical_corpus):
    table = pq.read_table(f"{typical_corpus}/documents.parquet").to_pydict()
    rows = zip(table["doc_id"], table["text"])
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in cluster_by_brute_force(rows)
    ]
    assert len({group for *_, group in expected}) < len(expected)
    assert_same_rows(queries.simhash_groups(spark, typical_corpus), expected)
