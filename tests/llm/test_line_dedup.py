"""Test line deduplication against brute force, and check Bloom filter recall and false positive rate."""

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
from pyspark.sql.functions import col, xxhash64

from playmart.llm import bloom, line_dedup
from playmart.llm.line_dedup import dedup_lines
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import made_up


def brute_force_dedup(rows: list[tuple], select_doc_id) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        key: select_doc_id(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    hot_line = made_up.generate_text(rng, 14)
    rare_lines = [made_up.generate_text(rng, 14) for _ in range(40)]
    shared_lines = [
        hot_line,
        f"\t{hot_line} \r",
        hot_line.title(),
        hot_line.upper(),
        "x" * 39,
        "y" * 40,
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "",
        " ",
    ]

    def make_text() -> str:
        return "\n".join(
            rng.choice(
                [
                    *shared_lines,
                    *rng.sample(rare_lines, 4),
                    made_up.generate_text(rng, 12),
                ]
            )
            for _ in range(6)
        )

    rows = list(
        enumerate(
            [*made_up.EDGE_CASE_TEXTS, hot_line, *(make_text() for _ in range(110))]
        )
    )
    long_text = "\n".join(
        f"{hot_line}\nline {i} of a very long text, which has no copy"
        for i in range(40_000)
    )
    return [
        *rows,
        *[rows[50]] * 6,
        (60, make_text()),
        (None, make_text()),
        (None, hot_line),
        (70, long_text),
    ]


def run_line_dedup(spark, rows: list[tuple], **options):
    result_df = dedup_lines(made_up.documents(spark, rows), **options)
    return result_df.select("document.doc_id", "document.text", "n_lines", "n_dropped")


def test_avoids_shuffling_texts_when_filter_and_dedup_decisions_fit_in_broadcast(spark):
    result_df = run_line_dedup(spark, make_edge_case_rows())
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert_same_rows(result_df, brute_force_dedup(make_edge_case_rows(), min))


def test_joins_texts_once_when_only_frequent_line_filter_fits_in_broadcast(
    spark, no_broadcasts
):
    with patch.object(
        line_dedup, "with_verdicts", wraps=line_dedup.with_verdicts
    ) as join_spy:
        assert_same_rows(
            run_line_dedup(spark, make_edge_case_rows(), max_broadcast_bytes=1000),
            brute_force_dedup(make_edge_case_rows(), min),
        )
    assert join_spy.call_count == 1


def test_matches_brute_force_without_broadcasts(spark, no_broadcasts):
    assert_same_rows(
        run_line_dedup(
            spark, make_edge_case_rows(), keep="last", max_broadcast_bytes=0
        ),
        brute_force_dedup(make_edge_case_rows(), max),
    )


def test_saturated_bloom_filter_does_not_drop_extra_lines(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_HASHES_PER_WORD", 10**9)
    assert_same_rows(
        run_line_dedup(spark, make_edge_case_rows()[:-1]),
        brute_force_dedup(make_edge_case_rows()[:-1], min),
    )


def test_bloom_filter_flags_cross_partition_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(0, 52_000, numPartitions=5).select(
        "id", xxhash64(col("id") % 50_000).alias("hash")
    )
    bloom_filter = bloom.DuplicateBloomFilter(hashes_df, 52_000)
    table = hashes_df.toArrow()
    is_candidate = bloom_filter.broadcast()(table["hash"].to_numpy())
    is_duplicate = table["id"].to_numpy() % 50_000 < 2000
    assert is_candidate[is_duplicate].all()
    assert is_candidate[~is_duplicate].mean() < 0.01
    assert (
        sorted(row.id for row in bloom_filter.suspects(hashes_df).collect())
        == np.flatnonzero(is_candidate).tolist()
    )
