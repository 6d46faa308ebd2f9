"""Test benchmark contamination detection against a dynamic-programming edit distance reference."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.decontamination import drop_contaminated, find_contamination
from playmart.llm.myers import best_match
from playmart.llm.pigeonhole import PieceIndex
from playmart.llm.words import Words
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import made_up


def edit_distance(pattern: str, text: str, anywhere: bool) -> int:
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for column, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_char != text_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def normalize_text(text: str | None) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        inserted, n_removed = rng.choice([("", 1), ("c", 0), ("c", 1)])
        text = text[:position] + inserted + text[position + n_removed :]
    return text


@settings(deadline=None, database=None)
@given(st.lists(st.text("aB é,\n中1\x00", max_size=8), min_size=1))
def test_text_normalization_matches_reference(texts):
    assert Words.of(pa.array(texts)).joined() == [
        normalize_text(text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.text("ab中", min_size=1, max_size=90), st.text("ab中", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    distance, passage = best_match(pattern, text)
    assert passage in text
    assert (
        distance
        == edit_distance(pattern, text, anywhere=True)
        == edit_distance(pattern, passage, anywhere=False)
    )


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25, 0.5])
def test_finds_exactly_the_matches_within_max_edit_distance(error_rate):
    rng = random.Random(2)

    def make_noise(length: int) -> str:
        return "".join(rng.choices("ab á", k=length))

    items = [make_noise(length) for length in (1, 9, 10, 31, 64, 65, 130)] + ["ab" * 20]
    max_distances = [int(len(item) * error_rate) for item in items]
    variants = [
        apply_random_edits(rng, item, limit + extra)
        for item, limit in zip(items, max_distances)
        for extra in (0, 0, 1, 2)
    ]
    texts = [
        "",
        *(
            make_noise(rng.choice([0, 20])) + variant + make_noise(rng.choice([0, 20]))
            for variant in variants
        ),
    ]
    texts += [items[5][:30], items[5][30:]]
    for text, matches in zip(texts, PieceIndex(items, error_rate).search(texts)):
        distances = {
            item_index: edit_distance(item, text, anywhere=True)
            for item_index, item in enumerate(items)
        }
        assert {
            item_index: distance for item_index, (distance, _) in matches.items()
        } == {
            item_index: distance
            for item_index, distance in distances.items()
            if distance <= max_distances[item_index]
        }


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_chars):
    rng = random.Random(4)
    item_a, item_b = (normalize_text(made_up.generate_text(rng, 25)) for _ in range(2))
    misspelled = f"{item_a[:40]}xx{item_a[40:]}"
    items = [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, " ?! ")]
    benchmark_df = made_up.with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    clean_rows = [
        *enumerate(made_up.EDGE_CASE_TEXTS),
        (20, item_a[:70]),
        (21, made_up.generate_text(rng, 99)),
        (None, "harmless"),
    ]
    contaminated_rows = [
        (21, item_a.upper().replace(" ", ",\n")),
        (None, f"{item_b} {misspelled}"),
        *[(23, item_b)] * 2,
    ]
    contaminated_rows.append((24, "a very long text " * 200_000 + item_a))
    documents_df = made_up.documents(spark, clean_rows + contaminated_rows)

    leaks_df = find_contamination(documents_df, benchmark_df, block_chars=block_chars)
    assert "Exchange" not in get_physical_plan(leaks_df)
    expected = [(21, 1, 0, item_a), (None, 1, 2, misspelled), (24, 1, 0, item_a)]
    assert_same_rows(
        leaks_df, expected + [(doc_id, None, 0, item_b) for doc_id in (None, 23, 23)]
    )
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df, block_chars=block_chars),
        made_up.documents(spark, clean_rows),
    )


def test_benchmark_leaks_query_on_full_corpus(spark, large_corpus):
    documents, items = (
        [
            (row[0], normalize_text(row[1]))
            for row in pq.read_table(f"{large_corpus}/{name}.parquet")
            .to_pandas()
            .values
        ]
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    }
    leaks = queries.benchmark_leaks(spark, large_corpus).collect()
    assert (
        exact_matches
        and {(leak.doc_id, leak.item_id) for leak in leaks if not leak.distance}
        == exact_matches
    )
    for leak in (leak for leak in leaks if leak.distance):
        item = dict(items)[leak.item_id]
        assert (
            leak.distance
            == edit_distance(item, leak.passage, anywhere=False)
            <= len(item) // 10
        )
