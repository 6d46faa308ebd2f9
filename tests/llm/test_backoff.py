"""Test stupid-backoff scores against a dictionary-based reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import varints
from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.backoff import backoff_scores
from tests.comparing import assert_same_rows
from tests.llm import made_up


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def count_ngrams(texts: list[tuple[str, ...]], order: int) -> Counter:
    spans = (
        (words, end, length)
        for words in texts
        for end in range(len(words))
        for length in range(order + 1)
    )
    return Counter(
        words[end + 1 - length : end + 1]
        for words, end, length in spans
        if length <= end + 1
    )


def brute_force_score(
    words: tuple[str, ...], counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    def count(ngram: tuple[str, ...]) -> int:
        return counts[ngram] - excluded_counts[ngram]

    log_score, n_backoffs = 0.0, 0
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        while len(ngram) > 1 and not count(ngram):
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        smoothing = len(ngram) == 1
        log_score += math.log10(
            (count(ngram) + smoothing) / (count(ngram[:-1]) + smoothing)
        )
    log_score += n_backoffs * math.log10(0.4)
    return (
        len(words),
        n_backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def make_edge_case_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    passage = made_up.generate_text(rng, 20)
    texts = [
        f"{made_up.generate_text(rng, 50)} {passage.upper() * (i % 3)}"
        for i in range(60)
    ]
    rows = list(
        enumerate(
            [
                *made_up.EDGE_CASE_TEXTS,
                *texts,
                texts[0],
                "the " * 3000,
                made_up.generate_text(rng, 20_000),
            ]
        )
    )
    return [*rows, *[rows[20]] * 5, (21, passage), (None, passage)]


@pytest.mark.parametrize(
    "order, max_fan_out", [(1, 1000), (3, 1000), (5, 1000), (3, 1)]
)
def test_leave_one_out_scores_match_brute_force(spark, order, max_fan_out):
    distinct_docs = {
        (doc_id, tokenize(text)) for doc_id, text in make_edge_case_rows(1)
    }
    counts = count_ngrams([words for _, words in distinct_docs], order)
    expected = [
        (doc_id, *brute_force_score(words, counts, count_ngrams([words], order), order))
        for doc_id, words in distinct_docs
    ]
    documents_df = made_up.documents(spark, make_edge_case_rows(1))
    assert_same_rows(
        backoff_scores(
            documents_df, order=order, block_bytes=9000, max_fan_out=max_fan_out
        ),
        expected,
    )


@pytest.mark.parametrize(
    "corpus", [make_edge_case_rows(1)[:40], []], ids=["some", "empty"]
)
@pytest.mark.parametrize(
    "options", [{}, {"max_fan_out": 1, "block_bytes": 500}], ids=["direct", "relayed"]
)
def test_scores_documents_against_separate_corpus(spark, corpus, options):
    rows = make_edge_case_rows(1)[:12] + make_edge_case_rows(2)[12:20]
    counts = count_ngrams([tokenize(text) for _, text in corpus], 3)
    expected = [
        (doc_id, *brute_force_score(tokenize(text), counts, Counter(), 3))
        for doc_id, text in rows
    ]
    scores_df = backoff_scores(
        made_up.documents(spark, rows), made_up.documents(spark, corpus), **options
    )
    assert_same_rows(scores_df, expected)


def test_relayed_scores_match_direct_scores_with_full_64_bit_keys(spark):
    documents_df = made_up.documents(
        spark, [(1, "a b c a b"), (2, "a b d"), (3, " " * 200_000)]
    )
    assert_same_rows(
        backoff_scores(documents_df, block_bytes=1), backoff_scores(documents_df)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted)))
def test_varint_packing_round_trip(sorted_lists):
    values = np.array(sum(sorted_lists, []), np.uint64)
    offsets = lengths_to_offsets(np.array([len(row) for row in sorted_lists], int))
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ):
        assert [part.tolist() for part in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]
