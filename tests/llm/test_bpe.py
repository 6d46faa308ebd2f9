"""Test token IDs, token counts and decoded texts against the `tokenizers` library."""

import hashlib
import json
import random
import sys
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from playmart.llm import queries
from playmart.llm.bpe import counts
from playmart.llm.bpe.codec import decode, decode_block, encode, encode_block
from playmart.llm.bpe.counts import TokenCounter, count_tokens, token_counter
from playmart.llm.bpe.vocabulary import Vocabulary
from playmart.llm.corpus import default_tokenizer
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import made_up

# Text fragments that affect pre-token boundaries.
FRAGMENTS = [
    *"'''stmdrevlS   \n\t\r\x1c\x85 　1²½é中😀́!<|>\x00",
    "'ll",
    "'re",
    "aa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(default_tokenizer())


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def build_small_tokenizer(path, merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = sorted(pre_tokenizers.ByteLevel.alphabet()) + [
        "".join(pair) for pair in merges
    ]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(path))
    return tokenizer


def assert_matches_reference_tokenizer(
    tokenizer: Tokenizer, vocabulary: Vocabulary, texts: list[str]
) -> None:
    block = pa.array(texts, pa.string())
    expected = encode_with_reference(tokenizer, texts)
    encoded = encode_block(block, vocabulary)
    assert encoded.to_pylist() == expected
    assert decode_block(encoded, vocabulary).to_pylist() == texts
    assert token_counter(default_tokenizer()).count(block).to_pylist() == [
        len(ids) for ids in expected
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_pre_token_boundary_cases_match_reference(library, vocabulary, texts):
    assert_matches_reference_tokenizer(library, vocabulary, texts)


def test_sampled_unicode_characters_match_reference(library, vocabulary):
    characters = [
        chr(code)
        for code in range(0, sys.maxunicode, 61)
        if not 0xD800 <= code < 0xE000
    ]
    assert_matches_reference_tokenizer(
        library, vocabulary, [f"a{char}'s 1{char}  {char}" for char in characters]
    )


def test_long_pre_tokens_and_special_token_split_across_texts(library, vocabulary):
    letters = "".join(random.Random(0).choices("abcdefghij", k=100_000))
    assert_matches_reference_tokenizer(
        library,
        vocabulary,
        ["a" * 200_001, "=" * 9999, " " * 5000, letters, "<|endo", "ftext|>"],
    )


def test_invalid_utf8_decoding_matches_reference(library, vocabulary):
    rng = random.Random(0)
    token_ids = [rng.choices([*range(256), 50256, 60000], k=12) for _ in range(300)]
    decoded = decode_block(pa.array(token_ids, pa.list_(pa.int32())), vocabulary)
    assert decoded.to_pylist() == library.decode_batch(
        token_ids, skip_special_tokens=False
    )


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    tokenizer = build_small_tokenizer(
        tmp_path / "small.json", [("b", "c"), ("a", "b"), ("ab", "c")]
    )
    counter = TokenCounter(Vocabulary(tmp_path / "small.json"))
    assert {b"ab", b"bc", b"abc"} & set(counter.whole_tokens.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert (
        counter.count(pa.array(["abc", "ab"])).to_pylist()
        == [len(tokenizer.encode("abc")), 1]
        == [2, 1]
    )


def test_whole_tokens_skip_merging():
    counter = token_counter(default_tokenizer())
    with patch.object(counts, "merge", wraps=counts.merge) as merge_spy:
        counter.count(pa.array(["the house of zxqv<|endoftext|>"]))
    assert [call.args[0].to_pylist() for call in merge_spy.call_args_list] == [
        [b" zxqv"]
    ]


def test_rejects_unsupported_tokenizers(tmp_path):
    path = tmp_path / "small.json"
    build_small_tokenizer(path, [("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="ranked before"):
        Vocabulary(path)
    path.write_text(
        json.dumps(json.loads(path.read_text()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(path)


def test_handles_edge_case_rows_without_shuffle(spark, library):
    rows = [
        *enumerate(made_up.EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, "very long " * 800_000),
    ]
    documents_df = made_up.documents(spark, rows)
    path = default_tokenizer()
    expected = [
        (doc_id, text or "", *encode_with_reference(library, [text]))
        for doc_id, text in rows
    ]
    encoded_df = encode(documents_df, path)
    counts_df = count_tokens(documents_df, path)
    assert_same_rows(encoded_df, [(doc_id, ids) for doc_id, _, ids in expected])
    assert_same_rows(
        decode(encoded_df, path), [(doc_id, text) for doc_id, text, _ in expected]
    )
    assert_same_rows(
        counts_df,
        [(doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in expected],
    )
    assert "Exchange" not in get_physical_plan(encoded_df) + get_physical_plan(
        counts_df
    )


def test_handles_null_token_ids_and_invalid_utf8(spark, library):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 64, -1])], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(decode(token_ids_df, default_tokenizer()), [(1, ""), (2, "a")])
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert (
        encode(invalid_utf8_df, default_tokenizer()).first().token_ids
        == library.encode("a�").ids
    )


@pytest.mark.parametrize("corpus", ["typical_corpus", "odd_corpus"])
def test_queries_match_reference_on_full_corpus(spark, request, library, corpus):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = request.getfixturevalue(corpus)
    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    rows = list(
        zip(
            table["doc_id"],
            [text or "" for text in table["text"]],
            encode_with_reference(library, table["text"]),
        )
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in rows
    ]
    expected_digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected_counts)
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected_digests)
