"""Test that each corpus pipeline stage removes exactly the injected content it targets.

All documents, including the toxic ones, are synthetic test data.
"""

import json
import random

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, data_files
from tests.interrupting import run_with_injected_failure
from tests.llm import made_up


def test_removes_injected_content_and_tokenizes_clean_documents(
    spark, tmp_path, library
):
    rng = random.Random(6)
    footer = made_up.generate_text(rng, 60)
    item = made_up.generate_text(rng, 30)
    clean = [made_up.generate_text(rng, 80) for _ in range(100)] + [
        made_up.generate_text(rng, 9000)
    ]
    toxic = [
        made_up.insert_word(rng, made_up.generate_text(rng, 80), made_up.INSULTS[0])
        for _ in range(30)
    ]
    duplicates = [
        clean[50],
        clean[51].replace(" ", "  "),
        made_up.insert_word(rng, clean[-1], "edit"),
    ]
    leaks = [
        f"{made_up.generate_text(rng, 50)} {passage}"
        for passage in (item, item.upper(), item[:60] + item[63:])
    ]
    # The last document containing the footer is dropped as toxic, so the previous occurrence is retained.
    texts = [
        *(f"{text}\n{footer}" for text in clean[:6]),
        *clean[6:],
        *duplicates,
        *leaks,
        *toxic,
        f"{toxic[0]}\n{footer}",
    ]
    corpus_dir = made_up.write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "made up", len(text))
            for doc_id, text in enumerate(texts)
        ],
        labels=[
            (doc_id, 1, int(made_up.INSULTS[0] in text))
            for doc_id, text in enumerate(texts)
        ],
        benchmark=[(0, item)],
    )
    token_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected = dict(enumerate(clean)) | {5: texts[5]}
    assert_same_rows(
        [(row.doc_id, library.decode(row.token_ids)) for row in token_rows],
        expected.items(),
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_rows_and_schema(spark, odd_corpus, name):
    rows = [
        (1, None),
        (None, "a text without an id"),
        (2, "two texts"),
        (2, "share an id"),
        (3, "é long " * 200_000),
    ]
    documents_df = made_up.documents(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, odd_corpus)
    assert result_df.dtypes == documents_df.dtypes
    assert_same_rows(result_df, documents_df)


def test_removing_shared_lines_updates_n_chars(spark, odd_corpus):
    documents_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    changed_rows = (
        corpus_pipeline.remove_shared_lines(spark, documents_df, odd_corpus)
        .subtract(documents_df)
        .collect()
    )
    assert len(changed_rows) == 5 and all(
        row.n_chars == len(row.text) for row in changed_rows
    )


def test_interrupted_run_resumes_after_completed_stages(
    spark, odd_corpus, empty_corpus, tmp_path
):
    def run_pipeline(corpus_dir=odd_corpus):
        return corpus_pipeline.run(spark, corpus_dir, keep_in=str(tmp_path))

    assert run_with_injected_failure(run_pipeline, after_writes=2)
    files_before = data_files(tmp_path)
    tokens_df = run_pipeline()
    assert_same_rows(tokens_df, corpus_pipeline.run(spark, odd_corpus))
    assert (
        files_before.items() < data_files(tmp_path).items()
        and len(list(tmp_path.glob("*.parquet"))) == 5
    )
    assert (
        json.loads((tmp_path / "_stages").read_text())["finished"][-1]["rows"]
        == tokens_df.count()
    )
    with pytest.raises(ValueError, match="another corpus"):
        run_pipeline(empty_corpus)


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
