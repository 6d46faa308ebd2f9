"""Test the built-in corpus queries on typical, edge-case and empty tables."""

import duckdb
import pytest

from playmart.definitions import sql_definition
from playmart.llm import queries
from tests.comparing import assert_same_rows
from tests.llm import made_up

EXPECTED_SCHEMAS = {
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "line_dedup": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "warc_round_trip": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, damage string",
    "backoff_perplexity": "doc_id bigint, n_words bigint, n_backoffs bigint, log10_score double, perplexity double",
    "benchmark_leaks": "doc_id bigint, item_id bigint, distance int, passage string",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "embedding_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("corpus", ["typical_corpus", "odd_corpus"])
@pytest.mark.parametrize(
    "name", ["line_dedup", "warc_round_trip", "backoff_perplexity"]
)
def test_result_matches_sql_definition(spark, request, name, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    connection = duckdb.connect()
    for table_name in made_up.TABLE_SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    assert_same_rows(
        getattr(queries, name)(spark, corpus_dir),
        connection.sql(sql_definition(name)).fetchall(),
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_tables_produce_empty_result_with_expected_schema(
    spark, empty_corpus, name
):
    result_df = getattr(queries, name)(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    assert result_df.collect() == []
