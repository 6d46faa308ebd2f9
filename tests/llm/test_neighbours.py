"""Test nearest-neighbour recall against brute force, posting list balance and probing cost."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from playmart.llm import queries
from playmart.llm.neighbours.centroids import CentroidGraph, balanced_centroids
from playmart.llm.neighbours.cosine import Vectors
from playmart.llm.neighbours.index import PostingIndex, build_index
from playmart.llm.neighbours.probing import ProbeConfig, tune_probing
from playmart.llm.neighbours.search import nearest_neighbours
from tests.comparing import assert_same_rows
from tests.llm import made_up


def make_clustered_vectors(n_vectors: int, dimensions: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, dimensions))[rng.integers(40, size=n_vectors)]
    vectors += 0.25 * rng.normal(size=vectors.shape)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def to_arrow_table(vectors: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})


def compute_recall(neighbours_df: DataFrame, vectors: np.ndarray) -> float:
    """Return mean recall@5, asserting that every 50th vector has five ranked neighbours with exact cosine scores."""
    vectors = vectors.astype(float)
    rows = neighbours_df.toPandas().sort_values(["query_id", "rank"])
    norms = np.linalg.norm(vectors, axis=1)
    recalls = []
    assert list(zip(rows.query_id, rows["rank"])) == list(
        product(range(0, len(vectors), 50), range(1, 6))
    )
    for query_id, neighbours in rows.groupby("query_id"):
        similarities = (vectors * vectors[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        similarities[query_id] = -np.inf
        assert neighbours.score.tolist() == pytest.approx(
            similarities[neighbours.vec_id], abs=1e-14
        )
        assert neighbours.score.is_monotonic_decreasing and neighbours.vec_id.is_unique
        recalls.append(
            neighbours.vec_id.isin(np.argsort(-similarities, kind="stable")[:5]).mean()
        )
    return float(np.mean(recalls))


@pytest.mark.parametrize("corpus", ["typical_corpus", "large_corpus"])
def test_embedding_neighbours_query_meets_recall_target(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    vectors = np.array(
        pq.read_table(f"{corpus_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(queries.embedding_neighbours(spark, corpus_dir), vectors) >= 0.95
    )


def test_posting_lists_are_balanced_and_few_are_probed(spark):
    vectors = make_clustered_vectors(10_000)
    vectors_df = spark.createDataFrame(to_arrow_table(vectors))
    index = build_index(vectors_df, sample_bytes=4000 * 16 * 8)
    lengths = index.list_lengths
    assert index.vectors.count() == len(vectors) < lengths.sum() <= 3 * len(vectors)
    assert lengths.max() < 4 * lengths.mean()

    probe_config = tune_probing(index, vectors_df.where("vec_id % 50 != 0"), k=5)
    _, probed_lists = probe_config.lists(
        Vectors.of(to_arrow_table(vectors[::50]), 16), index.graph.value, lengths, 1
    )
    assert lengths[probed_lists].sum() / len(vectors[::50]) < 0.1 * len(vectors)
    assert (
        compute_recall(
            nearest_neighbours(
                index, vectors_df.where("vec_id % 50 = 0"), probing=probe_config
            ),
            vectors,
        )
        >= 0.93
    )


def test_handles_many_duplicates_and_posting_lists_spanning_shards(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.01 * make_clustered_vectors(1000)
    vectors_df = spark.createDataFrame(to_arrow_table(vectors))
    index = build_index(vectors_df, max_lists=4)
    assert index.contenders(5).count() == 2006
    assert (
        compute_recall(
            nearest_neighbours(
                index,
                vectors_df.where("vec_id % 50 = 0"),
                probing=ProbeConfig(4, np.inf),
            ),
            vectors,
        )
        == 1
    )


def test_minimal_probing_still_returns_k_neighbours_per_query(spark):
    vectors = make_clustered_vectors(500)
    vectors_df = spark.createDataFrame(to_arrow_table(vectors))
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, list_length=1),
        vectors_df.where("vec_id % 50 = 0"),
        probing=ProbeConfig(1, 1),
    )
    assert compute_recall(neighbours_df, vectors) > 0.5


def test_index_save_and_load_preserves_results(spark, tmp_path):
    vectors_df = spark.createDataFrame(to_arrow_table(make_clustered_vectors(2000)))
    index_dir = str(tmp_path / "index [1]")
    index = build_index(vectors_df)
    query_df = vectors_df.where("vec_id % 50 = 0")
    probe_config = ProbeConfig(2, 1.5)
    index.save(index_dir)
    neighbours_df = nearest_neighbours(
        PostingIndex.load(index_dir), query_df, probing=probe_config
    )
    assert_same_rows(
        neighbours_df, nearest_neighbours(index, query_df, probing=probe_config)
    )


def test_handles_edge_case_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
    ]
    rows += [
        (2, [1e-300]),
        (4, [3.0, 4.0]),
        (4, [0.0, 1.0]),
        (4, [3.0, 4.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors_df = made_up.with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert_same_rows(
        neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.6), (0, 4, 1, -1.0)]
    )


def test_graph_search_finds_nearest_centroids():
    vectors = make_clustered_vectors(5000)
    graph = CentroidGraph(balanced_centroids(vectors, 600))
    exact_ranking = np.argsort(-vectors[:300] @ graph.centroids.T, axis=1)
    assert (
        graph.nearest(vectors[:300], 16)[0][:, 0] == exact_ranking[:, 0]
    ).mean() > 0.98
    assert (np.sort(graph.nearest(vectors[:20], 600)[0]) == np.arange(600)).all()
