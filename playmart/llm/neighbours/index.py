"""Build a vector index by assigning every vector to posting lists of roughly equal length."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dense_rank, explode, lit, xxhash64

from playmart.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from playmart.llm.neighbours.centroids import CentroidGraph, balanced_centroids
from playmart.llm.neighbours.cosine import Vectors, filter_valid_vectors
from playmart.llm.tasks import MEGABYTE
from playmart.sources.files import join_glob, join_path
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import materialize

_SAMPLES_PER_LIST = 32


@dataclass(frozen=True)
class PostingIndex:
    """The indexed `vectors` with their assigned `lists`, the centroid `graph`, and each posting list's length."""

    vectors: DataFrame
    graph: Broadcast
    list_lengths: np.ndarray
    dimensions: int
    max_replicas: int

    @classmethod
    def load(cls, index_dir: str) -> "PostingIndex":
        """Load the centroids and rebuild their graph. The vectors are read lazily."""
        spark = SparkSession.active()
        lists = (
            spark.read.parquet(join_glob(index_dir, "lists.parquet"))
            .toArrow()
            .sort_by("list")
        )
        centroids = from_list_array(lists["centroid"].combine_chunks())[0].reshape(
            len(lists), -1
        )
        graph = spark.sparkContext.broadcast(CentroidGraph(centroids))
        vectors = spark.read.parquet(join_glob(index_dir, "vectors.parquet"))
        return cls(
            vectors,
            graph,
            lists["length"].to_numpy(),
            centroids.shape[1],
            lists["max_replicas"][0].as_py(),
        )

    def save(self, index_dir: str) -> None:
        """Write the index as two new Parquet tables. The lists table is written last and marks the index complete."""
        self.vectors.write.parquet(join_path(index_dir, "vectors.parquet"))
        centroids = list(self.graph.value.centroids)
        lists = pa.table(
            {
                "list": range(len(centroids)),
                "centroid": centroids,
                "length": self.list_lengths,
            }
        )
        lists_df = self.vectors.sparkSession.createDataFrame(lists).withColumn(
            "max_replicas", lit(self.max_replicas)
        )
        lists_df.write.parquet(join_path(index_dir, "lists.parquet"))

    def postings_for(self, n_vectors: int) -> int:
        """Return the number of postings guaranteed to contain `n_vectors` distinct vectors."""
        return n_vectors * self.max_replicas

    def contenders(self, k: int) -> DataFrame:
        """Return the vectors that can be in a query's top `k`. Duplicates tie, so keep their `k + 1` smallest ids."""
        rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
        return (
            self.vectors.withColumn("place", rank)
            .where(col("place") <= k + 1)
            .drop("place")
        )


def build_index(
    embeddings: DataFrame,
    list_length: int = 64,
    max_lists: int = 32_768,
    closure_ratio: float = 1.15,
    max_replicas: int = 3,
    sample_bytes: int = 128 * MEGABYTE,
) -> PostingIndex:
    """Index every valid (`vec_id`, `embedding`) row.

    A row is skipped if its id is null, or if its vector is null, empty, zero, or contains a null or non-finite
    value. There is one posting list per `list_length` vectors, up to `max_lists`, after which the lists get longer.
    Centroids are fitted on a sample of at most `sample_bytes`, which also bounds the size of the broadcast graph.
    `CentroidGraph.closure` assigns vectors near a cluster boundary to up to `max_replicas` lists.
    """
    spark = embeddings.sparkSession
    vectors = filter_valid_vectors(embeddings)
    ship_package(spark)
    count, dimensions = vectors.agg(
        F.count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    target_n_lists = min(max(ceil(count / list_length), 1), max_lists)
    sample_size = min(
        _SAMPLES_PER_LIST * target_n_lists, max(sample_bytes // (8 * dimensions), 1)
    )
    sample = Vectors.of(sample_vectors(vectors, count, sample_size), dimensions)
    # Deduplicate the sample to avoid identical centroids. An empty table gets one empty list.
    unit_vectors = (
        np.unique(sample.directions(), axis=0) if count else np.ones((1, 1), np.float32)
    )
    n_lists = min(target_n_lists, len(unit_vectors))
    graph = spark.sparkContext.broadcast(
        CentroidGraph(balanced_centroids(unit_vectors, n_lists))
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids, mask = graph.value.closure(
                Vectors.of(batch, dimensions).directions(), closure_ratio, max_replicas
            )
            yield batch.append_column(
                "lists",
                to_list_array(
                    list_ids[mask].astype(np.int32),
                    lengths_to_offsets(mask.sum(axis=1)),
                ),
            )

    assigned = materialize(
        vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, lists array<int>")
    )
    list_counts = (
        assigned.select(explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    lengths = np.zeros(n_lists, np.int64)
    lengths[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    return PostingIndex(assigned, graph, lengths, dimensions, max_replicas)


def sample_vectors(vectors: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most `size` of the `count` vectors in hash order. Presampling limits the rows each task sorts."""
    presampled = vectors.sample(min((2 * size + 100) / max(count, 1), 1.0), seed=0)
    return presampled.orderBy(xxhash64("vec_id", "embedding")).limit(size).toArrow()
