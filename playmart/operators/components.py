"""Connected components, in a number of iterations logarithmic in the length of the longest path.

Alternates large-star and small-star operations until each component is a star centred on its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Neither increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from playmart.operators.joins import skew_join
from playmart.sources.workspace import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`source`, `target`) to the smallest node of its
    `component`. The smallest node itself is omitted from the result.
    """
    oriented_edges = edges.where(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("neighbour"),
    )
    state = IterationState()
    current_edges = state.carry(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        with state.step():
            current_edges = state.carry(
                _small_star(materialize(_large_star(current_edges)))
            )
    return current_edges.toDF("node", "component")


def _symmetrize(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize(edges)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            count_if(col("neighbour") < col("node")).alias("smaller"),
        )
    )
    return degrees.where((col("smaller") > 0) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined_df = skew_join(edges, min_neighbours, ["neighbour"], "left")
    return joined_df.select("node", coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    joined_df = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("neighbour")
    ).distinct()
