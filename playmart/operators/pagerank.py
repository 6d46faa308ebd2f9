"""Weighted PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playmart.operators.joins import repeated_join, skew_join
from playmart.sources.workspace import (
    IterationState,
    materialize,
    materialize_and_measure,
)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the `score` and weighted in- and out-degree of each `node` in the edges (`source`, `target`, `weight`).

    Scores start uniform and always sum to 1; a dangling node's score is redistributed across all nodes.
    Each iteration runs one join and one aggregation, and materializes its result in the shared directory.
    """
    edges = materialize(edges)
    in_weights = edges.select(
        col("target").alias("node"),
        col("weight").alias("in_weight"),
        lit(0).alias("out_weight"),
    )
    weights_by_node = in_weights.union(
        edges.select("source", lit(0), "weight")
    ).groupBy("node")
    nodes, totals = materialize_and_measure(
        weights_by_node.agg(
            *(F.sum(name).alias(name) for name in ("in_weight", "out_weight"))
        ),
        nodes=count("*"),
    )
    if not totals["nodes"]:
        return nodes.withColumn("score", lit(0.0))
    out_edges = skew_join(
        edges, nodes.select(col("node").alias("source"), "out_weight"), ["source"]
    )
    transition_probability = (col("weight") / col("out_weight")).alias("share")
    transitions = out_edges.select(
        col("source").alias("node"), "target", transition_probability
    )

    # A score is a base score shared by all nodes, plus the damped contributions from incoming edges.
    def compute_score(base_score: float) -> Column:
        return base_score + damping * coalesce("received", lit(0.0))

    base_score, contributions = 1 / totals["nodes"], nodes.select(
        "node", lit(0.0).alias("received")
    )
    state = IterationState()
    with repeated_join(materialize(transitions), ["node"], "left") as join_transitions:
        for _ in range(iterations):
            edges_by_target = join_transitions(contributions).groupBy(
                col("target").alias("node")
            )
            with state.step(), state.carrying():
                contributions, metrics = materialize_and_measure(
                    edges_by_target.agg(
                        F.sum(compute_score(base_score) * col("share")).alias(
                            "received"
                        )
                    ),
                    over_edges=F.sum("received"),
                )
            base_score = (1 - damping * metrics["over_edges"]) / totals["nodes"]
    return nodes.join(contributions, "node", "left").select(
        *nodes.columns, compute_score(base_score).alias("score")
    )
