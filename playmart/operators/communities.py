"""Modularity-based community detection that does not need the number of communities in advance.

Implements the Louvain method (Blondel et al., 2008): nodes move to the neighbouring community with the largest
modularity gain, then each community is collapsed into one node and the process repeats. Modularity discounts
a hub's edges by its degree, so a hub does not merge the whole graph into one community.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when, xxhash64

from playmart.functions.values import unit_hash
from playmart.operators.blocks import BLOCK, Blocks
from playmart.operators.joins import add_lookups, skew_join, with_group_total
from playmart.operators.rowsets import project
from playmart.sources.workspace import (
    IterationState,
    cached,
    materialize,
    materialize_and_measure,
)

# Updates are synchronous, so two nodes could swap communities indefinitely. Only a singleton joining a larger
# community always moves. At most this fraction of the other nodes moves, and none in the first sweep.
_MOVE_FRACTION = 0.85
# Gains below this fraction of a node's degree are treated as floating-point error.
_EPSILON = 1e-12
_EDGES_PER_BLOCK = 2_000_000


def detect_communities(edges: DataFrame, max_sweeps: int = 1000) -> DataFrame:
    """Assign each `node` to a `community`, identified by a node ID.

    `edges` must contain every edge (`node`, `neighbour`, `weight`) in both directions. A level converges when no
    move increases modularity, and the algorithm stops at the first level with no moves. Raises RuntimeError if
    a level does not converge within `max_sweeps`. The result is deterministic for integer weights.
    """
    level_state = IterationState()
    edges = level_state.carry(edges)
    assignments = level_state.carry(
        edges.select("node", col("node").alias("community")).distinct()
    )
    while True:
        with level_state.step():
            level_assignments = _move_nodes(edges, max_sweeps)
            if level_assignments.where(col("node") != col("community")).isEmpty():
                return assignments
            grouped_edges = _relabel(
                edges, level_assignments, "node", "neighbour"
            ).groupBy("node", "neighbour")
            edges = level_state.carry(
                grouped_edges.agg(F.sum("weight").alias("weight"))
            )
            assignments = level_state.carry(
                _relabel(assignments, level_assignments, "community")
            )


def _relabel(df: DataFrame, assignments: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in `columns` with their community IDs."""
    labelled_df = add_lookups(
        df,
        *((assignments.toDF(column, f"_new_{column}"), [column]) for column in columns),
    )
    return project(
        labelled_df, df.columns, {column: f"_new_{column}" for column in columns}
    )


def _move_nodes(edges: DataFrame, max_sweeps: int) -> DataFrame:
    """Run the local moving phase to convergence and return each node's `community`.

    A node's edges are co-located in the block that computes its move, so sweeps do not shuffle edges.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    nodes, totals = materialize_and_measure(
        degrees.withColumn("community", col("node")), weight=F.sum("degree")
    )
    out_edges = skew_join(
        edges.where(col("node") != col("neighbour")), nodes.drop("community"), ["node"]
    )
    # A zero-weight self-loop makes each node's current community one of its candidates.
    self_loops = nodes.select(
        "node", "degree", col("node").alias("neighbour"), lit(0).alias("weight")
    )

    sweep_state = IterationState()
    move_fraction = 0.0
    previous_score = -inf
    blocks = Blocks.holding(edges.count(), _EDGES_PER_BLOCK)
    with cached(
        blocks.deal(blocks.mark(out_edges.unionByName(self_loops), xxhash64("node")))
    ) as partitioned_edges:
        lookup_keys = materialize(
            partitioned_edges.select(BLOCK, "neighbour").distinct()
        )
        for sweep in range(max_sweeps):
            neighbours = with_group_total(
                nodes, ["community"], F.sum("degree"), "volume"
            )
            neighbours = neighbours.select(
                col("node").alias("neighbour"), "community", "volume"
            )
            with sweep_state.step(), sweep_state.carrying():
                best_moves, metrics = materialize_and_measure(
                    _find_best_communities(
                        blocks.join(
                            partitioned_edges, lookup_keys, neighbours, ["neighbour"]
                        ),
                        totals["weight"] or 1,
                    ),
                    restless=count_if(col("best") != col("own")),
                    # Use decimals so the sum is order-independent. The sum is a proxy for modularity.
                    fit=F.sum(col("fit").cast("decimal(28, 8)")),
                )
            if not metrics["restless"]:
                return best_moves.select("node", col("own").alias("community"))
            if sweep:
                # Move fewer nodes if the previous moves conflicted and did not improve the score.
                move_fraction = min(
                    _MOVE_FRACTION,
                    (
                        1
                        if metrics["fit"] > previous_score
                        else max(move_fraction / 2, 1 / metrics["restless"])
                    ),
                )
            previous_score = metrics["fit"]
            should_move = col("joins_larger") | (
                unit_hash(lit(sweep), col("node")) < move_fraction
            )
            nodes = best_moves.withColumn(
                "community", when(should_move, col("best")).otherwise(col("own"))
            )
    raise RuntimeError(f"The communities have not settled after {max_sweeps} sweeps")


def _find_best_communities(edges: DataFrame, total_weight: float) -> DataFrame:
    """Return each node's current (`own`) and `best` community, given each neighbour's community and its `volume`."""
    community_weights = edges.groupBy(
        BLOCK, "node", "degree", "community", "volume"
    ).agg(
        F.sum("weight").alias("weight"),
        bool_or(col("node") == col("neighbour")).alias("is_own"),
    )
    volume_without_node = col("volume") - when(col("is_own"), col("degree")).otherwise(
        0
    )
    score = (col("weight") - col("degree") * volume_without_node / total_weight).alias(
        "fit"
    )
    candidate = struct(score, "is_own", "community", "volume")
    best_moves = community_weights.groupBy(BLOCK, "node", "degree").agg(
        F.max(candidate).alias("best"),
        F.max(when(col("is_own"), candidate)).alias("own"),
    )
    best_size, current_size = (
        struct(f"{name}.volume", f"{name}.community") for name in ("best", "own")
    )
    joins_larger = (col("own.volume") == col("degree")) & (best_size > current_size)
    improves_modularity = col("best.fit") - col("own.fit") > _EPSILON * col("degree")
    return best_moves.select(
        "node",
        "degree",
        "own.fit",
        col("own.community").alias("own"),
        when(improves_modularity, col("best.community"))
        .otherwise(col("own.community"))
        .alias("best"),
        joins_larger.alias("joins_larger"),
    )
