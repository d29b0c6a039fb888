"""Breadth-first search from all nodes at once (Then et al., multi-source BFS, 2014).

Each node tracks its reachable nodes in a bitset of 64-bit words and merges in its targets'
frontiers at every step. Only counts of new bits are recorded, which avoids one row per node pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.operators.graph.iteration import iterate_until_converged
from flightcase.operators.numbering import number_rows
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all

_STEPS_PER_ROUND = 3


def nodes_by_distance(edges: DataFrame) -> DataFrame:
    """Count the ``nodes`` exactly ``distance`` hops from each ``node``, per ``network``."""
    edges = prepare_lookup(edges)
    nodes = edges.select(
        "network", F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    # Self-loops carry each node's bitset forward, so a step reads the state only once.
    reversed_edges = prepare_lookup(
        union_all(
            [
                edges.select("network", F.col("target").alias("node"), "source"),
                nodes.withColumns({"source": F.col("node"), "is_own": F.lit(True)}),
            ]
        )
    )
    visited = F.zeroifnull(F.bit_or(F.when(F.col("is_own"), F.col("seen"))))
    frontier = F.bit_or("fresh").bitwiseAND(F.bitwise_not(visited))
    agg_exprs = [
        frontier.alias("fresh"),
        visited.bitwiseOR(frontier).alias("seen"),
        (F.max("distance") + 1).alias("distance"),
        F.flatten(F.collect_list(F.when(F.col("is_own"), F.col("finds")))).alias(
            "finds"
        ),
        (frontier != 0).alias("active"),
    ]
    level_count = F.when(
        F.col("active"), F.struct("distance", F.bit_count("fresh").alias("nodes"))
    )

    def run_round(state: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_ROUND):
            state = (
                state.join(reversed_edges, ["network", "node"])
                .where("is_own OR active")
                .groupBy("network", F.col("source").alias("node"), "word")
                .agg(*agg_exprs)
                .withColumn(
                    "finds", F.array_compact(F.array_append("finds", level_count))
                )
            )
        return state

    node_bit = F.expr("shiftleft(1L, CAST(number & 63 AS INT))")
    # Number the nodes consecutively so the bitsets stay dense even when the ids are sparse.
    initial_state = number_rows(nodes, ["network", "node"], "number").withColumns(
        {
            "word": F.shiftright("number", 6),
            "seen": node_bit,
            "fresh": node_bit,
            "distance": F.lit(0),
            # Each entry accounts for at least one bit of the word, so there are at most 64.
            "finds": F.array().cast("array<struct<distance: int, nodes: int>>"),
            "active": F.lit(True),
        }
    )
    return (
        iterate_until_converged(initial_state, run_round)
        .select("network", "node", F.inline("finds"))
        .groupBy("network", "node", "distance")
        .agg(F.sum("nodes").alias("nodes"))
    )
