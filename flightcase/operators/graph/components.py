"""Connected components by linking, shortcutting and altering (Liu and Tarjan, 2019).

Every edge points from a higher id to a lower one, and a node's lowest neighbour is its parent. Each
iteration points nodes at their grandparents and moves all other edges to their endpoints' parents.
The edge count never grows and paths shrink geometrically, so even long chains converge quickly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.operators.graph.iteration import iterate_until_converged
from flightcase.operators.sizing import prepare_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the lowest id and size of each node's weakly connected component, per ``network``."""
    edges = prepare_lookup(edges)
    nodes = edges.select(
        "network", F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    members = prepare_lookup(
        nodes.join(
            min_reachable_ids(edges, ["network"]), ["network", "node"], "left"
        ).withColumn("component", F.coalesce("component", "node"))
    )
    sizes = prepare_lookup(
        members.groupBy("network", "component").agg(F.count("*").alias("size"))
    )
    return members.join(sizes, ["network", "component"]).select(
        "network", "node", "component", "size"
    )


def min_reachable_ids(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return the lowest reachable id as ``component`` for each ``node`` that can reach a lower id.

    Edges between ``source`` and ``target`` are undirected. ``graph_keys`` identify separate graphs.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        higher_id = F.greatest("source", "target")
        lower_id = F.least("source", "target")
        return (
            pairs.where(F.col("source") != F.col("target"))
            .groupBy(*graph_keys, higher_id.alias("node"), lower_id.alias("lower"))
            .agg(F.bool_or("active").alias("active"))
        )

    def run_step(state: DataFrame) -> DataFrame:
        parents = prepare_lookup(
            state.groupBy(*graph_keys, "node").agg(F.min("lower").alias("parent"))
        )
        with_parents = state.join(parents, [*graph_keys, "node"]).join(
            parents.toDF(*graph_keys, "lower", "lower_parent"),
            [*graph_keys, "lower"],
            "left",
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        return normalize_edges(
            with_parents.select(
                *graph_keys,
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("source"),
                F.coalesce("lower_parent", "lower").alias("target"),
                (~is_parent_edge | F.col("lower_parent").isNotNull()).alias("active"),
            )
        )

    initial_state = normalize_edges(edges.withColumn("active", F.lit(True)))
    return iterate_until_converged(initial_state, run_step).withColumnRenamed(
        "lower", "component"
    )
