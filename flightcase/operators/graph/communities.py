"""Louvain community detection (Blondel et al., 2008) with parallel node moves.

Each node moves to the neighbouring community with the highest modularity gain. Once modularity
stops improving, each community is contracted to one node and the process repeats on that graph.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's current and preferred community, the modularity and a bound on its gain."""

    nodes: DataFrame
    modularity: float
    possible_gain: float


def find_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Label each ``node`` with the lowest id in its ``community``, ignoring edge direction."""
    adjacency = union_all(
        edges.select(*endpoints, "weight").toDF("node", "neighbour", "weight")
        for endpoints in (("source", "target"), ("target", "source"))
    )
    with scratch_folder(edges.sparkSession, "communities") as folder:
        adjacency = materialize(_merge_parallel_edges(adjacency), folder)
        total_weight = adjacency.agg(F.sum("weight")).first()[0]
        members = adjacency.select("node", F.col("node").alias("community")).distinct()
        while total_weight:
            labels = _move_nodes(adjacency, total_weight, min_gain, folder)
            if labels is None:
                break
            members = _remap_ids(members, "community", labels)
            contracted = _remap_ids(
                _remap_ids(adjacency, "node", labels), "neighbour", labels
            )
            adjacency = materialize(_merge_parallel_edges(contracted), folder)
        members = materialize(members, folder)
        min_ids = prepare_lookup(members.groupBy("community").agg(F.min("node")))
        return materialize(
            _remap_ids(members, "community", min_ids).select("node", "community")
        )


def _move_nodes(
    edges: DataFrame, total_weight: int, min_gain: float, folder: str
) -> DataFrame | None:
    """Assign each node a community, or return None if the modularity gain is below ``min_gain``.

    Two nodes that prefer each other's community would oscillate forever. To prevent this,
    iterations alternate between moves to lower ids and moves to higher ids, and any iteration that
    does not improve modularity is discarded.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    singletons = prepare_lookup(degrees.withColumn("community", F.col("node")))
    initial = best = _evaluate_assignment(edges, singletons, total_weight, folder)
    stalled_iterations = 0
    for to_lower_ids in itertools.cycle((True, False)):
        if stalled_iterations == 2 or best.possible_gain < min_gain:
            break
        choose_id = F.least if to_lower_ids else F.greatest
        moved = best.nodes.withColumn("community", choose_id("community", "preferred"))
        candidate = _evaluate_assignment(edges, moved, total_weight, folder)
        gain = candidate.modularity - best.modularity
        stalled_iterations = 0 if gain >= min_gain else stalled_iterations + 1
        if gain > 0:
            best = candidate
    if best.modularity - initial.modularity < min_gain:
        return None
    return best.nodes.select("node", "community")


def _evaluate_assignment(
    edges: DataFrame, nodes: DataFrame, total_weight: int, folder: str
) -> _CommunityAssignment:
    """Compute an assignment's modularity and find each node's highest-gain community."""
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    neighbours = nodes.select(
        F.col("node").alias("neighbour"), F.col("community").alias("option")
    )
    current_communities = nodes.select("node", F.col("community").alias("option"))
    is_self_loop = F.col("node") == F.col("neighbour")
    candidates = (
        union_all([edges.join(neighbours, "neighbour"), current_communities])
        .groupBy("node", "option")
        .agg(
            F.zeroifnull(F.sum(F.when(~is_self_loop, F.col("weight")))).alias("pull"),
            F.zeroifnull(F.sum(F.when(is_self_loop, F.col("weight")))).alias("loop"),
        )
    )
    degree = F.col("degree")
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    score = F.col("pull") - degree * volume_without_node / total_weight
    current_score = F.max(F.when(is_current, score))
    scored_nodes = materialize(
        candidates.join(prepare_lookup(volumes), "option")
        .join(nodes, "node")
        .groupBy("node", "degree", "community")
        .agg(
            F.min_by("option", F.struct(-score, ~is_current, "option")).alias(
                "preferred"
            ),
            (current_score + F.sum("loop") - degree * degree / total_weight).alias(
                "fit"
            ),
            (2 * (F.max(score) - current_score)).alias("gain"),
        ),
        folder,
    )
    total_fit, total_gain = scored_nodes.agg(F.sum("fit"), F.sum("gain")).first()
    return _CommunityAssignment(
        scored_nodes, total_fit / total_weight, total_gain / total_weight
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping.toDF(column, "_new"), column)
    return joined.drop(column).withColumnRenamed("_new", column)
