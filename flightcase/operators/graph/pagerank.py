"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.operators.graph.iteration import iterate_until_converged
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.workspace import materialize

# The steps of a round run as one query, so Spark shuffles or broadcasts the edges only once.
_STEPS_PER_ROUND = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` per ``network`` and ``node``; a network's scores sum to 1.

    Iterates ``rank = 1 + damping * inflow`` until no rank's relative change exceeds ``tolerance``.
    Normalising the final ranks is equivalent to teleporting uniformly from dangling nodes, and
    avoids a network-wide sum in every step.

    Each step applies over-relaxation (Golub and Varga, 1961), which saves over half the steps when
    most edges are bidirectional. It would diverge on directed cycles, so the correction is clamped
    to a limit that decays by the damping factor.
    """
    edges = prepare_lookup(edges)
    nodes = edges.select(
        "network", F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    transitions = materialize(_transition_probabilities(edges, nodes))

    def get_previous(column: str) -> Column:
        return F.max(F.when(F.isnull("share"), F.col(column)))

    rank = 1 + damping * F.zeroifnull(F.sum(F.col("share") * F.col("guess")))
    correction = (2 / (1 + math.sqrt(1 - damping**2)) - 1) * (
        rank - get_previous("last_guess")
    )
    limit = damping * get_previous("limit")
    agg_exprs = [
        rank.alias("rank"),
        (rank + F.greatest(F.least(correction, limit * rank), -limit * rank)).alias(
            "guess"
        ),
        get_previous("guess").alias("last_guess"),
        limit.alias("limit"),
    ]
    exceeds_tolerance = F.abs(F.col("rank") - F.col("last_guess")) > tolerance * F.col(
        "rank"
    )

    def run_round(ranks: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_ROUND):
            contributions = ranks.join(transitions, ["network", "node"], "left")
            ranks = contributions.groupBy("network", F.col("target").alias("node")).agg(
                *agg_exprs
            )
        return ranks.withColumn("active", exceeds_tolerance)

    # Each step shrinks the total error by the damping factor, so after this many rounds only
    # floating-point noise remains.
    max_rounds = math.ceil(math.log(sys.float_info.epsilon, damping) / _STEPS_PER_ROUND)
    uniform_ranks = dict.fromkeys(
        ("guess", "last_guess", "rank"), F.lit(1 / (1 - damping))
    )
    initial_state = nodes.withColumns(
        uniform_ranks | {"limit": F.lit(1.0), "active": F.lit(True)}
    )
    ranks = iterate_until_converged(initial_state, run_round, max_rounds)
    rank_totals = prepare_lookup(
        ranks.groupBy("network").agg(F.sum("rank").alias("all_ranks"))
    )
    return ranks.join(rank_totals, "network").select(
        "network", "node", (F.col("rank") / F.col("all_ranks")).alias("score")
    )


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``node`` to each ``target``.

    Each node also gets a self-loop with a null share. This preserves nodes with no incoming edges,
    and every node's previous rank, without a second join.
    """
    out_weights = prepare_lookup(
        edges.groupBy("network", "source").agg(F.sum("weight").alias("outgoing"))
    )
    transitions = edges.join(out_weights, ["network", "source"]).select(
        "network",
        F.col("source").alias("node"),
        "target",
        (F.col("weight") / F.col("outgoing")).alias("share"),
    )
    return union_all([transitions, nodes.withColumn("target", F.col("node"))])
