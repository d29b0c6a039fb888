"""Earliest arrival in a temporal graph, whose edges exist only on certain dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.operators.graph.iteration import iterate_until_converged
from flightcase.operators.stacking import union_all


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest date on which each ``node`` is ``reached``, starting from ``seeds``.

    An edge can be traversed if its source was reached strictly before the edge's ``date``. Each
    iteration expands only the nodes whose arrival date just improved, so the iteration count
    depends on the number of edges in the longest optimal path, not on the number of days.
    """

    def relax_edges(arrivals: DataFrame) -> DataFrame:
        candidates = (
            edges.join(
                arrivals.where("active").withColumnRenamed("node", "source"), "source"
            )
            .where(F.col("date") > F.col("reached"))
            .select(F.col("target").alias("node"), "date")
        )
        earliest = F.least(F.min("reached"), F.min("date"))
        return (
            union_all([arrivals, candidates])
            .groupBy("node")
            .agg(
                (~earliest.eqNullSafe(F.min("reached"))).alias("active"),
                earliest.alias("reached"),
            )
        )

    initial_arrivals = seeds.groupBy("node").agg(F.min("reached").alias("reached"))
    return iterate_until_converged(
        initial_arrivals.withColumn("active", F.lit(True)), relax_edges
    )
