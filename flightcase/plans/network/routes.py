"""Route graph analyses, with airports as nodes and edges weighted by operated flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import arg_max, total
from flightcase.functions.flights import was_flown
from flightcase.functions.periods import month_of
from flightcase.operators.graph.arrival import earliest_arrivals
from flightcase.operators.graph.communities import find_communities
from flightcase.operators.graph.components import connected_components
from flightcase.operators.graph.pagerank import pagerank
from flightcase.operators.graph.reach import nodes_by_distance
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import explode_records
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import materialize

_ENDPOINT_COLUMNS = {"origin_airport_id": "source", "destination_airport_id": "target"}


def route_links(flights: DataFrame, network_key: Column | None = None) -> DataFrame:
    """Build an edge list of ``source``, ``target`` and ``weight``, excluding self-loops.

    If ``network_key`` is given, flights are counted separately for each of its values.
    """
    network_cols = [] if network_key is None else [network_key.alias("network")]
    return (
        flights.withColumnsRenamed(_ENDPOINT_COLUMNS)
        .where(was_flown() & (F.col("source") != F.col("target")))
        .groupBy(*network_cols, "source", "target")
        .agg(F.count("*").alias("weight"))
    )


def airport_pagerank(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute each airport's monthly PageRank, weighted by flight count.

    The score is the stationary probability of a random walk that follows a random flight 85% of
    the time (the damping factor) and otherwise teleports to any airport.
    """
    edges = route_links(read_table(spark, data, "fact_flight"), month_of())
    return pagerank(edges).toDF("month", "airport_id", "score")


def airport_reach_by_month(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count reachable airports per origin, month and shortest-path length in legs.

    Legs are directed, and paths ignore airline and date order.
    """
    edges = route_links(read_table(spark, data, "fact_flight"), month_of())
    return nodes_by_distance(edges).toDF(
        "month", "origin_airport_id", "legs", "airports"
    )


def route_network_components(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find the connected components of each day's route graph.

    One row per date and airport with flights; a component's id is its lowest airport id.
    """
    edges = route_links(read_table(spark, data, "fact_flight"), F.col("date"))
    return connected_components(edges).toDF(
        "date", "airport_id", "component_id", "component_size"
    )


def earliest_air_reach_from_outbreak(
    spark: SparkSession, data: TableSource
) -> DataFrame:
    """Find the earliest date each airport is reachable by air from the first reported cases.

    Paths start in the states that reported those cases and use at most one flight per day.
    """
    positive_cases = read_table(spark, data, "fact_case").where(F.col("cases") > 0)
    start_date = F.lit(
        positive_cases.agg(F.min("date").cast("string")).first()[0]
    ).cast("date")
    seed_states = prepare_lookup(
        positive_cases.where(F.col("date") == start_date).select("state_id").distinct()
    )
    edges = materialize(
        read_table(spark, data, "fact_flight")
        .withColumnsRenamed(_ENDPOINT_COLUMNS)
        .where(was_flown() & (F.col("date") >= start_date))
        .select("source", "target", "date", F.col("origin_state_id").alias("state_id"))
        .distinct()
    )
    seeds = (
        edges.join(seed_states, "state_id")
        .select("target", "date")
        .toDF("node", "reached")
    )
    return earliest_arrivals(edges, seeds).select(
        F.col("node").alias("airport_id"),
        F.col("reached").alias("reached_date"),
        F.datediff("reached", start_date).alias("days_after_start"),
    )


def airport_communities(spark: SparkSession, data: TableSource) -> DataFrame:
    """Detect airport communities with dense internal traffic and sparse traffic between them.

    One row per airport with flights. ``community_id`` is the community's lowest airport id and
    ``hub_airport_id`` is its busiest airport. ``flights`` counts the airport's departures and
    arrivals, and ``internal_share`` is the fraction that stays within the community.
    ``community_flights`` and ``community_internal_share`` are the same metrics per community.
    """
    edges = prepare_lookup(route_links(read_table(spark, data, "fact_flight")))
    membership = find_communities(edges)
    for endpoint in _ENDPOINT_COLUMNS.values():
        edges = edges.join(membership.toDF(endpoint, f"{endpoint}_community"), endpoint)
    is_internal = F.col("source_community") == F.col("target_community")
    endpoints = explode_records(
        {"airport_id": F.col(endpoint), "community_id": F.col(f"{endpoint}_community")}
        for endpoint in _ENDPOINT_COLUMNS.values()
    )
    airports = prepare_lookup(
        edges.select(
            endpoints, "weight", F.when(is_internal, F.col("weight")).alias("internal")
        )
        .groupBy("airport_id", "community_id")
        .agg(F.sum("weight").alias("flights"), total("internal").alias("internal"))
    )
    communities = airports.groupBy("community_id").agg(
        F.count("*").alias("community_size"),
        arg_max("airport_id", "flights").alias("hub_airport_id"),
        (F.sum("internal") / F.sum("flights")).alias("community_internal_share"),
        F.sum("flights").alias("community_flights"),
    )
    return (
        airports.join(prepare_lookup(communities), "community_id")
        .join(read_table(spark, data, "dim_airport"), "airport_id", "left")
        .withColumn("internal_share", F.col("internal") / F.col("flights"))
        .select(
            "airport_id",
            "code",
            "name",
            *communities.columns,
            "flights",
            "internal_share",
        )
    )
