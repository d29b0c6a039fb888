"""Approximate aggregations that trade a small, bounded error for fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.flights import (
    normalized_tail_number,
    was_flown_by_known_aircraft,
    has_valid_air_time,
)
from flightcase.functions.periods import month_of
from flightcase.schemas import ROUTE_KEY
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import materialize

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MIN_ROUTE_SHARE = 0.002


def build_daily_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Count operated flights and build a HyperLogLog aircraft sketch per origin state and date."""
    return (
        flights.where(was_flown_by_known_aircraft())
        .groupBy("origin_state_id", "date")
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(normalized_tail_number(), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per state and month; a null month marks the rollup over all months."""
    state_col = "origin_state_id"
    return (
        sketches.withColumn("month", month_of())
        .groupingSets([[state_col, "month"], [state_col]], state_col, "month")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
    )


def approx_active_aircraft(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate distinct aircraft departing each state, using only materialized daily sketches."""
    flights = read_table(spark, data, "fact_flight")
    return estimate_aircraft(materialize(build_daily_aircraft_sketches(flights)))


def approx_air_time_quantiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of air time per airline and month."""
    quantiles = F.percentile_approx(
        "air_time", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data, "fact_flight")
        .where(has_valid_air_time())
        .groupBy("airline_id", month_of())
        .agg(
            F.count("*").alias("flights"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_busiest_routes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the airline routes that account for at least 0.2% of all flights.

    Route cardinality is low relative to the flight count, so map-side aggregation is as cheap as
    a sketch and gives exact counts.
    """
    routes = (
        read_table(spark, data, "fact_flight")
        .groupBy("airline_id", *ROUTE_KEY)
        .agg(F.count("*").alias("flights_estimate"))
    )
    total_flights = routes.agg(F.sum("flights_estimate")).scalar()
    return routes.where(F.col("flights_estimate") / total_flights >= MIN_ROUTE_SHARE)
