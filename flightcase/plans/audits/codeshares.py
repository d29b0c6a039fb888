"""Audit of codeshare flights, which reports double-count because a second carrier sold them too."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.flights import normalized_tail_number
from flightcase.operators.sizing import prepare_lookup, prefilter_by_keys
from flightcase.schemas import ROUTE_KEY
from flightcase.sources.tables import TableSource, read_table

_LEG_KEY = ["date", *ROUTE_KEY, "tail_number"]
_TIMED_LEG_KEY = [*_LEG_KEY, "air_time"]
# Broadcasting the hashes of this many legs takes about 32 MB. Above that, skip the prefilter.
_MAX_HASHED_LEGS = 500_000


def link_codeshare_flights(spark: SparkSession, data: TableSource) -> DataFrame:
    """Link each flight flagged as a codeshare to the flight actually operated.

    ``candidates`` counts other airlines' unflagged flights with the same date, route and non-blank
    tail number. One with the same air time (null counts as 0) is preferred, then the most recently
    loaded. Each leg is aggregated to one row per airline and air time, then reduced to its top two
    airlines, which avoids a many-to-many join between codeshares and candidates.
    """
    flights = read_table(spark, data, "fact_flight").withColumns(
        {"tail_number": normalized_tail_number(), "air_time": F.zeroifnull("air_time")}
    )
    is_codeshare = F.col("duplicate").eqNullSafe(True)
    is_operated = ~is_codeshare & (F.col("tail_number") != "")
    group_keys = [*_LEG_KEY, "airline_id", "air_time"]
    codeshares = flights.where(is_codeshare).select("flight_id", *group_keys)
    codeshare_legs = prepare_lookup(codeshares.select(*_LEG_KEY).distinct())
    if codeshare_legs.count() <= _MAX_HASHED_LEGS:
        flights = prefilter_by_keys(flights, codeshare_legs, _LEG_KEY)
    flight_groups = (
        flights.where(is_codeshare | is_operated)
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_operated).alias("flights"),
            F.max(F.when(is_operated, F.col("flight_id"))).alias("last_id"),
            F.bool_or(is_codeshare).alias("has_copy"),
        )
    )
    # Every window's partition key includes the leg key, so they all reuse the first shuffle.
    leg_total = F.sum("flights").over(Window.partitionBy(*_LEG_KEY))
    airline_total = F.sum("flights").over(Window.partitionBy(*_LEG_KEY, "airline_id"))
    flight_groups = flight_groups.withColumn("candidates", leg_total - airline_total)
    flight_groups = _with_latest_two_airlines(
        flight_groups, _TIMED_LEG_KEY, "same_time"
    )
    flight_groups = _with_latest_two_airlines(flight_groups, _LEG_KEY, "any_time")
    best_match = F.coalesce(
        _latest_other_airline_flight("same_time"),
        _latest_other_airline_flight("any_time"),
    )
    matches = flight_groups.where("has_copy").select(
        *group_keys,
        "candidates",
        best_match["last_id"].alias("operated_flight_id"),
        best_match["airline_id"].alias("operating_airline_id"),
    )
    linked = codeshares.join(prepare_lookup(matches), group_keys)
    return linked.select(
        "flight_id", "date", "airline_id", *matches.drop(*group_keys).columns
    )


def _with_latest_two_airlines(
    flight_groups: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the latest flight of each of the two most recently loaded airlines per key."""
    window = Window.partitionBy(*keys)
    flight = F.when(F.col("flights") > 0, F.struct("last_id", "airline_id"))
    is_other_airline = ~F.col("airline_id").eqNullSafe(F.col("best.airline_id"))
    return (
        flight_groups.withColumn("best", F.max(flight).over(window))
        .withColumn(
            name, F.array("best", F.max(F.when(is_other_airline, flight)).over(window))
        )
        .drop("best")
    )


def _latest_other_airline_flight(column: str) -> Column:
    return F.array_max(
        F.filter(column, lambda flight: flight["airline_id"] != F.col("airline_id"))
    )
