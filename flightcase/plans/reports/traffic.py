"""Reports on airlines, airports, routes and aircraft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.aggregates import arg_max, total
from flightcase.functions.flights import (
    normalized_tail_number,
    was_flown,
    was_flown_by_known_aircraft,
    has_valid_air_time,
)
from flightcase.functions.periods import month_of, distinct_months, week_of
from flightcase.operators.medians import exact_medians
from flightcase.operators.numbering import rank_descending
from flightcase.operators.series import date_ordered_window
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import explode_records
from flightcase.schemas import ROUTE_KEY
from flightcase.sources.tables import TableSource, read_table

OUTLIER_FACTOR = 2


def cancellations_by_airline_month(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count cancellations per airline and month; the rate excludes flights with unknown status."""
    known_status_count = F.col("flights") - F.col("unknown_flights")
    return (
        read_table(spark, data, "fact_flight")
        .groupBy("airline_id", month_of())
        .agg(
            F.count("*").alias("flights"),
            F.count_if("cancelled").alias("cancelled_flights"),
            F.count_if(F.isnull("cancelled")).alias("unknown_flights"),
        )
        .join(read_table(spark, data, "dim_airline"), "airline_id")
        .select(
            "airline_id",
            "month",
            "name",
            "flights",
            "cancelled_flights",
            "unknown_flights",
        )
        .withColumn(
            "cancellation_rate", F.try_divide("cancelled_flights", known_status_count)
        )
    )


def route_ranking(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank routes by flight count, with their airline count, total miles and mean air time.

    Routes are directional, and both airports must exist in ``dim_airport``. Ties share a rank, and
    the mean includes only positive air times.
    """
    positive_air_time = F.when(F.col("air_time") > 0, F.col("air_time"))
    measures = {
        "flights": F.count("*"),
        "airlines": F.count_distinct("airline_id"),
        "total_miles": total("distance"),
        "average_airtime": F.avg(positive_air_time),
    }
    routes = (
        read_table(spark, data, "fact_flight")
        .groupBy(*ROUTE_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    airports = read_table(spark, data, "dim_airport").select("airport_id", "code")
    for role in ("origin", "destination"):
        routes = routes.join(
            airports.toDF(f"{role}_airport_id", f"{role}_code"), f"{role}_airport_id"
        )
    return (
        rank_descending(routes, "flights", "route_rank")
        .select(*ROUTE_KEY, "origin_code", "destination_code", *measures, "route_rank")
        .orderBy("route_rank", *ROUTE_KEY)
    )


def state_to_state_flows(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build the weekly origin-destination matrix of flown flights between states.

    ``return_flights`` is the same week's count in the reverse direction. ``arrival_share`` is the
    origin's share of all flights into the destination.
    """
    origin = F.col("origin_state_id")
    destination = F.col("destination_state_id")
    flights = F.col("flights")
    state_pair_window = Window.partitionBy(
        "week_start", F.least(origin, destination), F.greatest(origin, destination)
    )
    destination_window = Window.partitionBy("week_start", destination)
    return_flights = F.sum(flights).over(state_pair_window) - flights
    return (
        read_table(spark, data, "fact_flight")
        .where(was_flown())
        .groupBy(week_of(), origin, destination)
        .agg(F.count("*").alias("flights"))
        .withColumn(
            "return_flights",
            F.when(origin == destination, flights).otherwise(return_flights),
        )
        .withColumn("arrival_share", flights / F.sum(flights).over(destination_window))
    )


def airport_traffic_recovery(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare each airport's monthly departures and arrivals with a first-month baseline.

    Counts only flown flights and includes months in which the airport had none. ``baseline_ratio``
    tracks decline and recovery; it is null for airports with no traffic in the table's first month.
    """
    flights = read_table(spark, data, "fact_flight")
    endpoints = F.posexplode(F.array(*ROUTE_KEY)).alias("end", "airport_id")
    movements = F.struct(
        F.count_if(F.col("end") == 0).alias("departures"),
        F.count_if(F.col("end") == 1).alias("arrivals"),
    )
    movements_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", "movements"))
    )
    current_movements = F.try_element_at("by_month", "month")
    traffic = F.col("departures") + F.col("arrivals")
    baseline = F.first(traffic).over(date_ordered_window(["airport_id"], "month"))
    return (
        flights.where(was_flown())
        .select(month_of(), endpoints)
        .groupBy("airport_id", "month")
        .agg(movements.alias("movements"))
        .groupBy("airport_id")
        .agg(movements_by_month.alias("by_month"))
        .join(read_table(spark, data, "dim_airport"), "airport_id")
        .withColumn("months", distinct_months(flights))
        .withColumn("month", F.explode("months"))
        .select(
            "airport_id",
            "month",
            "code",
            F.zeroifnull(current_movements["departures"]).alias("departures"),
            F.zeroifnull(current_movements["arrivals"]).alias("arrivals"),
        )
        .withColumn("baseline_ratio", F.try_divide(traffic, baseline))
    )


def airline_share_by_airport(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the top airline and market concentration per airport and month.

    Shares are based on all departures, including cancelled ones. ``concentration`` is the sum of
    squared shares (Herfindahl-Hirschman index), where 1 means a single airline.
    """
    departures = F.sum("flights")
    return (
        read_table(spark, data, "fact_flight")
        .groupBy("origin_airport_id", month_of(), "airline_id")
        .agg(F.count("*").alias("flights"))
        .groupBy("origin_airport_id", "month")
        .agg(
            departures.alias("departures"),
            F.count("*").alias("airlines"),
            arg_max("airline_id", "flights").alias("top_airline_id"),
            (F.max("flights") / departures).alias("top_share"),
            (F.sum(F.pow("flights", 2)) / F.pow(departures, 2)).alias("concentration"),
        )
    )


def route_changes_by_month(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the routes served, opened, resumed and dropped per airline and month.

    A route is served in any month it was flown. It is opened in its first month of service, dropped
    in the first month without service, and resumed when service restarts.
    """
    flights = read_table(spark, data, "fact_flight")
    route_window = date_ordered_window(["airline_id", *ROUTE_KEY], "month")
    prev_served = F.lag("month").over(route_window)
    next_served = F.lead("month").over(route_window)
    next_month = F.add_months("month", 1)
    route_status = (
        F.when(prev_served.isNull(), "opened")
        .when(prev_served < F.add_months("month", -1), "resumed")
        .otherwise("kept")
    )
    events = explode_records(
        [
            {"month": F.col("month"), "event": F.col("arrival")},
            {"month": next_month, "event": F.when(F.col("is_dropped"), "dropped")},
        ]
    )
    event = F.col("event")
    return (
        flights.where(was_flown())
        .select("airline_id", *ROUTE_KEY, month_of())
        .distinct()
        .withColumns(
            {"arrival": route_status, "is_dropped": ~next_served.eqNullSafe(next_month)}
        )
        .select("airline_id", events)
        .where(
            event.isNotNull() & (F.col("month") <= flights.agg(F.max("date")).scalar())
        )
        .groupBy("airline_id", "month")
        .agg(
            F.count_if(event != "dropped").alias("served"),
            *(
                F.count_if(event == name).alias(name)
                for name in ("opened", "resumed", "dropped")
            ),
        )
    )


def aircraft_utilization(spark: SparkSession, data: TableSource) -> DataFrame:
    """Summarize each aircraft's flight activity and longest idle period.

    Aircraft are identified by uppercased tail number. ``longest_idle_days`` counts the days
    strictly between two dates with flown flights.
    """
    idle_days = (
        F.datediff("date", F.lag("date").over(date_ordered_window(["tail_number"]))) - 1
    )
    return (
        read_table(spark, data, "fact_flight")
        .where(was_flown_by_known_aircraft())
        .groupBy(normalized_tail_number(), "date")
        .agg(
            F.count("*").alias("flights"),
            F.sum("air_time").alias("air_minutes"),
            F.sum("distance").alias("miles"),
        )
        .withColumn("idle_days", idle_days)
        .groupBy("tail_number")
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            total("air_minutes").alias("air_minutes"),
            total("miles").alias("miles"),
            F.zeroifnull(F.max("idle_days")).alias("longest_idle_days"),
        )
    )


def traffic_cube(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build a traffic cube by month, airline and origin state; null keys mark subtotals.

    Flights are pre-aggregated so that the cube's 8x row expansion applies only to the groups.
    """
    return (
        read_table(spark, data, "fact_flight")
        .groupBy(month_of(), "airline_id", "origin_state_id")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("cancelled").alias("cancelled"),
            F.sum("distance").alias("miles"),
            F.sum("air_time").alias("minutes"),
            F.count("air_time").alias("timed"),
        )
        .cube("month", "airline_id", "origin_state_id")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled_flights"),
            F.sum("miles").alias("total_miles"),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("average_airtime"),
        )
    )


def air_time_outliers(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return flights with more than twice or less than half their route's median air time.

    Considers only flown flights with a positive air time, and uses the exact median.
    """
    flights = read_table(spark, data, "fact_flight").where(has_valid_air_time())
    routes = exact_medians(flights, ROUTE_KEY, "air_time").toDF(
        *ROUTE_KEY, "route_flights", "route_median"
    )
    median = F.col("route_median")
    return (
        flights.join(prepare_lookup(routes), list(ROUTE_KEY))
        .where(
            ~F.col("air_time").between(median / OUTLIER_FACTOR, median * OUTLIER_FACTOR)
        )
        .select("flight_id", *ROUTE_KEY, "air_time", "route_flights", "route_median")
    )
