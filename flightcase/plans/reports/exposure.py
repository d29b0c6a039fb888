"""Reports that relate air traffic to case trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import arg_max, total, has_multiple_values
from flightcase.functions.flights import was_flown
from flightcase.operators.series import (
    as_of_join,
    daily_change_or_null,
    trailing_days_window,
)
from flightcase.operators.sizing import prepare_lookup
from flightcase.plans.reports.grains import (
    STATE_DAY,
    compute_daily_new_cases,
    sum_state_cases,
    aggregate_by_state_day,
    count_state_departures,
)
from flightcase.sources.tables import TableSource, read_table

LAG_DAYS = [0, 7, 14, 21, 28]
OUTBREAK_CASES = 100
OUTBREAK_WINDOW_DAYS = 28


def seven_day_flights_and_cases(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute trailing seven-day moving averages of each state's departures and new cases.

    This smooths out day-of-week seasonality. New cases are null unless both the day and the
    previous day have records; ``known_days`` counts the non-null values in the window.
    """
    rolling_window = trailing_days_window(["state_id"], 7)
    state_days = aggregate_by_state_day(
        read_table(spark, data, "fact_flight"), read_table(spark, data, "fact_case")
    )
    return (
        state_days.join(
            read_table(spark, data, "dim_state").select("state_id"), "state_id"
        )
        .withColumn("new_cases", daily_change_or_null("cases", ["state_id"]))
        .select(
            "state_id",
            "date",
            (F.sum(F.zeroifnull("flights")).over(rolling_window) / 7).alias(
                "mean_flights"
            ),
            F.count("new_cases").over(rolling_window).cast("int").alias("known_days"),
            F.avg("new_cases").over(rolling_window).alias("mean_new_cases"),
        )
    )


def flights_cases_lag_correlation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Correlate each state's daily departures with its new cases zero to four weeks later.

    ``pairs`` counts the days with departures whose later new cases are known. Pearson's coefficient
    is null if either series is constant.
    """
    stddev_product = F.stddev_pop("flights") * F.stddev_pop("new_cases")
    # Spark's built-in corr() raises for a constant column in ANSI mode.
    raw_correlation = F.try_divide(F.covar_pop("flights", "new_cases"), stddev_product)
    correlation = F.least(F.greatest(raw_correlation, F.lit(-1.0)), F.lit(1.0))
    return (
        count_state_departures(read_table(spark, data, "fact_flight"))
        .join(read_table(spark, data, "dim_state").select("state_id"), "state_id")
        .withColumn("lag_days", F.explode(F.lit(LAG_DAYS)))
        .withColumn("date", F.date_add("date", "lag_days"))
        .join(compute_daily_new_cases(read_table(spark, data, "fact_case")), STATE_DAY)
        .groupBy("state_id", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            F.when(
                has_multiple_values("flights") & has_multiple_values("new_cases"),
                correlation,
            ).alias("correlation"),
        )
    )


def inbound_case_exposure(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute each state's daily arrivals, weighted by new cases in the origin states.

    Arrivals are operated interstate flights; null or negative new cases get a weight of 0.
    ``top_origin_state_id`` is the largest contributor, or null if the exposure is 0.
    """
    origin = F.col("origin_state_id")
    destination = F.col("destination_state_id")
    top_origin = F.when(F.sum("weight") > 0, arg_max("state_id", "weight"))
    return (
        read_table(spark, data, "fact_flight")
        .where(was_flown() & (origin != destination))
        .groupBy("date", origin.alias("state_id"), destination)
        .agg(F.count("*").alias("arrivals"))
        .join(
            compute_daily_new_cases(read_table(spark, data, "fact_case")),
            STATE_DAY,
            "left",
        )
        .withColumn("weight", F.col("arrivals") * F.greatest("new_cases", F.lit(0)))
        .groupBy("date", destination)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("weight").alias("exposure"),
            top_origin.alias("top_origin_state_id"),
        )
    )


def traffic_around_outbreak(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count each state's operated flights in the four weeks before and after it reached 100 cases.

    Only departures are counted, and the outbreak date belongs to the after period.
    ``traffic_ratio`` is ``flights_after / flights_before``, or null if ``flights_before`` is 0.
    """
    outbreaks = (
        sum_state_cases(read_table(spark, data, "fact_case"))
        .where(F.col("cases") >= OUTBREAK_CASES)
        .groupBy("state_id")
        .agg(F.min("date").alias("outbreak_date"))
        .join(read_table(spark, data, "dim_state"), "state_id")
    )
    departures = count_state_departures(
        read_table(spark, data, "fact_flight").where(was_flown())
    )
    period_index = F.floor(F.datediff("date", "outbreak_date") / OUTBREAK_WINDOW_DAYS)
    return (
        outbreaks.join(departures, "state_id", "left")
        .groupBy("state_id", "name", "outbreak_date")
        .agg(
            total(F.when(period_index == -1, F.col("flights"))).alias("flights_before"),
            total(F.when(period_index == 0, F.col("flights"))).alias("flights_after"),
        )
        .withColumn("traffic_ratio", F.try_divide("flights_after", "flights_before"))
    )


def flights_with_latest_case_total(spark: SparkSession, data: TableSource) -> DataFrame:
    """Enrich each flight with its origin and destination states' case totals as of its date.

    The as-of join runs on distinct state-days, and flights use the result as a lookup table.
    """
    flights = read_table(spark, data, "fact_flight")
    endpoint_state = F.explode(F.array("origin_state_id", "destination_state_id"))
    lookup_keys = flights.select("date", endpoint_state.alias("state_id")).distinct()
    totals = sum_state_cases(read_table(spark, data, "fact_case"))
    latest_totals = prepare_lookup(as_of_join(lookup_keys, totals, ["state_id"]))
    added_cols = []
    for endpoint in ("origin", "destination"):
        renames = {
            "as_of_date": f"{endpoint}_report_date",
            "cases": f"{endpoint}_cases",
        }
        lookup = latest_totals.withColumnsRenamed(
            {"state_id": f"{endpoint}_state_id"} | renames
        )
        flights = flights.join(lookup, ["date", f"{endpoint}_state_id"], "left")
        added_cols += renames.values()
    return flights.select("flight_id", "date", *added_cols)
