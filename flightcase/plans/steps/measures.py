"""Report steps applied to measures that the reports omit: deaths and arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import mean_to_four_decimals
from flightcase.operators.series import daily_change
from flightcase.plans.reports.grains import STATE_DAY
from flightcase.sources.tables import TableSource, read_table

_MONTHLY_ARRIVALS_AND_DEATHS_SQL = """
WITH arrivals AS (
    SELECT trunc(date, 'month') AS month, destination_state_id AS state_id, count(*) AS arrivals
    FROM {flights}
    GROUP BY ALL
),
tolls AS (
    WITH daily AS (SELECT date, state_id, sum(deaths) AS deaths FROM {cases} GROUP BY ALL)
    SELECT trunc(date, 'month') AS month, state_id, max_by(deaths, date) AS deaths
    FROM daily
    GROUP BY ALL
)
SELECT * FROM arrivals LEFT JOIN tolls USING (month, state_id)
"""


def group_sum(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sum cumulative deaths per date and state."""
    cases = read_table(spark, data, "fact_case")
    return cases.groupBy(*STATE_DAY).agg(F.sum("deaths").alias("deaths"))


def group_count_rows(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count arrivals per date and destination state."""
    destination = F.col("destination_state_id").alias("state_id")
    flights = read_table(spark, data, "fact_flight")
    return flights.groupBy("date", destination).agg(F.count("*").alias("arrivals"))


def group_count_column(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count flights with a non-null air time per airline."""
    flights = read_table(spark, data, "fact_flight")
    return flights.groupBy("airline_id").agg(F.count("air_time").alias("timed_flights"))


def group_with_dependent_columns(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count arrivals per airport id, then join the airport's code and name."""
    arrivals = (
        read_table(spark, data, "fact_flight")
        .groupBy(F.col("destination_airport_id").alias("airport_id"))
        .agg(F.count("*").alias("arrivals"))
    )
    return read_table(spark, data, "dim_airport").join(arrivals, "airport_id")


def global_avg(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the mean distance of all stored flights to four decimal places."""
    flights = read_table(spark, data, "fact_flight")
    return flights.agg(mean_to_four_decimals("distance").alias("average_distance"))


def global_sum(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sum the air time of all stored flights."""
    return read_table(spark, data, "fact_flight").agg(
        F.sum("air_time").alias("total_minutes")
    )


def join_dimension_labels(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate daily arrivals, then join state labels, dropping unmatched states."""
    states = read_table(spark, data, "dim_state")
    return group_count_rows(spark, data).join(states, "state_id")


def sort_multi_key(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sort the labelled daily arrivals by date and state id, then drop the id."""
    return join_dimension_labels(spark, data).orderBy(*STATE_DAY).drop("state_id")


def sort_by_measure_desc(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sort airports by descending arrival count, breaking ties by id."""
    return group_with_dependent_columns(spark, data).orderBy(
        F.desc("arrivals"), "airport_id"
    )


def date_sub_days(spark: SparkSession, data: TableSource) -> DataFrame:
    """Add the previous calendar date to each daily death total for day-over-day comparison."""
    return group_sum(spark, data).withColumn("previous_date", F.date_sub("date", 1))


def previous_day_self_join(spark: SparkSession, data: TableSource) -> DataFrame:
    """Self-join daily death totals to add each state's previous-day total (null if missing)."""
    previous = group_sum(spark, data).toDF(
        "previous_date", "state_id", "previous_deaths"
    )
    joined = date_sub_days(spark, data).join(
        previous, ["previous_date", "state_id"], "left"
    )
    return joined.select(*STATE_DAY, "deaths", "previous_deaths")


def subtract_measures(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute new deaths for state-days with a previous-day total; values may be negative."""
    new_deaths = F.col("deaths") - F.col("previous_deaths")
    joined = previous_day_self_join(spark, data).where(F.isnotnull("previous_deaths"))
    return joined.select(*STATE_DAY, new_deaths.alias("new_deaths"))


def cumulative_to_daily(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute new deaths per state-day in one scan; a day after a gap gets the cumulative total."""
    new_deaths = daily_change("deaths", ["state_id"]).alias("new_deaths")
    return group_sum(spark, data).select(*STATE_DAY, new_deaths)


def align_facts_left_join(spark: SparkSession, data: TableSource) -> DataFrame:
    """Left-join arrivals to new deaths by state and date, leaving missing death counts null."""
    deaths = cumulative_to_daily(spark, data)
    return group_count_rows(spark, data).join(deaths, STATE_DAY, "left")


def coalesce_default(spark: SparkSession, data: TableSource) -> DataFrame:
    """Left-join arrivals to new deaths by state and date, filling missing death counts with 0."""
    return align_facts_left_join(spark, data).fillna(0, "new_deaths")


def nested_cte(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute arrivals and the latest cumulative deaths per state and month using nested CTEs."""
    return spark.sql(
        _MONTHLY_ARRIVALS_AND_DEATHS_SQL,
        flights=read_table(spark, data, "fact_flight"),
        cases=read_table(spark, data, "fact_case"),
    )
