"""Daily state reports, ordered by date and state id.

All fact rows are counted, including cancelled flights and duplicates. States are keyed by id, so
states with the same name remain separate rows. States without a dimension row are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.operators.series import daily_change
from flightcase.plans.reports.grains import (
    STATE_DAY,
    sum_state_cases,
    count_state_departures,
)
from flightcase.sources.tables import TableSource, read_table


def departures_and_new_cases(
    departures: DataFrame, totals: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each state-day's departures to its new cases, defaulting to 0 without a case record.

    The totals are differenced before the join, because the previous day may have had no flights.
    """
    changes = totals.select(
        *STATE_DAY, daily_change("cases", ["state_id"]).alias("new_cases")
    )
    return (
        departures.join(changes, STATE_DAY, "left")
        .join(states, "state_id")
        .select(
            *STATE_DAY,
            F.col("name").alias("state"),
            F.col("flights").alias("number_of_flights"),
            F.zeroifnull("new_cases").alias("number_of_new_cases"),
        )
    )


def flights_and_new_cases(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build the main report: departures and newly reported cases per state and day.

    New cases are the state's total minus its total one calendar day earlier, so they can be
    negative. A state-day without departures has no row.
    """
    report = departures_and_new_cases(
        count_state_departures(read_table(spark, data, "fact_flight")),
        sum_state_cases(read_table(spark, data, "fact_case")),
        read_table(spark, data, "dim_state"),
    )
    return report.orderBy(*STATE_DAY).drop("state_id")


def cumulative_cases_by_state_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sum the cumulative county case counts per state and day."""
    totals = sum_state_cases(read_table(spark, data, "fact_case"))
    return _with_state_names(totals, read_table(spark, data, "dim_state"), "cases")


def new_cases_by_state_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute new cases per state and day, using the full total if the previous day is missing."""
    totals = sum_state_cases(read_table(spark, data, "fact_case"))
    changes = totals.withColumn("new_cases", daily_change("cases", ["state_id"]))
    return _with_state_names(changes, read_table(spark, data, "dim_state"), "new_cases")


def flights_by_state_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count departures per state and day."""
    departures = count_state_departures(read_table(spark, data, "fact_flight"))
    counts = departures.withColumnRenamed("flights", "number_of_flights")
    return _with_state_names(
        counts, read_table(spark, data, "dim_state"), "number_of_flights"
    )


def _with_state_names(
    state_days: DataFrame, states: DataFrame, measure: str
) -> DataFrame:
    return (
        state_days.join(states, "state_id")
        .orderBy(*STATE_DAY)
        .select("date", "name", measure)
    )
