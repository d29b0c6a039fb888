"""Fact tables pre-aggregated to the grains used by the reports.

Each aggregation combines rows map-side, so skewed keys such as a hub airport or a large state add
no more shuffle cost than any other key. Joins and window functions run after aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.operators.series import daily_change_or_null
from flightcase.schemas import COUNTY_KEY

STATE_DAY = ["date", "state_id"]


def count_state_departures(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per date and origin state."""
    origin = F.col("origin_state_id").alias("state_id")
    return flights.groupBy("date", origin).agg(F.count("*").alias("flights"))


def sum_state_cases(cases: DataFrame) -> DataFrame:
    """Sum cumulative ``cases`` per date and state, including duplicate records."""
    return cases.groupBy(*STATE_DAY).agg(F.sum("cases").alias("cases"))


def compute_daily_new_cases(cases: DataFrame) -> DataFrame:
    """Compute ``new_cases`` per date and state where that day and the previous one have records."""
    change = daily_change_or_null("cases", ["state_id"]).alias("new_cases")
    return (
        sum_state_cases(cases)
        .select(*STATE_DAY, change)
        .where(F.isnotnull("new_cases"))
    )


def aggregate_by_state_day(flights: DataFrame, cases: DataFrame) -> DataFrame:
    """Return ``flights`` and cumulative ``cases`` per state-day; null where a table has no rows."""
    return count_state_departures(flights).join(
        sum_state_cases(cases), STATE_DAY, "full"
    )


def latest_county_daily_totals(cases: DataFrame) -> DataFrame:
    """Deduplicate ``cases`` and ``deaths`` per county and date, keeping the last loaded record."""
    return cases.groupBy(*COUNTY_KEY, "date").agg(
        F.max_by("cases", "record_id").alias("cases"),
        F.max_by("deaths", "record_id").alias("deaths"),
    )


def county_period_end_totals(cases: DataFrame, period: Column) -> DataFrame:
    """Return ``cases`` and ``deaths`` from the latest record for each county and period."""
    latest_record = F.max(F.struct("date", "record_id", "cases", "deaths"))
    return cases.groupBy(*COUNTY_KEY, period).agg(
        latest_record["cases"].alias("cases"), latest_record["deaths"].alias("deaths")
    )
