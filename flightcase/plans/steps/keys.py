"""Steps that resolve codes and names to surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.operators.lookup import (
    every_match,
    first_match,
    deduplicate_names,
    look_up,
    match_counts,
    rows_matching,
)
from flightcase.operators.numbering import get_max_id, number_rows
from flightcase.plans.loading.cases import with_county_id
from flightcase.plans.loading.dimensions import read_stored_dimensions
from flightcase.plans.loading.flights import with_foreign_keys
from flightcase.plans.loading.profiles import BULK
from flightcase.plans.loading.rules import CASE_RULES, well_formed
from flightcase.plans.maintenance.dimensions import add_counties
from flightcase.schemas import COUNTY_KEY, FLIGHT_ROLES
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse


def filter_equals(
    spark: SparkSession, data: TableSource, code: str | None = None
) -> DataFrame:
    """Filter ``dim_airport`` by ``code``, defaulting to the code with the lowest airport id."""
    airports = read_table(spark, data, "dim_airport")
    if code is None:
        code = airports.agg(F.min_by("code", "airport_id")).first()[0]
    return rows_matching(airports, "code", code)


def lookup_by_code(spark: SparkSession, data: TableSource) -> DataFrame:
    """Look up each staged flight's airline id by carrier code, dropping unmatched rows."""
    airlines = first_match(read_table(spark, data, "dim_airline"), "code", "airline_id")
    raw_flights = read_table(spark, data, "raw_flights").select(
        "line_id", "mkt_carrier"
    )
    return look_up(raw_flights, "mkt_carrier", airlines, "airline_id")


def lookup_by_name(spark: SparkSession, data: TableSource) -> DataFrame:
    """Look up each staged case row's state and county ids by name, dropping unmatched rows."""
    states = first_match(read_table(spark, data, "dim_state"), "name", "state_id")
    cases = look_up(read_table(spark, data, "raw_cases"), "state", states, "state_id")
    counties = read_table(spark, data, "dim_county")
    return with_county_id(cases, counties).select("line_id", *COUNTY_KEY)


def lookup_first_match(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the match count and first matching airport id for each known flight origin code."""
    airports = read_table(spark, data, "dim_airport")
    origins = read_table(spark, data, "raw_flights").select("origin").distinct()
    with_counts = look_up(origins, "origin", match_counts(airports, "code"), "matches")
    return look_up(
        with_counts, "origin", first_match(airports, "code", "airport_id"), "airport_id"
    )


def star_join_roles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Resolve each staged flight's five codes to every matching combination of dimension ids."""
    raw_flights = read_table(spark, data, "raw_flights")
    resolved_flights = with_foreign_keys(
        raw_flights, read_stored_dimensions(spark, data), BULK
    )
    return resolved_flights.select(
        "line_id", *(role.id_column for role in FLIGHT_ROLES)
    )


def collated_equality(spark: SparkSession, data: TableSource) -> DataFrame:
    """Join each state spelling in the staged cases to all states that match under the collation."""
    states = every_match(read_table(spark, data, "dim_state"), "name", "state_id")
    spellings = read_table(spark, data, "raw_cases").groupBy("state")
    return look_up(
        spellings.agg(F.count("*").alias("line_count")), "state", states, "state_id"
    )


def distinct_values(spark: SparkSession, data: TableSource) -> DataFrame:
    """Deduplicate county names in the staged cases, keeping the first spelling of each."""
    return deduplicate_names(read_table(spark, data, "raw_cases"), "county", "line_id")


def dimension_get_or_create(spark: SparkSession, data: TableSource) -> DataFrame:
    """Look up each well-formed case row's county id, creating ids for new county names."""
    valid_cases = well_formed(read_table(spark, data, "raw_cases"), CASE_RULES)
    counties = add_counties(Warehouse.copy_of(spark, data, ["dim_county"]), valid_cases)
    return with_county_id(valid_cases, counties).select("line_id", "county_id")


def assign_surrogate_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Assign consecutive record ids to staged cases in line order, after the highest stored id."""
    max_id = get_max_id(read_table(spark, data, "fact_case"), "record_id")
    raw_cases = read_table(spark, data, "raw_cases").select("line_id")
    return number_rows(raw_cases, "line_id", "record_id", after=max_id)
