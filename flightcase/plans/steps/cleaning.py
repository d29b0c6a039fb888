"""Steps that select and cast the columns of staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.fields import (
    parse_date,
    parse_flag,
    parse_integer,
    is_date,
    is_number,
)
from flightcase.operators.stacking import union_all
from flightcase.plans.loading.flights import duplicate_flag
from flightcase.plans.loading.profiles import PROFILES
from flightcase.plans.loading.rules import CASE_RULES, FLIGHT_RULES, well_formed
from flightcase.schemas import CODE_LISTS, KEPT_CASE_FIELDS, KEPT_FLIGHT_FIELDS
from flightcase.sources.tables import TableSource, read_table


def project_columns(spark: SparkSession, data: TableSource) -> DataFrame:
    """Select the twelve flight fields and five case fields that a load retains.

    ``source`` identifies each row's input. Columns from the other input are null.
    """
    return union_all(
        read_table(spark, data, f"raw_{name}").select(
            F.lit(name).alias("source"), "line_id", *cols
        )
        for name, cols in {
            "flights": KEPT_FLIGHT_FIELDS,
            "cases": KEPT_CASE_FIELDS,
        }.items()
    )


def rename_columns(spark: SparkSession, data: TableSource) -> DataFrame:
    """Union the three staged code lists and rename columns to match the dimension tables."""
    return union_all(
        read_table(spark, data, codes.staged_table).withColumn(
            "dimension", F.lit(codes.name)
        )
        for codes in CODE_LISTS
    ).withColumnRenamed("description", "name")


def flag_from_code(spark: SparkSession, data: TableSource) -> DataFrame:
    """Derive one duplicate flag per load profile from each flight row's ``dup`` code."""
    flags = (
        duplicate_flag(profile).alias(f"{name}_duplicate")
        for name, profile in PROFILES.items()
    )
    return read_table(spark, data, "raw_flights").select("line_id", "dup", *flags)


def blank_to_null(spark: SparkSession, data: TableSource) -> DataFrame:
    """Parse air time and distance from well-formed flight rows, converting blanks to null."""
    valid_flights = well_formed(read_table(spark, data, "raw_flights"), FLIGHT_RULES)
    measures = (parse_integer(field).alias(field) for field in ("air_time", "distance"))
    return valid_flights.select("line_id", *measures)


def blank_to_zero(spark: SparkSession, data: TableSource) -> DataFrame:
    """Parse case and death counts from well-formed case rows, converting blanks to 0."""
    valid_cases = well_formed(read_table(spark, data, "raw_cases"), CASE_RULES)
    counts = (
        parse_integer(field, blank=0).alias(field) for field in ("cases", "deaths")
    )
    return valid_cases.select("line_id", *counts)


def cast_text_to_date(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each flight row's raw date string and parsed date (null if invalid)."""
    date = F.when(is_date("fl_date"), parse_date("fl_date")).alias("date")
    return read_table(spark, data, "raw_flights").select("line_id", "fl_date", date)


def cast_text_to_int(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each flight row's raw distance string and integer miles (null if not numeric)."""
    miles = F.when(is_number("distance"), parse_integer("distance")).alias("miles")
    return read_table(spark, data, "raw_flights").select("line_id", "distance", miles)


def cast_text_to_bool(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each flight row's raw cancellation string and boolean flag (null if not numeric)."""
    flag = F.when(is_number("cancelled"), parse_flag("cancelled")).alias("is_cancelled")
    return read_table(spark, data, "raw_flights").select("line_id", "cancelled", flag)
