"""Key integrity and coverage audits for the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.aggregates import arg_max, total
from flightcase.functions.text import match_key
from flightcase.operators.series import date_ordered_window
from flightcase.operators.stacking import explode_records, union_all
from flightcase.plans.reports.grains import (
    latest_county_daily_totals,
    aggregate_by_state_day,
)
from flightcase.schemas import (
    CASE_KEY,
    COUNTY_KEY,
    FLIGHT_KEY,
    FLIGHT_ROLES,
    STAR_TABLES,
    id_column,
)
from flightcase.sources.tables import TableSource, read_table

# Foreign key columns of each fact table, mapped to the dimensions they reference.
FOREIGN_KEYS = {
    "fact_flight": {role.id_column: role.code_list.table for role in FLIGHT_ROLES},
    "fact_case": {"state_id": "dim_state", "county_id": "dim_county"},
}

NATURAL_KEYS = {
    "dim_airline": ("code",),
    "dim_airport": ("code",),
    "dim_state": ("code",),
    "dim_county": ("name",),
    "fact_flight": FLIGHT_KEY,
    "fact_case": CASE_KEY,
}


def count_orphans(fact_df: DataFrame, parent_ids: dict[str, DataFrame]) -> DataFrame:
    """Count total rows, orphan rows and distinct orphan ids for each foreign key column.

    ``parent_ids`` maps each column to a single-column DataFrame of unique ids. The fact table is
    scanned once and aggregated to counts per id before any join.
    """
    indexed_columns = list(enumerate(parent_ids))
    grouped_keys = fact_df.select(
        F.posexplode(F.array(*parent_ids)).alias("slot", "id")
    ).groupBy("slot", "id")
    parent_keys_df = union_all(
        parent_ids[column]
        .toDF("id")
        .withColumns({"slot": F.lit(index), "is_known": F.lit(True)})
        for index, column in indexed_columns
    )
    is_orphan = F.col("is_known").isNull()
    orphan_counts_df = (
        grouped_keys.count()
        .join(parent_keys_df, ["slot", "id"], "left")
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )
    fk_columns_df = fact_df.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {"slot": F.lit(index), "column_name": F.lit(column)}
            for index, column in indexed_columns
        )
    )
    return fk_columns_df.join(orphan_counts_df, "slot", "left").drop("slot").fillna(0)


def count_duplicate_keys(
    df: DataFrame, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Return a single row of uniqueness statistics for ``key_columns``."""
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            total("count").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
            F.zeroifnull(F.max("count")).alias("most_copies"),
        )
    )


def audit_foreign_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the orphans for each of the seven foreign keys.

    ``orphan_rows`` counts fact rows with no matching dimension row, and ``orphan_ids`` counts their
    distinct ids. Reports that include a dimension name exclude those rows.
    """

    def audit_table(table: str) -> DataFrame:
        parent_ids = {
            column: read_table(spark, data, parent).select(id_column(parent))
            for column, parent in FOREIGN_KEYS[table].items()
        }
        orphan_counts_df = count_orphans(read_table(spark, data, table), parent_ids)
        return orphan_counts_df.select(F.lit(table).alias("table_name"), "*")

    return union_all(map(audit_table, FOREIGN_KEYS))


def audit_primary_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check each of the six tables for duplicate surrogate and natural keys.

    Returns two rows per table, even if there are no duplicates. String keys are compared case- and
    accent-insensitively, as they are during loading.
    """
    audits = []
    for table, column_types in STAR_TABLES.items():
        df = read_table(spark, data, table)
        natural_key = [
            (
                match_key(column).alias(column)
                if column_types[column] == "string"
                else column
            )
            for column in NATURAL_KEYS[table]
        ]
        for key_kind, key_columns in {
            "id": [id_column(table)],
            "natural": natural_key,
        }.items():
            labels = F.lit(table).alias("table_name"), F.lit(key_kind).alias("key_kind")
            audits.append(count_duplicate_keys(df, key_columns).select(*labels, "*"))
    return union_all(audits)


def audit_airport_states(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find flights whose state differs from the airport's most frequent state.

    The airport dimension has no state column, so these flights are reported under the wrong state
    without violating a foreign key. Returns one row per airport and mismatched state, with
    departure and arrival counts.
    """
    endpoints = explode_records(
        {
            "airport_id": F.col(f"{endpoint}_airport_id"),
            "state_id": F.col(f"{endpoint}_state_id"),
            "is_origin": F.lit(endpoint == "origin"),
        }
        for endpoint in ("origin", "destination")
    )
    most_frequent_state = arg_max("state_id", "movements").over(
        Window.partitionBy("airport_id")
    )
    return (
        read_table(spark, data, "fact_flight")
        .select(endpoints)
        .groupBy("airport_id", "state_id")
        .agg(
            F.count("*").alias("movements"), F.count_if("is_origin").alias("departures")
        )
        .withColumn("arrivals", F.col("movements") - F.col("departures"))
        .withColumn("usual_state_id", most_frequent_state)
        .where(F.col("state_id") != F.col("usual_state_id"))
        .drop("movements")
    )


def repeated_flights(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find duplicate flights; ``versions`` above 1 means the duplicates have conflicting values.

    Returns one row per duplicated ``FLIGHT_KEY``. A version is a distinct combination of all
    columns except the id.
    """
    flights_df = read_table(spark, data, "fact_flight")
    versions_df = flights_df.groupBy(*flights_df.drop("flight_id").columns).agg(
        F.count("*").alias("copies"),
        F.min("flight_id").alias("first_id"),
        F.max("flight_id").alias("last_id"),
    )
    return (
        versions_df.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first_id").alias("first_flight_id"),
            F.max("last_id").alias("last_flight_id"),
        )
        .where(F.col("copies") > 1)
    )


def case_reporting_gaps(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find date gaps in each county's case records, which distort daily deltas.

    Returns one row per gap between consecutive records, with the case counts before and after it.
    Dates before a county's first record or after its last do not count as gaps.
    """
    county_window = date_ordered_window(COUNTY_KEY)
    previous_date = F.lag("date").over(county_window)
    return (
        latest_county_daily_totals(read_table(spark, data, "fact_case"))
        .select(
            *COUNTY_KEY,
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", previous_date) - 1).alias("missing_days"),
            F.lag("cases").over(county_window).alias("cases_before"),
            F.col("cases").alias("cases_after"),
        )
        .where(F.col("missing_days") > 0)
    )


def state_day_coverage(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare the date coverage of departures and case records for each state.

    The main report omits days with only cases, and shows 0 new cases on days with only flights.
    States missing from either the dimension or the fact tables are also included here.
    """
    has_flights = F.isnotnull("flights")
    has_cases = F.isnotnull("cases")
    state_days_df = aggregate_by_state_day(
        read_table(spark, data, "fact_flight"), read_table(spark, data, "fact_case")
    )
    coverage_df = state_days_df.groupBy("state_id").agg(
        F.count_if(has_flights & has_cases).alias("days_with_both"),
        F.count_if(~has_cases).alias("days_flights_only"),
        F.count_if(~has_flights).alias("days_cases_only"),
        F.sum(F.when(~has_cases, F.col("flights"))).alias("flights_without_cases"),
    )
    states_df = read_table(spark, data, "dim_state").select("state_id", "name")
    return states_df.join(coverage_df, "state_id", "full").fillna(0)
