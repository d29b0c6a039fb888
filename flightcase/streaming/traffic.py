"""Streaming traffic metrics. State is stored per day or per session, never per flight."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightcase.functions.aggregates import total
from flightcase.functions.flights import (
    normalized_tail_number,
    was_flown_by_known_aircraft,
)
from flightcase.operators.stacking import union_all
from flightcase.plans.reports.daily import departures_and_new_cases
from flightcase.plans.reports.grains import STATE_DAY
from flightcase.sources.tables import Table, TableSource, read_table
from flightcase.streaming.replay import replay
from flightcase.streaming.sinks import batch_label, build_upsert_writer

STATE_DEPARTURES_SCHEMA = "date date, state_id bigint, name string, number_of_flights bigint, cancelled_flights bigint"
STATE_TOTALS_SCHEMA = "date date, state_id bigint, flights bigint, cases bigint"
MAIN_REPORT_SCHEMA = "date date, state_id bigint, state string, number_of_flights bigint, number_of_new_cases bigint"
AIRPORT_DAYS_SCHEMA = (
    "origin_airport_id bigint, date date, departures bigint, cancelled_flights bigint"
)
SERVICE_SESSIONS_SCHEMA = (
    "tail_number string, first_date date, last_date date, flights bigint, miles bigint"
)

WINDOW_DAYS = 7
# Flights up to this many days apart belong to the same session.
SESSION_GAP_DAYS = 7


def build_state_departures_writer(
    flights_df: DataFrame, states_df: DataFrame, counts_table: Table
) -> DataStreamWriter:
    """Maintain daily departure and cancellation counts for each known state."""
    daily_df = (
        flights_df.withColumnRenamed("origin_state_id", "state_id")
        .groupBy(*STATE_DAY)
        .agg(
            F.count("*").alias("number_of_flights"),
            F.count_if("cancelled").alias("cancelled_flights"),
        )
    )
    return build_upsert_writer(
        daily_df.join(states_df.select("state_id", "name"), "state_id"),
        counts_table,
        STATE_DAY,
    )


def build_main_report_writer(
    flights_df: DataFrame,
    cases_df: DataFrame,
    states_df: DataFrame,
    totals_table: Table,
    report_table: Table,
) -> DataStreamWriter:
    """Maintain the report of departures and new cases from two streams.

    The streams are unioned and aggregated, as a stream-stream join would hold every row in state.
    The report is derived from ``totals_table``, so a late record corrects its own day and the next.
    """
    departures_df = flights_df.select(
        "date", F.col("origin_state_id").alias("state_id"), F.lit(1).alias("flights")
    )
    daily_df = (
        union_all([departures_df, cases_df.select(*STATE_DAY, "cases")])
        .groupBy(*STATE_DAY)
        .agg(F.sum("flights").alias("flights"), F.sum("cases").alias("cases"))
    )

    def refresh_report() -> None:
        totals_df = totals_table.read()
        flight_totals_df, case_totals_df = (
            totals_df.where(F.isnotnull(column)) for column in ("flights", "cases")
        )
        report_table.roll_over(
            departures_and_new_cases(flight_totals_df, case_totals_df, states_df)
        )

    return build_upsert_writer(
        daily_df, totals_table, STATE_DAY, afterwards=refresh_report
    )


def build_airport_counts_writer(
    flights_df: DataFrame, counts_table: Table
) -> DataStreamWriter:
    """Maintain the daily counts per airport that feed ``aggregate_sliding_windows``.

    Each flight updates one daily row instead of the seven windows that contain it.
    """
    keys = ["origin_airport_id", "date"]
    daily_df = flights_df.groupBy(*keys).agg(
        F.count("*").alias("departures"),
        F.count_if("cancelled").alias("cancelled_flights"),
    )
    return build_upsert_writer(daily_df, counts_table, keys)


def aggregate_sliding_windows(daily_df: DataFrame) -> DataFrame:
    """Sum each airport's daily counts over every seven-day window in which it has a flight."""
    window_start = F.date_sub("date", "offset")
    return (
        daily_df.withColumn("offset", F.explode(F.lit(list(range(WINDOW_DAYS)))))
        .groupBy(
            "origin_airport_id",
            window_start.alias("window_start"),
            F.date_add(window_start, WINDOW_DAYS - 1).alias("window_end"),
        )
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("departures", "cancelled_flights")
            )
        )
    )


def merge_service_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each aircraft's sessions that overlap or are at most ``SESSION_GAP_DAYS`` apart."""
    aircraft_window = Window.partitionBy("tail_number").orderBy("first_date")
    previous_end_date = F.max("last_date").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "follows_gap",
            F.datediff("first_date", previous_end_date) > SESSION_GAP_DAYS,
        )
        .withColumn("spell", F.count_if("follows_gap").over(aircraft_window))
        .groupBy("tail_number", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("flights").alias("flights"),
            F.sum("miles").alias("miles"),
        )
        .drop("spell")
    )


def build_service_sessions_writer(
    flights_df: DataFrame, sessions_table: Table
) -> DataStreamWriter:
    """Maintain each aircraft's service sessions; a late flight may extend one or merge two.

    The table is the only state. A batch cannot affect sessions that ended over a week before its
    earliest flight, so if the table is partitioned by ``last_date``, older months are skipped.
    """

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        if label in sessions_table.labels() or batch_df.isEmpty():
            return
        lookback_df = batch_df.select(
            F.date_sub("date", SESSION_GAP_DAYS).alias("last_date")
        )
        affected_folders = sessions_table.folders_since(lookback_df)
        daily_df = (
            batch_df.groupBy(
                normalized_tail_number(), F.col("date").alias("first_date")
            )
            .agg(F.count("*").alias("flights"), total("distance").alias("miles"))
            .withColumn("last_date", F.col("first_date"))
        )
        merged_df = merge_service_sessions(
            sessions_table.read_folders(affected_folders).unionByName(daily_df)
        )
        sessions_table.roll_over(merged_df, affected_folders, label)

    return flights_df.where(was_flown_by_known_aircraft()).writeStream.foreachBatch(
        update_sessions
    )


def stream_flights_by_state_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Maintain departure and cancellation counts per state and day as flights arrive."""
    counts_table = Table.scratch(spark, STATE_DEPARTURES_SCHEMA)
    states_df = read_table(spark, data, "dim_state")
    replay(
        lambda flights_df: build_state_departures_writer(
            flights_df, states_df, counts_table
        ),
        _read_flights(spark, data, "origin_state_id", "cancelled"),
    )
    return counts_table.read()


def stream_flights_and_new_cases(spark: SparkSession, data: TableSource) -> DataFrame:
    """Maintain the main report of departures and new cases per state and day from two streams."""
    totals_table = Table.scratch(spark, STATE_TOTALS_SCHEMA)
    report_table = Table.scratch(spark, MAIN_REPORT_SCHEMA)
    states_df = read_table(spark, data, "dim_state")
    replay(
        lambda flights_df, cases_df: build_main_report_writer(
            flights_df, cases_df, states_df, totals_table, report_table
        ),
        _read_flights(spark, data, "origin_state_id"),
        read_table(spark, data, "fact_case").select("record_id", *STATE_DAY, "cases"),
    )
    return report_table.read()


def stream_airport_seven_day_departures(
    spark: SparkSession, data: TableSource
) -> DataFrame:
    """Monitor each airport's departures and cancellations over sliding seven-day windows."""
    counts_table = Table.scratch(spark, AIRPORT_DAYS_SCHEMA)
    replay(
        lambda flights_df: build_airport_counts_writer(flights_df, counts_table),
        _read_flights(spark, data, "origin_airport_id", "cancelled"),
    )
    return aggregate_sliding_windows(counts_table.read())


def stream_aircraft_service_spells(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sessionize each aircraft's flights; a week or more of inactivity starts a new session."""
    sessions_table = Table.scratch(spark, SERVICE_SESSIONS_SCHEMA, dated_by="last_date")
    replay(
        lambda flights_df: build_service_sessions_writer(flights_df, sessions_table),
        _read_flights(spark, data, "tail_number", "cancelled", "distance"),
    )
    return sessions_table.read()


def _read_flights(spark: SparkSession, data: TableSource, *columns: str) -> DataFrame:
    return read_table(spark, data, "fact_flight").select("flight_id", "date", *columns)
