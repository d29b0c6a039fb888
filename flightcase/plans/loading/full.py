"""Full load: overwrite the warehouse with a complete delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import total
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.plans.loading.cases import draft_cases, draft_counties, rejected_cases
from flightcase.plans.loading.dimensions import Dimensions, build_code_dimension
from flightcase.plans.loading.flights import draft_flights, rejected_flights
from flightcase.plans.loading.profiles import BULK, STRICT, LoadProfile
from flightcase.plans.loading.rules import PASSED
from flightcase.plans.loading.screening import (
    RAGGED,
    rejection_counts,
    require_no_rejections,
)
from flightcase.plans.reports.daily import departures_and_new_cases
from flightcase.plans.reports.grains import sum_state_cases, count_state_departures
from flightcase.schemas import CODE_LISTS, RECONCILIATION_CONTROLS, STAR_TABLES, STATES
from flightcase.session import map_concurrently, run_concurrently, small_splits
from flightcase.sources.delivery import Delivery, Inputs
from flightcase.sources.tables import PendingWrite, TableSource
from flightcase.sources.warehouse import Warehouse
from flightcase.workspace import scratch_folder


def load_folder(
    warehouse: Warehouse,
    inputs: Inputs,
    profile: LoadProfile = BULK,
    fail_on_rejection: bool = False,
) -> None:
    """Overwrite the warehouse from CSV files, given a delivery folder or per-input paths."""
    with Delivery.from_csv(warehouse.spark, inputs).staged() as delivery:
        load_delivery(warehouse, delivery, profile, fail_on_rejection)


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    profile: LoadProfile = BULK,
    fail_on_rejection: bool = False,
) -> None:
    """Overwrite the warehouse tables with a delivery, quarantining invalid rows.

    Dimensions are staged first, then facts, and all tables are published in a single commit, so a
    failed load leaves the previous one intact. With ``fail_on_rejection``, any rejected row aborts
    the load before anything is written.
    """
    code_dimensions = map_concurrently(
        warehouse.spark,
        lambda codes: build_code_dimension(delivery.lookup(codes), codes),
        CODE_LISTS,
    )
    flights, cases = delivery.flights, delivery.cases
    if fail_on_rejection:
        for rejected_df in _prevalidate_delivery(delivery, code_dimensions).values():
            require_no_rejections(rejected_df)

    if profile.whole_files:
        # Rejected files leave some tasks with nothing to write; small input splits reduce the skew.
        with small_splits(warehouse.spark):
            quarantine = _write_drafts(
                warehouse, _prevalidate_delivery(delivery, code_dimensions)
            )
            flights = _exclude_rejected_files(flights, quarantine["rejected_flights"])
            cases = _exclude_rejected_files(cases, quarantine["rejected_cases"])
            star_writes, _ = _draft_star(
                warehouse, code_dimensions, flights, cases, profile
            )
    else:
        star_writes, rejected = _draft_star(
            warehouse, code_dimensions, flights, cases, profile
        )
        quarantine = _write_drafts(
            warehouse, rejected | {"rejected_codes": delivery.rejected_codes}
        )

    with warehouse.transaction():
        for pending_write in (*star_writes, *quarantine.values()):
            pending_write.start_over()


def table_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, rejection counts and total distance or cases for each star table."""
    metrics = ("row_count", "malformed_lines", "unmatched_lines", "measure_sum")

    def summarise_table(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        if table_name not in RECONCILIATION_CONTROLS:
            return df.agg(F.count("*").alias("row_count"))
        quarantine_table, measure = RECONCILIATION_CONTROLS[table_name]
        totals_df = df.agg(
            F.count("*").alias("row_count"), F.sum(measure).alias("measure_sum")
        )
        return union_all(
            [totals_df, warehouse.read(quarantine_table).agg(*rejection_counts())]
        )

    summaries_df = union_all(
        summarise_table(name).withColumn("table_name", F.lit(name))
        for name in STAR_TABLES
    )
    return summaries_df.groupBy("table_name").agg(
        *(total(metric).alias(metric) for metric in metrics)
    )


def file_summary(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Return the line count, rejection counts and load status for each file of a strict load."""

    def summarise_source(source: str, source_df: DataFrame) -> DataFrame:
        quarantine_df = warehouse.read(f"rejected_{source}")
        rejection_counts_df = quarantine_df.groupBy("file_name").agg(
            *rejection_counts()
        )
        is_valid = F.col("malformed_lines").isNull()
        return (
            source_df.groupBy("file_name")
            .agg(F.count("*").alias("line_count"))
            .join(rejection_counts_df, "file_name", "left")
            .select(
                F.lit(source).alias("source"),
                "*",
                F.when(is_valid, "loaded").otherwise("refused").alias("status"),
                F.when(is_valid, F.col("line_count")).alias("rows_loaded"),
            )
            .fillna(0)
        )

    return union_all(
        [
            summarise_source("flights", delivery.flights),
            summarise_source("cases", delivery.cases),
        ]
    )


def load_warehouse_bulk(spark: SparkSession, data: TableSource) -> DataFrame:
    """Bulk-load the staged delivery via CSV files and summarise each written table.

    Malformed rows and rows with unknown codes are quarantined, duplicate lookup codes fan out the
    matching rows, and blank measures are stored as 0.
    """
    warehouse = Warehouse.scratch(spark)
    with scratch_folder(spark, "delivery") as input_dir:
        load_folder(
            warehouse, Delivery.from_tables(spark, data).write_csv(input_dir), BULK
        )
    return table_summary(warehouse)


def load_warehouse_strict(spark: SparkSession, data: TableSource) -> DataFrame:
    """Load the staged delivery with file-level validation and return a per-file summary.

    Any malformed or unmatched row is quarantined and causes its entire file to be rejected.
    Duplicate lookup codes resolve to the first match, and blank air times and distances stay null.
    """
    warehouse = Warehouse.scratch(spark)
    delivery = Delivery.from_tables(spark, data)
    load_delivery(warehouse, delivery, STRICT)
    return file_summary(warehouse, delivery)


def load_and_report(spark: SparkSession, data: TableSource) -> DataFrame:
    """Create and bulk-load a warehouse, then write daily departures and new cases by state."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    warehouse.create()
    load_delivery(warehouse, Delivery.from_tables(spark, data), BULK)
    flights, cases, states = (
        spark.table(warehouse.catalog_name(name))
        for name in ("fact_flight", "fact_case", "dim_state")
    )
    report = departures_and_new_cases(
        count_state_departures(flights), sum_state_cases(cases), states
    )
    path = f"{warehouse.location}/reports/flights_and_new_cases"
    report.orderBy("date", "state_id").write.parquet(path)
    return spark.read.schema(report.schema).parquet(path).orderBy("date", "state_id")


def _prevalidate_delivery(
    delivery: Delivery, listed: Dimensions
) -> dict[str, DataFrame]:
    """Validate the delivery without loading it and return rejected rows by quarantine table."""
    return {
        "rejected_codes": delivery.rejected_codes.withColumn("reason", F.lit(RAGGED)),
        "rejected_flights": rejected_flights(delivery.flights, listed),
        "rejected_cases": rejected_cases(delivery.cases, listed[STATES]),
    }


def _draft_star(
    warehouse: Warehouse,
    listed: Dimensions,
    flights: DataFrame,
    cases: DataFrame,
    profile: LoadProfile,
) -> tuple[list[PendingWrite], dict[str, DataFrame]]:
    """Stage the four dimensions, then the two facts; return pending writes and rejected rows."""
    code_writes, county_write = run_concurrently(
        warehouse.spark,
        lambda: _write_drafts(
            warehouse, {codes.table: df for codes, df in listed.items()}
        ),
        lambda: draft_counties(warehouse, cases),
    )
    dimensions = {codes: code_writes[codes.table].rows for codes in CODE_LISTS}
    (flight_write, rejected_flights_df), (case_write, rejected_cases_df) = (
        run_concurrently(
            warehouse.spark,
            lambda: draft_flights(warehouse, flights, dimensions, profile),
            lambda: draft_cases(
                warehouse, cases, dimensions[STATES], county_write.rows, profile
            ),
        )
    )
    rejected = {
        "rejected_flights": rejected_flights_df,
        "rejected_cases": rejected_cases_df,
    }
    return [*code_writes.values(), county_write, flight_write, case_write], rejected


def _write_drafts(
    warehouse: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, PendingWrite]:
    return map_concurrently(
        warehouse.spark, lambda name: warehouse.draft(name, tables[name]), tables
    )


def _exclude_rejected_files(df: DataFrame, quarantine: PendingWrite) -> DataFrame:
    """Drop rows from rejected files; mark remaining rows with a non-null file name as validated."""
    rejected_files_df = prepare_lookup(quarantine.rows.select("file_name").distinct())
    filtered_df = df.join(rejected_files_df, "file_name", "left_anti")
    return filtered_df.withColumn(PASSED, F.isnotnull("file_name"))
