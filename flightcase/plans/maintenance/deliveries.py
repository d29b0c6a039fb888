"""Ingest a CSV delivery into a populated warehouse. A delivery may omit some inputs.

Each job commits all its tables atomically, so a failure midway leaves them unchanged.
"""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import total
from flightcase.operators.stacking import union_all
from flightcase.plans.loading.flights import FlightAppender
from flightcase.plans.loading.scans import restore_files
from flightcase.plans.loading.screening import RAGGED
from flightcase.plans.maintenance.cases import append_cases, merge_cases
from flightcase.plans.maintenance.dimensions import (
    add_all_codes,
    insert_all_codes,
    upsert_codes,
)
from flightcase.plans.maintenance.flights import merge_flights
from flightcase.schemas import CODE_LISTS, RECONCILIATION_CONTROLS, STAR_TABLES, STATES
from flightcase.session import map_concurrently, run_concurrently
from flightcase.sources.csv_reader import CsvFiles
from flightcase.sources.delivery import Delivery, Inputs, find_inputs
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse

# Regex matching the archived file paths of each input.
_ARCHIVED_INPUTS = {
    "airlines": "lookups/airlines",
    "airports": "lookups/airports",
    "states": "lookups/states",
    "flights": "flights/[^/]*$",
    "cases": "cases/",
}


def stage_folder(warehouse: Warehouse, inputs: Inputs) -> None:
    """Stage the delivery in the ``raw_*`` tables and ``drop_lines`` without loading it.

    The staged data can then be audited, or used for a dry run of the load and merge queries.
    """
    spark = warehouse.spark
    files_by_input = find_inputs(spark, inputs, partial=True)
    members = []
    for name, files in files_by_input.items():
        folder = name if name in ("flights", "cases") else "lookups"
        for file in files.members:
            members.append(
                replace(file, number=len(members), name=f"{folder}/{file.name}")
            )
    lines = CsvFiles(spark, members).lines()
    archive = lines.selectExpr("line_id", "file_name AS file_path", "line AS line_text")
    tables = Delivery.from_csv(spark, files_by_input).tables | {"drop_lines": archive}
    with warehouse.transaction():
        map_concurrently(
            spark, lambda name: warehouse.replace(name, tables[name]), tables
        )


def append_folder(
    warehouse: Warehouse, inputs: Inputs, name: str, repeat_codes: bool = False
) -> Delivery:
    """Add new codes, then append all flights and case records. Idempotent per ``name``.

    With ``repeat_codes``, every code list row is inserted, even if its code already exists. Facts
    reference the lowest matching ids either way. Returns the parsed delivery.
    """
    delivery = Delivery.from_csv(warehouse.spark, inputs, partial=True)
    if name in warehouse.table("fact_flight").labels():
        return delivery
    with warehouse.transaction():
        dimensions = (insert_all_codes if repeat_codes else add_all_codes)(
            warehouse, delivery
        )
        run_concurrently(
            warehouse.spark,
            lambda: FlightAppender(warehouse, dimensions).append(
                delivery.flights, name
            ),
            lambda: append_cases(warehouse, delivery.cases, dimensions[STATES], name),
            lambda: warehouse.append("rejected_codes", delivery.rejected_codes, name),
        )
    return delivery


def merge_folder(warehouse: Warehouse, inputs: Inputs) -> None:
    """Upsert the code lists, flights and case records. The operation is idempotent."""
    spark = warehouse.spark
    delivery = Delivery.from_csv(spark, inputs, partial=True)
    with warehouse.transaction():
        dimensions = map_concurrently(
            spark,
            lambda codes: upsert_codes(warehouse, codes, delivery.lookup(codes)),
            CODE_LISTS,
        )
        warehouse.append_missing("rejected_codes", delivery.rejected_codes)
        if not delivery.flights.isEmpty():
            merge_flights(warehouse, delivery.flights, dimensions)
        if not delivery.cases.isEmpty():
            merge_cases(warehouse, delivery.cases, dimensions[STATES], all_months=False)


def load_named_files(spark: SparkSession, data: TableSource) -> DataFrame:
    """Append the archived files to a copy of the warehouse and reconcile line counts per file.

    Each line is classified as ragged, malformed, unmatched or added. ``measure_sum`` is the total
    distance or cases of the added rows.
    """
    warehouse, restored_files = run_concurrently(
        spark,
        lambda: Warehouse.copy_of(spark, data, STAR_TABLES),
        lambda: restore_files(read_table(spark, data, "drop_lines")),
    )

    def filter_files(pattern: str) -> CsvFiles:
        return restored_files.where(lambda file: re.match(pattern, file.name))

    inputs = {name: filter_files(pattern) for name, pattern in _ARCHIVED_INPUTS.items()}
    delivery = append_folder(warehouse, inputs, "dropped files", repeat_codes=True)

    listings = [
        files.listing().withColumn("input", F.lit(name))
        for name, files in inputs.items()
    ]
    aliases = {"ragged": "ragged_lines", "malformed": "malformed_lines"}
    aliases |= {"unmatched": "unmatched_lines", "added": "rows_added"}
    return (
        union_all([*listings, _line_outcomes(warehouse, delivery)])
        .groupBy(F.col("file_name").alias("file_path"))
        .agg(
            F.max("input").alias("input"),
            *(
                F.count_if(F.col("outcome") == kind).alias(alias)
                for kind, alias in aliases.items()
            ),
            total("measure").alias("measure_sum"),
        )
    )


def _line_outcomes(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Return ``file_name``, ``outcome`` and ``measure`` per line. Assumes one appended delivery."""
    added = [delivery.lookup(codes).select("file_name") for codes in CODE_LISTS]
    rejected = [warehouse.read("rejected_codes").withColumn("reason", F.lit(RAGGED))]
    for fact, (quarantine, measure) in RECONCILIATION_CONTROLS.items():
        df = (
            warehouse.table(fact)
            .read(also="file_name string")
            .where(F.isnotnull("file_name"))
        )
        added.append(df.select("file_name", F.col(measure).alias("measure")))
        rejected.append(
            warehouse.read(quarantine).select("file_name", "reason", "outcome")
        )
    outcome = F.when(F.col("reason") == RAGGED, "ragged").otherwise(F.col("outcome"))
    return union_all(
        [
            union_all(added).withColumn("outcome", F.lit("added")),
            union_all(rejected).select("file_name", outcome.alias("outcome")),
        ]
    )
