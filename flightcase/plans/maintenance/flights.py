"""Append and upsert flights in a populated warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import total
from flightcase.functions.periods import month_of
from flightcase.operators.numbering import get_max_id, unique_id
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.operators.versions import latest_per_key
from flightcase.plans.loading.dimensions import Dimensions, read_stored_dimensions
from flightcase.plans.loading.flights import FlightAppender, validate_flights
from flightcase.plans.loading.profiles import STRICT
from flightcase.plans.loading.screening import is_rejected, rejected_lines
from flightcase.plans.maintenance.dimensions import add_all_codes
from flightcase.schemas import CODE_LISTS, FLIGHT_FIELDS, FLIGHT_KEY
from flightcase.session import run_concurrently
from flightcase.sources.delivery import Delivery
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse

UPDATABLE_COLUMNS = ("tail_number", "cancelled", "distance", "air_time")


def merge_flights(
    warehouse: Warehouse, raw_flights: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Upsert flights on ``FLIGHT_KEY`` and return the merged table with each row's ``action``.

    The latest input row per key updates ``UPDATABLE_COLUMNS`` on all matching rows, or is inserted.
    A single pass over the input writes the new flights and splits off updates and rejected rows.
    Only months containing a matched flight are then rewritten, and all changes commit atomically.
    """
    table = warehouse.table("fact_flight")
    dates = raw_flights.select(F.col("fl_date").alias("date"))
    candidates, max_id = run_concurrently(
        warehouse.spark,
        lambda: table.read_folders(table.folders_for(dates)),
        lambda: get_max_id(table.read(), "flight_id"),
    )
    existing_keys = (
        candidates.select(*FLIGHT_KEY).distinct().withColumn("is_stored", F.lit(True))
    )
    changes = _latest_lines(
        validate_flights(raw_flights, dimensions, STRICT), existing_keys
    )
    inserted = warehouse.draft(
        "fact_flight",
        changes.withColumn("flight_id", unique_id(max_id)),
        set_aside=is_rejected() | F.col("is_stored"),
    )

    updates = inserted.aside.where(~is_rejected())
    affected_folders = table.folders_for(updates)
    unaffected_folders = sorted(set(table.folders()) - set(affected_folders))
    rejected = rejected_lines(inserted.aside, FLIGHT_FIELDS)
    corrected, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(
            "fact_flight",
            _apply_corrections(table.read_folders(affected_folders), updates),
        ),
        lambda: warehouse.append_missing("rejected_flights", rejected),
    )
    table.commit([*unaffected_folders, *corrected.folders, *inserted.folders])
    return union_all(
        [
            table.read_folders(unaffected_folders).withColumn(
                "action", F.lit("unchanged")
            ),
            corrected.rows,
            table.read_folders(inserted.folders).withColumn(
                "action", F.lit("inserted")
            ),
        ]
    )


def append_flight_delivery(spark: SparkSession, data: TableSource) -> DataFrame:
    """Append the staged flights to a copy of the warehouse and return monthly counts and miles.

    New codes from the staged code lists are added to the dimensions first. Rows are not
    deduplicated, so a flight that already exists is appended again.
    """
    tables = ["fact_flight", *(codes.table for codes in CODE_LISTS)]
    warehouse = Warehouse.copy_of(spark, data, tables)
    is_added = F.col("flight_id") > get_max_id(
        warehouse.read("fact_flight"), "flight_id"
    )
    delivery = Delivery.from_tables(spark, data)
    FlightAppender(warehouse, add_all_codes(warehouse, delivery)).append(
        delivery.flights
    )
    return (
        warehouse.read("fact_flight")
        .groupBy(month_of())
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
            total("distance").alias("miles_after"),
        )
    )


def merge_flight_corrections(spark: SparkSession, data: TableSource) -> DataFrame:
    """Upsert the staged flights into a copy of ``fact_flight``, using the latest row per key.

    Returns one row per flight with its ``action``: ``inserted``, ``updated`` or ``unchanged``.
    ``stored_flight_id`` is null for inserted rows.
    """
    warehouse = Warehouse.copy_of(spark, data, ["fact_flight"])
    raw_flights = read_table(spark, data, "raw_flights")
    merged = merge_flights(warehouse, raw_flights, read_stored_dimensions(spark, data))
    stored_id = F.when(F.col("action") != "inserted", F.col("flight_id"))
    return merged.select(
        stored_id.alias("stored_flight_id"), *FLIGHT_KEY, *UPDATABLE_COLUMNS, "action"
    )


def _latest_lines(validated: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the latest row per key plus all rejected rows; ``is_stored`` flags existing keys.

    Rejected rows have a null date and use ``line_id`` as their ``airline_id``, so each has a unique
    key and survives deduplication.
    """
    airline_key = F.when(is_rejected(), F.col("line_id")).otherwise(F.col("airline_id"))
    latest = latest_per_key(
        validated.withColumn("airline_id", airline_key), FLIGHT_KEY, "line_id"
    )
    return latest.join(existing_keys, list(FLIGHT_KEY), "left")


def _apply_corrections(existing: DataFrame, updates: DataFrame) -> DataFrame:
    corrections = prepare_lookup(
        updates.select(*FLIGHT_KEY, F.struct(*UPDATABLE_COLUMNS).alias("sent"))
    )
    before = F.struct(*UPDATABLE_COLUMNS)
    after = F.coalesce("sent", before)
    action = F.when(after.eqNullSafe(before), "unchanged").otherwise("updated")
    return (
        existing.join(corrections, list(FLIGHT_KEY), "left")
        .withColumns(
            {"action": action} | {column: after[column] for column in UPDATABLE_COLUMNS}
        )
        .drop("sent")
    )
