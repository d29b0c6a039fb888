"""Streaming ingestion and deduplication of raw flight lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightcase.functions.text import text
from flightcase.operators.sizing import (
    prefilter_by_keys,
    estimate_prefiltered_count,
    scoped_shuffle_partitions,
)
from flightcase.operators.stacking import union_all
from flightcase.plans.loading.dimensions import Dimensions, read_stored_dimensions
from flightcase.plans.loading.flights import FlightAppender
from flightcase.schemas import KEPT_FLIGHT_FIELDS, ROUTE_KEY
from flightcase.sources.tables import Table, TableSource, read_table
from flightcase.sources.warehouse import Warehouse
from flightcase.streaming.replay import replay
from flightcase.streaming.sinks import batch_label

DISTINCT_LINES_SCHEMA = ", ".join(f"{field} string" for field in KEPT_FLIGHT_FIELDS)


def build_flight_writer(
    lines_df: DataFrame, warehouse: Warehouse, dimensions: Dimensions
) -> DataStreamWriter:
    """Append each line exactly once, to either the flight fact table or the quarantine table."""
    appender = FlightAppender(warehouse, dimensions)
    return lines_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: appender.append(
            batch_df, batch_label(batch_df, batch_id)
        )
    )


def build_dedup_writer(lines_df: DataFrame, target_table: Table) -> DataStreamWriter:
    """Deduplicate the stream on ``KEPT_FLIGHT_FIELDS``, appending only first occurrences.

    With unbounded lateness, ``dropDuplicates`` would hold the whole feed in executor state, so the
    output table serves as the state instead. Duplicates share a date, so if the table is
    partitioned by ``fl_date``, a batch scans only the months that it contains. Stored lines that
    cannot match the batch are filtered out in that scan, before any shuffle, when that is worth an
    extra pass over the batch. Shuffle partitions scale with the batch to keep task size bounded.
    """

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        # Spark cannot prune a batch's columns, so each pass over it reads all of them.
        partitions, batch_count = target_table.parts_and_count(batch_df)
        existing_df = target_table.read_folders(
            target_table.folders_for(batch_df, partitions)
        )
        existing_count = existing_df.count()
        candidates_df = prefilter_by_keys(
            existing_df,
            batch_df,
            KEPT_FLIGHT_FIELDS,
            counts=(existing_count, batch_count),
        )
        new_df = batch_df.distinct().join(
            candidates_df.hint("shuffle_hash"), batch_df.columns, "left_anti"
        )
        shuffle_row_count = batch_count + estimate_prefiltered_count(
            existing_count, batch_count
        )
        # The batch runs in the stream's cloned session, so these settings do not affect other jobs.
        with scoped_shuffle_partitions(batch_df.sparkSession, shuffle_row_count):
            target_table.append(new_df, batch_label(batch_df, batch_id))

    projected_df = lines_df.select(
        *(text(field).alias(field) for field in KEPT_FLIGHT_FIELDS)
    )
    return projected_df.writeStream.foreachBatch(append_new_lines)


def stream_load_flights(spark: SparkSession, data: TableSource) -> DataFrame:
    """Load the staged flight lines as a stream and return the load outcome of each line.

    The ``outcome`` is ``loaded``, ``malformed`` or ``unmatched``; only loaded lines have a date and
    ids.
    """
    warehouse = Warehouse.scratch(spark)
    dimensions = read_stored_dimensions(spark, data)
    replay(
        lambda lines_df: build_flight_writer(lines_df, warehouse, dimensions),
        read_table(spark, data, "raw_flights"),
    )
    loaded_df = warehouse.table("fact_flight").read(also="line_id bigint")
    rejected_df = warehouse.read("rejected_flights").select("line_id", "outcome")
    outcomes_df = union_all(
        [loaded_df.withColumn("outcome", F.lit("loaded")), rejected_df]
    )
    return outcomes_df.select("line_id", "outcome", "date", "airline_id", *ROUTE_KEY)


def stream_distinct_flights(spark: SparkSession, data: TableSource) -> DataFrame:
    """Deduplicate the flight feed, regardless of how late the duplicates arrive."""
    target_table = Table.scratch(spark, DISTINCT_LINES_SCHEMA, dated_by="fl_date")
    replay(
        lambda lines_df: build_dedup_writer(lines_df, target_table),
        read_table(spark, data, "raw_flights").select("line_id", *KEPT_FLIGHT_FIELDS),
    )
    return target_table.read()
