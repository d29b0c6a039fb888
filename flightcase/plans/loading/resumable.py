"""A flight load that commits files in batches and can resume after any failure."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import total
from flightcase.operators.sizing import prepare_lookup
from flightcase.plans.loading.dimensions import Dimensions, build_staged_dimensions
from flightcase.plans.loading.flights import FlightAppender, draft_flights
from flightcase.plans.loading.profiles import STRICT
from flightcase.schemas import FLIGHT_FIELDS
from flightcase.sources.csv_reader import CsvFiles
from flightcase.sources.tables import Table, TableSource, read_table
from flightcase.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000


class ResumableFlightLoad:
    """Appends the files in ``source`` that have not been ingested yet.

    The source is either CSV files, identified by path, or staged lines with a ``file_name``.
    A batch's file names are recorded in the warehouse's ``load_ledger`` before it is written, and
    its rows are committed under the batch label. A restart therefore retries an uncommitted batch
    with the same files, and never reprocesses a committed one.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: CsvFiles | DataFrame,
        dimensions: Dimensions,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self._warehouse = warehouse
        self._source = source
        self._appender = FlightAppender(warehouse, dimensions)
        self._files_per_batch = files_per_batch
        is_csv = isinstance(source, CsvFiles)
        file_names_df = (
            source.listing().select("path") if is_csv else source.select("file_name")
        )
        self._files = prepare_lookup(file_names_df.toDF("file_name").distinct())
        self._ledger = Table(
            warehouse.spark,
            f"{warehouse.location}/load_ledger",
            "batch string, file_name string",
        )

    def run(self) -> int:
        """Load all remaining files and return the number of batches processed."""
        batch_count = 0
        while batch_label := self.next_batch():
            self.load(batch_label)
            batch_count += 1
        return batch_count

    def next_batch(self) -> str | None:
        """Return an uncommitted batch's label, registering a new one if needed; None when done."""
        committed_labels = self._finished_batches()
        for batch_label in self._ledger.labels():
            if batch_label not in committed_labels:
                return batch_label
        pending_files_df = self._files.join(
            self._ledger.read(), "file_name", "left_anti"
        )
        if pending_files_df.isEmpty():
            return None
        batch_label = f"files-{uuid.uuid4().hex}"
        batch_files_df = pending_files_df.orderBy("file_name").limit(
            self._files_per_batch
        )
        self._ledger.append(
            batch_files_df.withColumn("batch", F.lit(batch_label)), batch_label
        )
        return batch_label

    def lines_of(self, batch_label: str) -> DataFrame:
        """Read a batch's lines, opening only its CSV files or filtering the table at scan time."""
        entries_df = self._ledger.read().where(F.col("batch") == batch_label)
        file_names = set(entries_df.agg(F.collect_list("file_name")).first()[0])
        if isinstance(self._source, CsvFiles):
            return self._source.where(lambda file: file.path in file_names).read(
                FLIGHT_FIELDS
            )
        return self._source.where(F.col("file_name").isin(file_names))

    def load(self, batch_label: str) -> None:
        """Write and commit one batch."""
        self._appender.append(self.lines_of(batch_label), batch_label)

    def committed_files(self) -> DataFrame:
        """Return the ``file_name`` and ``batch`` of every file in a committed batch."""
        return self._ledger.read().where(F.col("batch").isin(self._finished_batches()))

    def _finished_batches(self) -> list[str]:
        return self._warehouse.table("fact_flight").labels()


def resume_interrupted_load(spark: SparkSession, data: TableSource) -> DataFrame:
    """Simulate an interrupted flight load, resume it, and reconcile row counts per file.

    The first run commits a quarter of the files, then writes the next batch without committing it.
    """
    warehouse = Warehouse.scratch(spark)
    lines_df = read_table(spark, data, "raw_flights")
    dimensions = build_staged_dimensions(spark, data)
    source_counts_df = prepare_lookup(
        lines_df.groupBy("file_name").agg(F.count("*").alias("line_count"))
    )
    batch_size = min(max(source_counts_df.count() // 4, 1), FILES_PER_BATCH)

    interrupted_load = ResumableFlightLoad(
        warehouse, lines_df, dimensions, files_per_batch=batch_size
    )
    if batch_label := interrupted_load.next_batch():
        interrupted_load.load(batch_label)
    if batch_label := interrupted_load.next_batch():
        draft_flights(
            warehouse, interrupted_load.lines_of(batch_label), dimensions, STRICT
        )
    ResumableFlightLoad(warehouse, lines_df, dimensions).run()

    loaded_totals_df = (
        warehouse.table("fact_flight")
        .read(also="line_id bigint, file_name string")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows_stored"),
            F.count_distinct("line_id").alias("lines_stored"),
            total("distance").alias("total_distance"),
        )
    )
    return source_counts_df.join(loaded_totals_df, "file_name", "left").fillna(0)
