"""Streaming jobs for county case records, including late, duplicate and corrected records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightcase.operators.sizing import prefilter_by_keys
from flightcase.operators.stacking import union_all
from flightcase.operators.versions import latest_per_key
from flightcase.schemas import CASE_KEY, COUNTY_KEY, ddl
from flightcase.session import run_concurrently
from flightcase.sources.tables import Table, TableSource, read_table
from flightcase.streaming.replay import replay
from flightcase.streaming.sinks import batch_label, build_upsert_writer

LATEST_COUNTS_SCHEMA = (
    "state_id bigint, county_id bigint, record_id bigint, date date, cases int, deaths int, "
    "records_seen bigint"
)
ALERTS_SCHEMA = (
    "record_id bigint, state_id bigint, county_id bigint, date date, kind string, "
    "cases_change bigint"
)
HISTORY_SCHEMA = ddl("fact_case")

# Record ids are unique, so each id range (``run``) of a county-day has at most 2 ** _RUN_BITS rows.
_RUN_BITS = 20
_COUNTS = ("cases", "deaths")


def build_latest_counts_writer(
    records: DataFrame, latest_counts: Table
) -> DataStreamWriter:
    """Upsert the latest record by date for each county; late records never overwrite newer ones.

    If the table is bucketed by county, a batch rewrites only the buckets that it changes.
    """
    columns = ("date", "record_id", *_COUNTS)
    latest_record = F.max(F.struct(*columns))
    county_counts_df = records.groupBy(*COUNTY_KEY).agg(
        *(latest_record[column].alias(column) for column in columns),
        F.count("*").alias("records_seen"),
    )
    return build_upsert_writer(county_counts_df, latest_counts, COUNTY_KEY)


def find_revisions(records: DataFrame) -> DataFrame:
    """Return records that repeat or correct an earlier one for their day, or backfill an older day.

    The data may be heavily skewed toward one county-day, so each county-day is split into id
    ranges (``run``). Within a range, each record is compared with its predecessor; the first
    record of a range is compared against a summary with one row per range.
    """
    ranged_df = records.withColumn("run", F.shiftright("record_id", _RUN_BITS))
    id_range_window = Window.partitionBy(*CASE_KEY, "run").orderBy("record_id")
    lagged_df = ranged_df.withColumn("counts", F.struct(*_COUNTS)).select(
        "record_id",
        *CASE_KEY,
        "counts",
        F.lag("counts").over(id_range_window).alias("previous"),
    )

    date_desc_window = Window.partitionBy(*COUNTY_KEY).orderBy(F.desc("date"), "run")
    previous_is_same_day = F.lag("date").over(date_desc_window) == F.col("date")
    running_min_id = F.min("record_id").over(date_desc_window)
    range_starts_df = (
        ranged_df.groupBy(*CASE_KEY, "run")
        .agg(
            F.min("record_id").alias("record_id"),
            F.struct(*_aggregate_counts(F.min_by)).alias("counts"),
            F.struct(*_aggregate_counts(F.max_by)).alias("closing"),
        )
        .select(
            "record_id",
            *CASE_KEY,
            "counts",
            F.when(previous_is_same_day, F.lag("closing").over(date_desc_window)).alias(
                "previous"
            ),
            (running_min_id < F.col("record_id")).alias("is_overtaken"),
        )
    )
    kind = (
        F.when(F.col("counts") == F.col("previous"), "repeat")
        .when(F.isnotnull("previous"), "correction")
        .when(F.col("is_overtaken"), "late")
    )
    cases_change = F.col("counts.cases").cast("bigint") - F.col("previous.cases")
    return (
        union_all([lagged_df, range_starts_df])
        .select(
            "record_id",
            *COUNTY_KEY,
            "date",
            kind.alias("kind"),
            cases_change.alias("cases_change"),
        )
        .where(F.isnotnull("kind"))
    )


def revision_watcher(
    records: DataFrame, history: Table, newest: Table, alerts: Table
) -> DataStreamWriter:
    """Append an alert for each revision; batches must arrive in ascending ``record_id`` order.

    Lateness is unbounded, so previous reports are stored in tables rather than in executor state.
    ``history`` holds each batch's last record per county-day, and is best partitioned by ``date``.
    ``newest`` holds one record for each county's latest day, and is best bucketed by county. Only
    stored records that match the batch's county-days and counties are shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        min_record_id, month_folders, bucket_folders = run_concurrently(
            batch_df.sparkSession,
            lambda: batch_df.agg(F.min("record_id")).first()[0],
            lambda: history.folders_for(batch_df),
            lambda: newest.folders_for(batch_df),
        )
        if min_record_id is None:
            return
        latest_df = newest.read_folders(bucket_folders)
        history_df = prefilter_by_keys(
            history.read_folders(month_folders), batch_df, CASE_KEY
        )
        combined_df = union_all(
            [batch_df, history_df, prefilter_by_keys(latest_df, batch_df, COUNTY_KEY)]
        )
        # Write alerts first, so a retried batch never raises alerts against state it wrote itself.
        alerts.append(
            find_revisions(combined_df).where(F.col("record_id") >= min_record_id),
            label,
        )
        last_records_df = batch_df.groupBy(*CASE_KEY).agg(
            F.max("record_id").alias("record_id"), *_aggregate_counts(F.max_by)
        )
        updated_latest_df = latest_per_key(
            latest_df.unionByName(last_records_df), COUNTY_KEY, "date"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: history.append(last_records_df, label),
            lambda: newest.roll_over(updated_latest_df, bucket_folders),
        )

    return records.writeStream.foreachBatch(process_batch)


def stream_latest_county_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Maintain current cases and deaths per county from a feed with late and corrected records."""
    latest_counts = Table.scratch(spark, LATEST_COUNTS_SCHEMA, bucketed_by=COUNTY_KEY)
    replay(
        lambda records: build_latest_counts_writer(records, latest_counts),
        read_table(spark, data, "fact_case"),
    )
    return latest_counts.read()


def stream_case_revisions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Emit an alert for each record that repeats, corrects or backfills its county's reports.

    ``kind`` is ``repeat`` or ``correction`` if the day was reported before, and ``late`` if only a
    later day was. ``cases_change`` is the difference from the previous record for the same day.
    """
    history = Table.scratch(spark, HISTORY_SCHEMA, dated_by="date")
    latest_by_county = Table.scratch(spark, HISTORY_SCHEMA, bucketed_by=COUNTY_KEY)
    alerts = Table.scratch(spark, ALERTS_SCHEMA)
    replay(
        lambda records: revision_watcher(records, history, latest_by_county, alerts),
        read_table(spark, data, "fact_case"),
    )
    return alerts.read()


def _aggregate_counts(agg_func: Callable[[str, str], Column]) -> list[Column]:
    return [agg_func(column, "record_id").alias(column) for column in _COUNTS]
