"""Test how work scales across tasks and micro-batches, using Spark task metrics."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from flightcase.plans.reports.epidemic import repair_county_series
from flightcase.schemas import COUNTY_KEY, FLIGHT_FIELDS, ddl
from flightcase.sources.tables import Table
from flightcase.streaming import cases, ingest, traffic
from tests.support import (
    make_arrow_table,
    measured_stages,
    shuffle_records_per_task,
    settings,
)

BATCHES = 20


def test_county_repair_scales_task_count_and_sorts_once(spark):
    cases_df = spark.range(600_000, numPartitions=4).selectExpr(
        "id AS record_id",
        "date_add(DATE '2020-03-01', int(id % 100 * 2)) AS date",
        "int(id % 100 * 2 + 1) AS cases",
        "0 AS deaths",
        "id div 100 % 3 AS state_id",
        "id div 100 AS county_id",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        repaired_df = repair_county_series(spark, {"fact_case": cases_df})
        plan = repaired_df._jdf.queryExecution().executedPlan().toString()
        partition_stats_df = repaired_df.groupBy(F.spark_partition_id()).agg(
            F.count_if("has_record").alias("records"),
            F.count_if(F.col("new_cases") == 1).alias("even_days"),
        )
        max_records, single_case_days = partition_stats_df.agg(
            F.max("records"), F.sum("even_days")
        ).first()
    assert single_case_days == 6_000 * 199
    assert max_records < 300_000
    assert plan.count("Sort [") == 1


def test_dedup_scales_task_count_with_batch_size_despite_skew(spark):
    raw_flights_df = spark.range(900_000, numPartitions=4).selectExpr(
        # A single outlier line_id forces all other rows into the first batch.
        "if(id = 0, 1000000000, id) AS line_id",
        "string(if(id % 2 = 0, 0, id)) AS tail_num",
        *(
            f"'' AS {field}"
            for field in ("file_name", *FLIGHT_FIELDS)
            if field != "tail_num"
        ),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured_stages(
        spark
    ) as stages:
        original_conf = spark.conf.getAll
        assert (
            ingest.stream_distinct_flights(
                spark, {"raw_flights": raw_flights_df}
            ).count()
            == 450_001
        )
        assert spark.conf.getAll == original_conf
    assert (
        max(max(shuffle_records_per_task(spark, stage)) for stage in stages) < 300_000
    )
    (write_stage,) = (stage for stage in stages if stage.outputRecords() >= 899_999)
    assert write_stage.peakExecutionMemory() == 0


def day(batch: int, offset: int) -> date:
    """Return the date `offset` days from the start of the batch's month.

    Each batch covers a new month; negative offsets simulate late data for the previous one.
    """
    return date(2020 + batch // 12, batch % 12 + 1, 1) + timedelta(offset)


def case_records(batch: int) -> list[dict]:
    keys = [(county, offset) for offset in (0, 10, 20, -10) for county in range(10)]
    return [
        {"record_id": 100 * batch + n, "county_id": county, "date": day(batch, offset)}
        for n, (county, offset) in enumerate(keys)
    ]


def flights(batch: int) -> list[dict]:
    return [
        {"tail_number": f"N{r['county_id']}", "date": r["date"]}
        for r in case_records(batch)
    ]


def flight_lines(batch: int) -> list[dict]:
    return [
        {"tail_num": f["tail_number"], "fl_date": str(f["date"])}
        for f in flights(batch)
    ]


def distinct_lines(spark, feed):
    table = Table.scratch(spark, ingest.DISTINCT_LINES_SCHEMA)
    return ingest.build_dedup_writer(feed, table), table


def revisions(spark, feed):
    history = Table.scratch(spark, cases.HISTORY_SCHEMA)
    latest = Table.scratch(
        spark, cases.HISTORY_SCHEMA, bucketed_by=COUNTY_KEY, buckets=2
    )
    alerts = Table.scratch(spark, cases.ALERTS_SCHEMA)
    return cases.revision_watcher(feed, history, latest, alerts), alerts


def latest_counts(spark, feed):
    table = Table.scratch(
        spark, cases.LATEST_COUNTS_SCHEMA, bucketed_by=COUNTY_KEY, buckets=4096
    )
    # Give each batch three county IDs that never appear in later batches.
    rekeyed_df = feed.withColumn(
        "county_id", F.expr("record_id div 100 * 3 + county_id % 3")
    )
    return cases.build_latest_counts_writer(rekeyed_df, table), table


def spells(spark, feed):
    table = Table.scratch(spark, traffic.SERVICE_SESSIONS_SCHEMA, dated_by="last_date")
    return traffic.build_service_sessions_writer(feed, table), table


@pytest.mark.parametrize(
    ("start", "source", "rows"),
    [
        (distinct_lines, "raw_flights", flight_lines),
        (revisions, "fact_case", case_records),
        (latest_counts, "fact_case", case_records),
        (spells, "fact_flight", flights),
    ],
)
def test_batch_cost_stays_bounded_as_history_grows(
    spark, tmp_path, start, source, rows
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    shuffle_counts, output_counts = [], []
    with settings(spark, shuffle_join_conf):
        writer, table = start(
            spark, spark.readStream.schema(ddl(source)).parquet(str(input_dir))
        )
        query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
        try:
            for batch in range(BATCHES):
                pq.write_table(make_arrow_table(source, rows(batch)), tmp_path / "next")
                with measured_stages(spark) as stages:
                    (tmp_path / "next").rename(input_dir / f"{batch}.parquet")
                    while (
                        len([p for p in query.recentProgress if p.numInputRows])
                        <= batch
                    ):
                        query.processAllAvailable()
                shuffle_counts.append(
                    sum(stage.shuffleWriteRecords() for stage in stages)
                )
                output_counts.append(sum(stage.outputRecords() for stage in stages))
        finally:
            query.stop()

    assert table.read().count() >= 3 * BATCHES
    assert len(table.labels()) <= 1
    for counts in (shuffle_counts, output_counts):
        assert 0 < max(counts[-5:]) <= 1.5 * max(counts[:5])
