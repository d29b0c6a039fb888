"""Streaming jobs must match their batch results regardless of failures or micro-batch boundaries."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from flightcase.queries import all_queries, get_reference_sql
from flightcase.schemas import STATES, ddl
from flightcase.sources.tables import Table, read_table
from flightcase.streaming import cases, ingest, replay, traffic
from tests.small_delivery import make_dimension_dfs
from tests.support import assert_matches_sql, make_df, measured_stages, collect_sorted

STREAMING_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


class FileStreamSource:
    """A Parquet directory that tests append rows to and jobs read as a stream."""

    def __init__(self, spark, base_dir, table_name):
        self._spark = spark
        self._table = table_name
        self._path = base_dir / table_name
        self._path.mkdir()

    def drop(self, *rows):
        make_df(self._spark, self._table, rows).write.mode("append").parquet(
            str(self._path)
        )

    def stream(self):
        return self._spark.readStream.schema(ddl(self._table)).parquet(str(self._path))


def deduplicate(source, table, base_dir):
    replay.run_available_now(
        ingest.build_dedup_writer(source.stream(), table), str(base_dir / "progress")
    )


def test_dedup_scans_batch_third_time_only_to_prune_existing_rows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "raw_flights")
    table = Table.scratch(spark, ingest.DISTINCT_LINES_SCHEMA, dated_by="fl_date")

    def measure_input_records(aircraft_ids):
        source.drop(*({"tail_num": f"N{number}"} for number in aircraft_ids))
        with measured_stages(spark) as stages:
            deduplicate(source, table, tmp_path)
        return sum(stage.inputRecords() for stage in stages)

    assert measure_input_records(range(500)) == 2 * 500
    assert measure_input_records(range(400, 1_400)) <= 3 * 1_000 + 2 * 500
    assert table.read().count() == 1_400


@pytest.mark.parametrize(
    "split", [{}, {"dated_by": "fl_date"}, {"bucketed_by": ["tail_num"]}]
)
def test_dedup_handles_blank_fields_and_invalid_dates(spark, tmp_path, split):
    source = FileStreamSource(spark, tmp_path, "raw_flights")
    table = Table.scratch(spark, ingest.DISTINCT_LINES_SCHEMA, **split)
    # The malformed dates are synthetic test data.
    batches = [
        [(None, "N1"), ("soon", "N1"), ("2020-03-01", None), ("2020-03-01", None)],
        [],
        [
            ("", "N1"),
            ("soon", "N1"),
            ("soon", "n1"),
            ("2020-03-01", ""),
            ("2020-02-30", ""),
        ],
    ]
    for batch in batches:
        source.drop(
            *(
                {"line_id": 1, "fl_date": fl_date, "tail_num": tail_num}
                for fl_date, tail_num in batch
            )
        )
        deduplicate(source, table, tmp_path)
    assert collect_sorted(table.read(), "fl_date", "tail_num") == [
        ("", "N1"),
        ("2020-02-30", ""),
        ("2020-03-01", ""),
        ("soon", "N1"),
        ("soon", "n1"),
    ]


def test_removes_duplicates_when_batch_is_much_larger_than_history(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "raw_flights")
    table = Table.scratch(spark, ingest.DISTINCT_LINES_SCHEMA, dated_by="fl_date")
    for size in (2, 200):
        source.drop(*({"tail_num": f"N{number}"} for number in range(size)))
        deduplicate(source, table, tmp_path)
    assert table.read().count() == 200


@pytest.mark.parametrize("batches", [1, 7])
def test_alerts_do_not_depend_on_batch_boundaries(spark, odd_dir, batches):
    history, latest = (Table.scratch(spark, cases.HISTORY_SCHEMA) for _ in range(2))
    alerts = Table.scratch(spark, cases.ALERTS_SCHEMA)
    cases_df = read_table(spark, odd_dir, "fact_case")
    build_writer = partial(
        cases.revision_watcher, history=history, newest=latest, alerts=alerts
    )
    replay.replay(build_writer, cases_df, batches=batches)
    assert_matches_sql(
        alerts.read(), odd_dir, get_reference_sql(cases.stream_case_revisions)
    )


def test_service_sessions_do_not_depend_on_arrival_order(spark, odd_dir):
    sessions = Table.scratch(
        spark, traffic.SERVICE_SESSIONS_SCHEMA, dated_by="last_date"
    )
    flights_df = read_table(spark, odd_dir, "fact_flight")
    out_of_order_df = flights_df.withColumn("flight_id", F.hash("flight_id"))
    replay.replay(
        lambda stream_df: traffic.build_service_sessions_writer(stream_df, sessions),
        out_of_order_df,
        batches=4,
    )
    assert_matches_sql(
        sessions.read(),
        odd_dir,
        get_reference_sql(traffic.stream_aircraft_service_spells),
    )


def test_late_flight_record_merges_two_service_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "fact_flight")
    sessions = Table.scratch(spark, traffic.SERVICE_SESSIONS_SCHEMA)

    def ingest_and_get_sessions(*days):
        source.drop(*({"date": date(2020, 3, day)} for day in days))
        replay.run_available_now(
            traffic.build_service_sessions_writer(source.stream(), sessions),
            str(tmp_path / "progress"),
        )
        return [(row[1].day, row[2].day) for row in collect_sorted(sessions.read())]

    assert ingest_and_get_sessions(1, 15, 23) == [(1, 1), (15, 15), (23, 23)]
    assert ingest_and_get_sessions(8) == [(1, 15), (23, 23)]


def test_running_query_keeps_main_report_up_to_date(spark, tmp_path):
    flight_source = FileStreamSource(spark, tmp_path, "fact_flight")
    case_source = FileStreamSource(spark, tmp_path, "fact_case")
    totals = Table.scratch(spark, traffic.STATE_TOTALS_SCHEMA)
    report = Table.scratch(spark, traffic.MAIN_REPORT_SCHEMA)
    states_df = make_dimension_dfs(spark)[STATES]
    writer = traffic.build_main_report_writer(
        flight_source.stream(), case_source.stream(), states_df, totals, report
    )
    first_day = {"date": date(2020, 3, 1)}
    second_day = {"date": date(2020, 3, 2)}

    query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
    try:
        flight_source.drop(first_day, second_day, second_day)
        case_source.drop(second_day | {"cases": 9})
        query.processAllAvailable()
        assert [row[3:] for row in collect_sorted(report.read())] == [(1, 0), (2, 9)]

        case_source.drop(first_day | {"cases": 4})
        query.processAllAvailable()
        assert [row[3:] for row in collect_sorted(report.read())] == [(1, 4), (2, 5)]
    finally:
        query.stop()
