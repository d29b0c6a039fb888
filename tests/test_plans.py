"""Test physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from flightcase.plans.loading.dimensions import read_stored_dimensions
from flightcase.plans.loading.flights import rejected_flights, validate_flights
from flightcase.plans.loading.profiles import PROFILES
from flightcase.plans.loading.resumable import ResumableFlightLoad
from flightcase.plans.reports.daily import flights_and_new_cases
from flightcase.queries import all_queries
from flightcase.schemas import FLIGHT_FIELDS
from flightcase.sources.csv_reader import CsvFiles, read_csv
from flightcase.sources.tables import read_table
from tests.small_delivery import FILES, write_files
from tests.support import settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if re.search(r"\.(reports|audits)\.", query.__module__)
    and not name.startswith("export_")
}

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="simple") -> str:
        conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with settings(spark, conf):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(params=["parquet", "csv"])
def flight_lines(request, spark, sample_dir, tmp_path):
    if request.param == "parquet":
        return read_table(spark, sample_dir, "raw_flights")
    return read_csv(spark, f"{write_files(tmp_path, FILES)}/flights", FLIGHT_FIELDS)


def find_unaggregated_shuffles(plan: str) -> list[str]:
    """Return the large-table scans that are shuffled without being aggregated first."""
    scans, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if re.search(
            r"FileScan .*/(fact_\w+|raw_flights|raw_cases|drop_lines)\.parquet", line
        ):
            _, shuffle, stage = "\n".join(node for _, node in ancestors).rpartition(
                " Exchange "
            )
            if shuffle and "Aggregate" not in stage:
                scans.append(line)
        ancestors.append((depth, line))
    return scans


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_aggregate_fact_tables_before_shuffling(
    spark, sample_dir, explain, name
):
    plan = explain(READ_ONLY_QUERIES[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert find_unaggregated_shuffles(plan) == []


def test_only_flight_level_reports_shuffle_fact_rows_without_broadcast(
    spark, sample_dir, explain, without_broadcast
):
    plans = {
        name: explain(query(spark, sample_dir))
        for name, query in READ_ONLY_QUERIES.items()
    }
    shuffling_queries = {
        name for name, plan in plans.items() if find_unaggregated_shuffles(plan)
    }
    assert shuffling_queries == {
        "air_time_outliers",
        "flights_with_latest_case_total",
        "link_codeshare_flights",
    }
    assert not any("Broadcast" in plan for plan in plans.values())


def test_main_report_scans_each_fact_table_once_with_column_pruning(
    spark, sample_dir, explain
):
    plan = explain(flights_and_new_cases(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "date:date,cases:int,state_id:bigint",
        "date:date,origin_state_id:bigint",
        "state_id:bigint,name:string",
    ]


def test_joins_respect_broadcast_threshold(
    spark, sample_dir, explain, without_broadcast
):
    raw_df = read_table(spark, sample_dir, "raw_flights")
    assert "Broadcast" not in explain(
        rejected_flights(raw_df, read_stored_dimensions(spark, sample_dir))
    )
    assert "Broadcast" not in explain(flights_and_new_cases(spark, sample_dir))


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_validation_runs_in_one_stage_within_jit_limit(
    spark, sample_dir, explain, flight_lines, profile
):
    validated_df = validate_flights(
        flight_lines, read_stored_dimensions(spark, sample_dir), profile
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|EvalPython", explain(validated_df)
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(validated_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 0.8 * JIT_LIMIT


def test_filter_does_not_duplicate_parsing_or_validation(
    spark, sample_dir, explain, flight_lines
):
    plan = explain(
        rejected_flights(flight_lines, read_stored_dimensions(spark, sample_dir))
    )
    assert plan.count("from_csv") <= 1
    assert plan.count("RLIKE") == 5


def test_resumable_load_pushes_down_batch_filter(spark, sample_dir, warehouse, explain):
    raw_df = read_table(spark, sample_dir, "raw_flights")
    loader = ResumableFlightLoad(
        warehouse, raw_df, read_stored_dimensions(spark, sample_dir), 2
    )
    assert "PushedFilters: [In(file_name" in explain(
        loader.lines_of(loader.next_batch())
    )


def test_resumable_csv_load_scans_only_current_batch_files(
    spark, sample_dir, warehouse, tmp_path
):
    source = CsvFiles.at(spark, f"{write_files(tmp_path / 'in', FILES)}/flights")
    loader = ResumableFlightLoad(
        warehouse, source, read_stored_dimensions(spark, sample_dir), 1
    )
    for file in source.members:
        batch = loader.next_batch()
        assert [path[-6:] for path in loader.lines_of(batch).inputFiles()] == [
            file.name
        ]
        loader.load(batch)
    assert loader.next_batch() is None
