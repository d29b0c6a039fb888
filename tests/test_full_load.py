"""End-to-end tests from CSV files to reports, checked against hand-calculated results."""

import itertools
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightcase.plans.audits.integrity import audit_foreign_keys, audit_primary_keys
from flightcase.plans.loading import full, rules
from flightcase.plans.loading.flights import replace_flights
from flightcase.plans.loading.full import load_delivery, load_folder
from flightcase.plans.loading.profiles import BULK, PROFILES, STRICT
from flightcase.plans.loading.screening import RejectedLinesError
from flightcase.plans.reports import daily, summaries
from flightcase.plans.reports.grains import latest_county_daily_totals
from flightcase.sources import files
from flightcase.sources.delivery import (
    Delivery,
    AmbiguousInputError,
    discover_input_paths,
)
from flightcase.sources.tables import Table
from flightcase.sources.warehouse import Warehouse
from tests.small_delivery import (
    CASE_HEADER,
    FILES,
    make_dimension_dfs,
    edit_delivery,
    write_files,
)
from tests.support import make_df, collect_sorted

FEB_28 = date(2020, 2, 28)
FEB_29 = date(2020, 2, 29)
MAR_1, MAR_3 = date(2020, 3, 1), date(2020, 3, 3)

MAIN_REPORT = [
    (FEB_28, "Northvale", 1, 5),
    (FEB_29, "Northvale", 1, 3),
    (FEB_29, "Eastmoor", 1, 4),
    (MAR_1, "Northvale", 1, -1),
    (MAR_3, "Northvale", 1, 12),
    (MAR_3, "Isles, Outer", 1, 0),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load the small delivery once per profile and return the warehouses keyed by profile."""
    input_dir = write_files(tmp_path_factory.mktemp("delivery"), FILES)
    warehouses = {profile: Warehouse.scratch(spark) for profile in PROFILES.values()}
    for profile, warehouse in warehouses.items():
        load_folder(warehouse, input_dir, profile)
    return warehouses


@pytest.fixture
def load(warehouse, tmp_path_factory):
    def run_load(contents, profile, **options):
        input_dir = write_files(tmp_path_factory.mktemp("delivery"), contents)
        load_folder(warehouse, input_dir, profile, **options)

    return run_load


def report(query, warehouse) -> list[tuple]:
    return [tuple(row) for row in query(warehouse.spark, warehouse.location).collect()]


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_daily_reports_are_sorted_by_date_then_file_order(loaded, profile):
    warehouse = loaded[profile]
    expected_cases = [
        (FEB_28, "Northvale", 5, 5),
        (FEB_29, "Northvale", 8, 3),
        (FEB_29, "Eastmoor", 4, 4),
        (MAR_1, "Northvale", 7, -1),
        (MAR_1, "Dovia", 9, 9),
        (MAR_3, "Northvale", 12, 12),
    ]
    assert report(daily.flights_and_new_cases, warehouse) == MAIN_REPORT
    assert report(daily.flights_by_state_day, warehouse) == [
        row[:3] for row in MAIN_REPORT
    ]
    assert report(daily.cumulative_cases_by_state_day, warehouse) == [
        r[:3] for r in expected_cases
    ]
    assert report(daily.new_cases_by_state_day, warehouse) == [
        (*r[:2], r[3]) for r in expected_cases
    ]


def test_summaries_rank_by_count_then_id(loaded):
    warehouse = loaded[BULK]
    expected_airlines = [("Kite Air", 3), ('Wren "Express", Ltd', 2), ("Kite Air", 1)]
    assert report(summaries.airline_ranking, warehouse) == expected_airlines
    airport_counts = [
        (code, count) for code, _, count in report(summaries.airport_ranking, warehouse)
    ]
    assert airport_counts == [("AAA", 4), ("BBB", 1), ("CCC", 1)]
    expected_daily_counts = [(FEB_29, 2), (MAR_3, 2), (FEB_28, 1), (MAR_1, 1)]
    assert report(summaries.flights_per_day, warehouse) == expected_daily_counts
    assert report(summaries.total_miles, warehouse) == [(3000,)]


def test_report_accepts_dataframes_instead_of_directory(spark, loaded):
    tables = {
        name: loaded[BULK].read(name)
        for name in ("fact_flight", "fact_case", "dim_state")
    }
    tables["fact_flight"] = tables["fact_flight"].where("month(date) = 3")
    assert daily.flights_and_new_cases(spark, tables).collect() == MAIN_REPORT[3:]


def test_average_air_time_differs_between_profiles(loaded):
    assert report(summaries.average_airtime, loaded[BULK]) == [(Decimal("71.6667"),)]
    assert report(summaries.average_airtime, loaded[STRICT]) == [(Decimal("86.0000"),)]


def test_county_names_are_deduplicated_across_states_and_spellings(loaded):
    assert collect_sorted(loaded[BULK].read("dim_county")) == [
        (1, "Lake"),
        (2, "Peña"),
        (3, "Hill"),
    ]


def test_summaries_are_exported_with_headers_and_minimal_quoting(
    spark, loaded, tmp_path
):
    for profile in (BULK, STRICT):
        paths = summaries.export_summaries(spark, loaded[profile].read, str(tmp_path))
    assert Path(paths["airtime"]).read_text() == "average_airtime\n86.0000\n"
    assert Path(paths["airlines"]).read_text().splitlines() == [
        "Name,number_of_flights",
        "Kite Air,3",
        '"Wren ""Express"", Ltd",2',
        "Kite Air,1",
    ]


@pytest.mark.parametrize(("profile", "flights"), [(BULK, 9), (STRICT, 6)], ids=PROFILES)
def test_duplicate_lookup_code_fans_out_flights_only_in_bulk(
    warehouse, load, profile, flights
):
    load(
        edit_delivery("lookups/airlines.csv", '"W9"', '"k1","Kite Again"\n"W9"'),
        profile,
    )
    assert warehouse.read("fact_flight").count() == flights


def test_bulk_quarantines_each_invalid_line_once_and_loads_valid_lines(warehouse, load):
    # These lines are intentionally invalid. The duplicate K1 lookup entry must not duplicate them.
    invalid_flights = (
        "2020-02-30,K1,7,N1,AAA,,NV,BBB,,EM,0,N,1,1,\n"
        "2020-03-04,K1,8,N1,AAA,,NV,BBB,,EM,0,N,abc,1,\n"
        "2020-03-04,K1,9,N1,AAA,,NV,ZZZ,,EM,0,N,1,1,\n"
        "2020-03-04,K1,10\n"
    )
    contents = edit_delivery("lookups/airlines.csv", '"W9"', '"k1","Kite Again"\n"W9"')
    contents["flights/03.csv"] += invalid_flights
    contents["cases/counties.csv"] += "2020-03-04,Moor,Nowhere,,1,0\n"
    load(contents, BULK)

    assert warehouse.read("fact_flight").count() == 9
    assert warehouse.read("fact_case").count() == 8
    columns = ("reason", "outcome", "mkt_carrier_fl_num", "ragged_line")
    assert collect_sorted(warehouse.read("rejected_flights"), *columns) == [
        ("bad_date: fl_date", "malformed", "7", None),
        ("bad_number: air_time", "malformed", "8", None),
        ("unknown: dest", "unmatched", "9", None),
        ("wrong_field_count", "malformed", "", "2020-03-04,K1,10"),
    ]
    assert collect_sorted(
        warehouse.read("rejected_cases"), "file_name", "state", "reason"
    ) == [("counties.csv", "Nowhere", "unknown: state")]


def test_strict_does_not_revalidate_accepted_files(warehouse, load, monkeypatch):
    original_draft_star = full._draft_star

    def draft_with_failing_validation(*args):
        error_expr = F.raise_error("checked twice").cast("boolean")
        monkeypatch.setattr(rules, "is_date", lambda field: error_expr)
        return original_draft_star(*args)

    monkeypatch.setattr(full, "_draft_star", draft_with_failing_validation)
    load(FILES, STRICT)
    assert warehouse.read("fact_flight").count() == 6
    assert warehouse.read("fact_case").count() == 8


def test_strict_excludes_invalid_lines_with_null_file_name(
    spark, warehouse, make_tables
):
    data_dir = make_tables(
        raw_states=[(1, "NV", "Northvale")],
        raw_cases=[
            {"file_name": None},
            {"file_name": None, "county": "Fen", "date": "soon"},
        ],
    )
    load_delivery(warehouse, Delivery.from_tables(spark, data_dir), STRICT)
    assert collect_sorted(warehouse.read("fact_case"), "date") == [(MAR_1,)]
    assert collect_sorted(warehouse.read("dim_county"), "name") == [("Lake",)]


def test_strict_rejects_entire_invalid_file_and_loads_valid_files(warehouse, load):
    contents = edit_delivery("flights/02.csv", ",K2,", ",ZZ,")
    contents["cases/late.csv"] = (
        CASE_HEADER + "2020-03-04,Moor,Dovia,,1,0\nsoon,Fen,Dovia,,1,0\n"
    )
    load(contents, STRICT)
    assert collect_sorted(warehouse.read("fact_flight"), "flight_number") == [
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted(warehouse.read("dim_county"), "name") == [
        ("Hill",),
        ("Lake",),
        ("Peña",),
    ]
    assert collect_sorted(
        warehouse.read("rejected_flights"), "file_name", "reason"
    ) == [("02.csv", "unknown: mkt_carrier")]


def test_load_with_fail_on_rejection_raises_before_writing(tmp_path, load):
    with pytest.raises(RejectedLinesError, match="unknown: state in counties.csv"):
        load(
            edit_delivery("cases/counties.csv", "Dovia", "Nowhere"),
            STRICT,
            fail_on_rejection=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_replace_flights_with_fail_on_rejection_raises_before_writing(
    spark, tmp_path, warehouse
):
    raw_flights_df = make_df(spark, "raw_flights", [{}, {"tail_num": "N1234567890"}])
    with pytest.raises(RejectedLinesError, match="too_long: tail_num"):
        replace_flights(
            warehouse,
            raw_flights_df,
            make_dimension_dfs(spark),
            STRICT,
            fail_on_rejection=True,
        )
    assert list(tmp_path.iterdir()) == []


def test_missing_lookup_file_fails_load(load):
    with pytest.raises(FileNotFoundError, match="no airlines"):
        load(
            {path: text for path, text in FILES.items() if "airlines" not in path}, BULK
        )


def test_ragged_lookup_line_is_quarantined_with_dependent_lines(warehouse, load):
    contents = edit_delivery("lookups/states.csv", '"Isles, Outer"', "Isles, Outer")
    with pytest.raises(RejectedLinesError, match="wrong_field_count in states.csv"):
        load(contents, BULK, fail_on_rejection=True)
    load(contents, BULK)
    assert collect_sorted(warehouse.read("rejected_codes"), "ragged_line") == [
        ('"IS",Isles, Outer',)
    ]
    assert collect_sorted(warehouse.read("rejected_flights"), "mkt_carrier_fl_num") == [
        ("4",),
        ("6",),
    ]


def test_reload_overwrites_existing_data_only_on_success(warehouse, load, monkeypatch):
    load(edit_delivery("flights/02.csv", "2020-02-28", "2019-01-01"), BULK)
    warehouse.append("fact_flight", warehouse.read("fact_flight"), label="april")
    load(FILES, BULK)
    assert warehouse.table("fact_flight").labels() == []
    assert report(daily.flights_and_new_cases, warehouse) == MAIN_REPORT

    def raise_connection_error(*args):
        raise ConnectionError

    monkeypatch.setattr(full, "draft_cases", raise_connection_error)
    with pytest.raises(ConnectionError):
        load(edit_delivery("lookups/states.csv", '"NV"', '"XX","First"\n"NV"'), BULK)
    assert report(daily.flights_and_new_cases, warehouse) == MAIN_REPORT


def test_reload_is_atomic_across_tables(warehouse, load, monkeypatch):
    def read_committed_state():
        reader = Warehouse(warehouse.spark, warehouse.location)
        return {name: reader.table(name).folders() for name in reader.snapshot()}

    def with_state_capture(write_fn):
        def wrapper(*args, **kwargs):
            observed_states.append(read_committed_state())
            write_fn(*args, **kwargs)
            observed_states.append(read_committed_state())

        return wrapper

    def raise_connection_error(*args):
        raise ConnectionError

    load(FILES, BULK)
    old_state = read_committed_state()
    ranking = report(summaries.airline_ranking, warehouse)
    observed_states = []
    reordered = edit_delivery(
        "lookups/airlines.csv", '"K1"', '"A0","Never Flown"\n"K1"'
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", raise_connection_error)
        load(reordered, BULK)
    assert report(summaries.airline_ranking, warehouse) == ranking

    # Capture the state a crash would leave just before or after each table commit or file write.
    monkeypatch.setattr(Table, "commit", with_state_capture(Table.commit))
    monkeypatch.setattr(files, "write_text", with_state_capture(files.write_text))
    load(reordered, BULK)
    new_state = read_committed_state()
    assert all(old_state[name] != new_state[name] for name in old_state)
    assert [state for state, _ in itertools.groupby(observed_states)] == [
        old_state,
        new_state,
    ]
    assert report(summaries.airline_ranking, warehouse) == ranking


def test_load_reads_only_explicit_input_paths(warehouse, tmp_path_factory):
    custom_paths = dict(
        zip(FILES, ["x/1", "x/2", "_3", "y/a.csv", "z/a.csv", "deep/er/c"])
    )
    contents = {custom_paths[path]: text for path, text in FILES.items()} | {
        "y/b.csv": "not\nnamed"
    }
    root = write_files(tmp_path_factory.mktemp("anywhere"), contents)
    inputs = {
        "states": f"{root}/x/1",
        "airlines": [f"{root}/x/2"],
        "airports": f"{root}/_3",
        "flights": [f"{root}/y/a.csv", f"{root}/z"],
        "cases": f"{root}/deep/er",
    }
    with pytest.raises(FileNotFoundError):
        load_folder(warehouse, inputs | {"cases": f"{root}/missing"})
    with pytest.raises(AmbiguousInputError, match="more than one input"):
        load_folder(warehouse, inputs | {"states": f"{root}/x"})
    with pytest.raises(AmbiguousInputError, match="counties"):
        load_folder(warehouse, inputs | {"counties": f"{root}/y/b.csv"})
    assert not files.exists(warehouse.spark, warehouse.location)
    load_folder(warehouse, inputs, STRICT, fail_on_rejection=True)
    assert report(daily.flights_and_new_cases, warehouse) == MAIN_REPORT


@pytest.mark.parametrize(
    "name", ["state_population.csv", "carriers.csv", "states_2021.txt"]
)
def test_unknown_or_duplicate_lookup_file_fails_load(load, name):
    with pytest.raises(AmbiguousInputError, match=name):
        load(FILES | {f"lookups/{name}": "a,b\nNV,3\n"}, BULK)


def test_discovers_lookup_files_with_date_or_version_suffix(spark, tmp_path):
    names = {
        "airlines": "AIRLINE",
        "airports": "airports_v2.csv",
        "states": "states_2022-01.gz",
    }
    input_dir = write_files(
        tmp_path, {f"lookups/{name}": "" for name in names.values()}
    )
    assert {
        key: Path(path).name
        for key, path in discover_input_paths(spark, input_dir).items()
    } == names


def test_csv_load_preserves_newlines_in_staged_fields(spark, make_tables):
    data_dir = make_tables(
        raw_airlines=[(1, "K1", "Kite\nAir")],
        raw_airports=[(1, "AAA", ""), (2, "BBB", "")],
        raw_states=[(1, "NV", "North\nvale"), (2, "EM", "Eastmoor")],
        raw_flights=[{}, {"origin_city_name": "New\nTown"}],
        raw_cases=[{"state": "north\nvale"}, {"state": "North vale"}],
    )
    assert collect_sorted(full.load_warehouse_bulk(spark, data_dir))[-2:] == [
        ("fact_case", 1, 0, 1, 5),
        ("fact_flight", 2, 0, 0, 800),
    ]


def test_correction_in_later_file_gets_higher_record_id(warehouse, load):
    correction = CASE_HEADER + "2020-03-01,Hill,Dovia,03001,11,0\n" * 50
    load(FILES | {"cases/update.csv": correction}, BULK)
    latest_df = latest_county_daily_totals(warehouse.read("fact_case")).where(
        "state_id = 4"
    )
    assert collect_sorted(latest_df, "cases") == [(11,)]


def test_staging_views_are_dropped_on_context_exit(spark, odd_dir):
    with pytest.raises(KeyError), Delivery.from_tables(spark, odd_dir).staged("today_"):
        assert len(spark.catalog.listTables(pattern="today_*")) == 5
        assert spark.sql("SELECT * FROM today_raw_flights").count() == 240
        raise KeyError
    assert spark.catalog.listTables(pattern="today_*") == []


@pytest.mark.parametrize("profile", PROFILES.values(), ids=PROFILES)
def test_loaded_warehouse_has_unique_ids_and_no_orphans(
    spark, warehouse, sample_dir, profile
):
    delivery = Delivery.from_tables(spark, sample_dir)
    load_delivery(warehouse, delivery, profile)
    foreign_key_audit = audit_foreign_keys(spark, warehouse.location).collect()
    assert all(row.row_count > 0 and row.orphan_rows == 0 for row in foreign_key_audit)
    id_audit_df = audit_primary_keys(spark, warehouse.location).where("key_kind = 'id'")
    assert collect_sorted(id_audit_df, "most_copies") == [(1,)] * 6
    if profile.whole_files:
        totals_df = (
            full.file_summary(warehouse, delivery).groupBy("source").sum("rows_loaded")
        )
        row_counts = [
            warehouse.read(table).count() for table in ("fact_case", "fact_flight")
        ]
        assert [total for _, total in collect_sorted(totals_df)] == row_counts
