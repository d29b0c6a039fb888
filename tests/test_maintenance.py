from datetime import date

import pytest

from flightcase.plans.maintenance import deliveries
from flightcase.plans.maintenance.cases import NewCasesReport, append_cases, merge_cases
from flightcase.plans.maintenance.deliveries import append_folder
from flightcase.plans.maintenance.dimensions import add_counties, upsert_codes
from flightcase.plans.maintenance.flights import merge_flights
from flightcase.plans.maintenance.repair import repair_into, repair_warehouse
from flightcase.schemas import AIRLINES, STAR_TABLES, STATES
from flightcase.sources.tables import read_table
from tests.small_delivery import FILES, FLIGHT_HEADER, make_dimension_dfs, write_files
from tests.support import make_df, collect_sorted


@pytest.fixture
def fill(spark, warehouse):
    def seed_tables(**tables):
        for name, rows in tables.items():
            warehouse.replace(name, make_df(spark, name, rows))

    return seed_tables


@pytest.fixture
def states(spark):
    return make_dimension_dfs(spark)[STATES]


def test_unseen_counties_are_added_once(spark, warehouse, fill):
    fill(dim_county=[(7, "Lake"), (2, "LAKE")])
    raw_df = make_df(
        spark,
        "raw_cases",
        [{"county": name} for name in ("lake", "Peña", None, "PENA")],
    )
    for _ in range(2):
        counties = add_counties(warehouse, raw_df)
        assert collect_sorted(counties) == [
            (2, "LAKE"),
            (7, "Lake"),
            (8, "Peña"),
            (9, ""),
        ]


def test_upsert_codes_preserves_ids_and_is_idempotent(spark, warehouse, fill):
    fill(dim_airline=[(3, "K1", "Kite"), (5, "k1", "Kite"), (9, "OL", "Withdrawn")])
    raw_rows = [
        (1, "w9", None),
        (2, "K1", "KITE"),
        (3, "W9", "Wren"),
        (4, "K1", "Ignored"),
    ]
    raw_df = make_df(spark, "raw_airlines", raw_rows)
    first_result = collect_sorted(upsert_codes(warehouse, AIRLINES, raw_df))
    assert first_result == [
        (3, "K1", "KITE", "updated"),
        (5, "k1", "Kite", "unchanged"),
        (9, "OL", "Withdrawn", "unchanged"),
        (10, "w9", "", "inserted"),
    ]
    second_result = collect_sorted(upsert_codes(warehouse, AIRLINES, raw_df))
    assert second_result == [(*row[:3], "unchanged") for row in first_result]
    assert collect_sorted(warehouse.read("dim_airline")) == [
        row[:3] for row in first_result
    ]


def test_append_folder_is_idempotent_and_assigns_ids_above_existing_max(
    spark, warehouse, fill, tmp_path
):
    for dimension, df in make_dimension_dfs(spark).items():
        warehouse.replace(dimension.table, df)
    fill(fact_flight=[{"flight_id": 500}])
    files_before = set(warehouse.read("fact_flight").inputFiles())
    lines = [
        f"2020-03-01,{code},1,N1,AAA,,NV,BBB,,EM,0,N,60,400,\n"
        for code in ("K1", "w9", "ZZ")
    ]
    input_files = {
        "flights/march.csv": FLIGHT_HEADER + "".join(lines),
        "lookups/airlines.csv": "Code,Name\nK1,Renamed\nW9,Wren\nW9,Wren again\nZZ\n",
    }
    for _ in range(2):
        append_folder(
            warehouse, write_files(tmp_path / "in", input_files), name="march"
        )

    flights = collect_sorted(warehouse.read("fact_flight"), "flight_id", "airline_id")
    assert flights[0] == (500, 1)
    assert sorted(airline_id for _, airline_id in flights[1:]) == [1, 3]
    assert len({flight_id for flight_id, _ in flights}) == 3
    assert files_before < set(warehouse.read("fact_flight").inputFiles())
    assert collect_sorted(warehouse.read("dim_airline"), "name") == [
        ("Kite Air",)
    ] * 2 + [("Wren",)]
    assert collect_sorted(warehouse.read("rejected_flights"), "reason") == [
        ("unknown: mkt_carrier",)
    ]
    assert collect_sorted(warehouse.read("rejected_codes"), "ragged_line") == [("ZZ",)]


def test_append_folder_is_atomic(warehouse, fill, tmp_path, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    def collect_tables():
        return {name: collect_sorted(df) for name, df in warehouse.snapshot().items()}

    fill(dim_airline=[(5, "K1", "Stored")], fact_flight=[{}])
    before = collect_tables()
    input_dir = write_files(tmp_path / "in", FILES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(deliveries, "append_cases", raise_connection_error)
        append_folder(warehouse, input_dir, "march", repeat_codes=True)
    assert collect_tables() == before

    for _ in range(2):
        append_folder(warehouse, input_dir, "march", repeat_codes=True)
    airlines = collect_sorted(warehouse.read("dim_airline"), "airline_id", "code")
    assert airlines == [(5, "K1"), (6, "K1"), (7, "K2"), (8, "W9")]
    airline_ids = [
        row[0] for row in collect_sorted(warehouse.read("fact_flight"), "airline_id")
    ]
    assert airline_ids == [1, 5, 5, 5, 7, 8, 8]


def test_repair_archives_removed_rows_and_is_idempotent(spark, warehouse, odd_dir):
    outcomes = collect_sorted(repair_into(warehouse, odd_dir))
    for name in STAR_TABLES:
        outcomes_by_id = {row[1]: row[2:] for row in outcomes if row[0] == name}
        assert collect_sorted(warehouse.read(f"removed_{name}")) == [
            row + outcomes_by_id[row[0]]
            for row in collect_sorted(read_table(spark, odd_dir, name))
            if outcomes_by_id[row[0]][1] in ("orphan", "superseded")
        ]
    retained_rows = [(*row[:3], "kept") for row in outcomes if row[1] == row[2]]
    assert collect_sorted(repair_warehouse(spark, warehouse.location)) == retained_rows


def test_merge_flights_rewrites_only_updated_partitions(spark, warehouse, fill):
    january = {"date": date(2020, 1, 5)}
    fill(
        fact_flight=[
            january,
            {"duplicate": True},
            {"air_time": 61},
            {"flight_number": 2},
        ]
    )
    files_before = set(warehouse.read("fact_flight").inputFiles())
    raw_rows = [
        {"air_time": "99"},
        {"air_time": "", "dest": "AAA"},
        {"fl_date": "2020-01-06"},
        {"distance": "far"},
        {"distance": "far"},
    ]
    raw_df = make_df(spark, "raw_flights", raw_rows)
    dimensions = make_dimension_dfs(spark)

    merged = merge_flights(warehouse, raw_df, dimensions)
    columns = ("flight_id", "air_time", "duplicate", "destination_airport_id", "action")
    *existing, inserted = collect_sorted(merged, *columns)
    assert existing == [
        (1, 60, False, 2, "unchanged"),
        (2, None, True, 2, "updated"),
        (3, None, False, 2, "updated"),
        (4, 60, False, 2, "unchanged"),
    ]
    assert inserted[0] > 4 and inserted[-1] == "inserted"
    (unchanged_file,) = files_before & set(warehouse.read("fact_flight").inputFiles())
    assert "202001" in unchanged_file
    assert collect_sorted(warehouse.read("rejected_flights"), "line_id") == [(4,), (5,)]

    after_first_merge = collect_sorted(warehouse.read("fact_flight"))
    assert after_first_merge == collect_sorted(merged.drop("action"))
    assert (
        collect_sorted(merge_flights(warehouse, raw_df, dimensions), "action")
        == [("unchanged",)] * 5
    )
    assert collect_sorted(warehouse.read("fact_flight")) == after_first_merge
    merge_flights(
        warehouse, make_df(spark, "raw_flights", [{"origin": "?"}]), dimensions
    )
    assert collect_sorted(warehouse.read("rejected_flights"), "line_id") == [
        (1,),
        (4,),
        (5,),
    ]


def test_merge_cases_deduplicates_by_county_and_date(spark, warehouse, fill, states):
    day_before = {"date": date(2020, 2, 29)}
    fill(
        dim_county=[(1, "Lake")],
        fact_case=[{"cases": 1}, {"cases": 2}, day_before | {"cases": 8}, day_before],
    )
    raw_rows = [
        {"cases": "3"},
        {"cases": "4"},
        {"county": "Hill"},
        {"county": "Fen", "state": "?"},
    ]
    raw_df = make_df(spark, "raw_cases", raw_rows)

    merged = collect_sorted(
        merge_cases(warehouse, raw_df, states), "record_id", "cases", "action"
    )
    assert merged[:2] == [(2, 4, "updated"), (4, 0, "unchanged")]
    assert [row[1:] for row in merged[2:]] == [(5, "inserted")]
    assert collect_sorted(warehouse.read("dim_county")) == [(1, "Lake"), (2, "Hill")]

    after_first_merge = collect_sorted(warehouse.read("fact_case"))
    assert (
        collect_sorted(merge_cases(warehouse, raw_df, states), "action")
        == [("unchanged",)] * 3
    )
    assert collect_sorted(warehouse.read("fact_case")) == after_first_merge
    assert collect_sorted(warehouse.read("rejected_cases"), "line_id", "reason") == [
        (4, "unknown: state")
    ]


def test_incremental_case_merge_skips_unaffected_partitions(
    spark, warehouse, fill, states
):
    february = {"date": date(2020, 2, 29)}
    fill(
        dim_county=[(1, "Lake")],
        fact_case=[february, february, {"cases": 1}, {"cases": 2}],
    )
    files_before = set(warehouse.read("fact_case").inputFiles())
    merge_cases(warehouse, make_df(spark, "raw_cases", [{}]), states, all_months=False)
    assert collect_sorted(warehouse.read("fact_case"), "record_id", "cases") == [
        (1, 0),
        (2, 0),
        (4, 5),
    ]
    unchanged_files = files_before & set(warehouse.read("fact_case").inputFiles())
    assert unchanged_files and unchanged_files == {
        file for file in files_before if "202002" in file
    }


def test_appended_cases_get_ids_in_line_order(spark, warehouse, fill, states):
    fill(dim_county=[(1, "Lake")], fact_case=[{"record_id": 90, "cases": 1}])
    raw_rows = [
        {"line_id": 7, "cases": "3"},
        {"line_id": -200, "cases": "2"},
        {"cases": "many"},
    ]
    for _ in range(2):
        append_cases(
            warehouse, make_df(spark, "raw_cases", raw_rows), states, label="march"
        )
    records = collect_sorted(warehouse.read("fact_case"), "record_id", "cases")
    assert [cases for _, cases in records] == [1, 2, 3]
    assert collect_sorted(warehouse.read("rejected_cases"), "reason") == [
        ("bad_number: cases",)
    ]


def test_late_arriving_record_updates_same_and_next_day_idempotently(
    spark, tmp_path, states
):
    records = [{"date": date(2020, 3, day), "cases": 10 * day} for day in (1, 2, 3, 4)]
    NewCasesReport(spark, str(tmp_path)).rebuild(
        make_df(spark, "fact_case", records), states
    )
    late_df = make_df(
        spark, "raw_cases", [{"date": "2020-03-02"}, {"date": "2020-03-06"}]
    )

    for _ in range(2):
        report = NewCasesReport(spark, str(tmp_path))
        report.apply(late_df, states, delivery="late lines")
        assert [row[2:] for row in collect_sorted(report.read())] == [
            (10, 10, "same"),
            (25, 15, "changed"),
            (30, 5, "changed"),
            (40, 10, "same"),
            (5, 5, "added"),
        ]
