"""Test reports and audits against hand-calculated results on small synthetic datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from flightcase.queries import all_queries
from tests.support import collect_sorted, write_tables

JAN, FEB, MAR, APR = (date(2020, month, 1) for month in (1, 2, 3, 4))

COLUMN_ALIASES = {
    "airline": "airline_id",
    "origin": "origin_airport_id",
    "to": "destination_airport_id",
    "state": "origin_state_id",
    "to_state": "destination_state_id",
    "tail": "tail_number",
}
STATES = [(1, "NV", "Northvale"), (2, "EM", "Eastmoor")]
AIRPORTS = [(1, "AAA", "Ash"), (2, "BBB", "Birch"), (3, "CCC", "Cove")]


def day(day_number: int) -> date:
    """Return the date for a day number, where 1 is 1 March 2020. Days 2, 9, 16, etc. are Mondays."""
    return MAR + timedelta(day_number - 1)


def make_flight(flight_day: int | date = 1, **overrides) -> dict:
    """Build a flight row. Defaults: airline 1, airport and state 1 to 2, 400 miles, 60 minutes."""
    row = {COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()}
    return {
        "date": day(flight_day) if isinstance(flight_day, int) else flight_day
    } | row


def record(
    report_day: int | date, cases: int, deaths: int = 0, county: int = 1, state: int = 1
) -> dict:
    report_date = day(report_day) if isinstance(report_day, int) else report_day
    return dict(
        date=report_date, cases=cases, deaths=deaths, county_id=county, state_id=state
    )


def example(*expected: tuple, only: str = "true", **tables) -> tuple:
    return tables, only, list(expected)


EXAMPLES = {
    "cancellations_by_airline_month": example(
        (1, FEB, "Kite", 1, 0, 1, None),
        (1, MAR, "Kite", 4, 1, 1, 1 / 3),
        dim_airline=[(1, "K1", "Kite")],
        fact_flight=[make_flight(cancelled=flag) for flag in (True, False, False, None)]
        + [make_flight(0, cancelled=None), make_flight(airline=9)],
    ),
    "route_ranking": example(
        (1, 2, "AAA", "BBB", 2, 2, 400, 60.0, 1),
        (2, 1, "BBB", "AAA", 2, 1, 800, 45.0, 1),
        (3, 3, "CCC", "CCC", 1, 1, 0, None, 3),
        dim_airport=AIRPORTS,
        fact_flight=[
            make_flight(),
            make_flight(airline=2, cancelled=True, distance=None, air_time=0),
        ]
        + [make_flight(origin=2, to=1, air_time=minutes) for minutes in (30, 60)]
        + [
            make_flight(origin=3, to=3, distance=None, air_time=-5),
            *[make_flight(to=9)] * 3,
        ],
    ),
    "state_to_state_flows": example(
        (day(-5), 1, 2, 1, 0, 1.0),
        (day(2), 1, 2, 3, 1, 0.75),
        (day(2), 2, 1, 1, 3, 1.0),
        (day(2), 2, 2, 1, 1, 0.25),
        fact_flight=[
            make_flight(1),
            make_flight(2),
            make_flight(2),
            make_flight(8, cancelled=None),
        ]
        + [
            make_flight(3, cancelled=True),
            make_flight(4, state=2, to_state=1),
            make_flight(5, state=2),
        ],
    ),
    "airport_traffic_recovery": example(
        (1, JAN, "AAA", 2, 1, 1.0),
        (1, MAR, "AAA", 1, 0, 1 / 3),
        (1, APR, "AAA", 0, 0, 0.0),
        (2, JAN, "BBB", 0, 0, None),
        (2, MAR, "BBB", 0, 1, None),
        (2, APR, "BBB", 0, 0, None),
        dim_airport=AIRPORTS,
        fact_flight=[
            make_flight(JAN, to=1),
            make_flight(JAN, to=9),
            make_flight(MAR, cancelled=None),
        ]
        + [make_flight(APR, to=3, cancelled=True)],
    ),
    "airline_share_by_airport": example(
        (1, MAR, 5, 3, 4, 0.4, 0.36),
        (1, APR, 1, 1, 1, 1.0, 1.0),
        fact_flight=[
            make_flight(airline=airline, cancelled=airline == 4)
            for airline in (7, 7, 4, 4, 1)
        ]
        + [make_flight(APR)],
    ),
    "route_changes_by_month": example(
        (1, JAN, 2, 2, 0, 0),
        (1, FEB, 0, 0, 0, 2),
        (1, APR, 2, 1, 1, 0),
        fact_flight=[
            make_flight(JAN),
            make_flight(JAN),
            make_flight(JAN, to=3),
            make_flight(FEB, cancelled=True),
        ]
        + [make_flight(APR, cancelled=None), make_flight(APR, origin=2, to=1)],
    ),
    "aircraft_utilization": example(
        ("N1", 4, 3, day(1), day(9), 180, 1200, 6),
        ("N1 ", 1, 1, day(1), day(1), 0, 0, 0),
        fact_flight=[
            make_flight(1),
            make_flight(1, tail="n1"),
            make_flight(2, air_time=None, distance=None),
        ]
        + [
            make_flight(5, cancelled=True),
            make_flight(9, cancelled=None),
            make_flight(tail=""),
        ]
        + [make_flight(tail="n1 ", air_time=None, distance=None)],
    ),
    "traffic_cube": example(
        *(
            (month, airline, state, *metrics)
            for month in (MAR, None)
            for airline, metrics in [(1, (2, 0, 800, 30)), (2, (1, 1, None, None))]
            + [(None, (3, 1, 800, 30))]
            for state in (1, None)
        ),
        fact_flight=[make_flight(), make_flight(air_time=0, cancelled=None)]
        + [make_flight(airline=2, cancelled=True, distance=None, air_time=None)],
    ),
    "air_time_outliers": example(
        (1, 1, 2, 29, 6, 60.0),
        (6, 1, 2, 121, 6, 60.0),
        fact_flight=[
            make_flight(air_time=minutes)
            for minutes in (29, 30, 50, 70, 120, 121, 0, None)
        ]
        + [
            make_flight(air_time=900, cancelled=True),
            make_flight(origin=2, to=1, air_time=900),
        ],
    ),
    "county_daily_changes": example(
        (1, 1, day(1), False, 5, 1, False),
        (1, 1, day(2), True, 3, -1, True),
        (1, 1, day(4), False, 7, 0, False),
        (2, 1, day(2), False, -2, 0, False),
        fact_case=[record(1, 5, 1), record(2, 99), record(2, 8), record(4, 7)]
        + [record(2, -2, state=2)],
    ),
    "state_totals_carried_forward": example(
        (1, day(1), 5, 5, 1, 0),
        (1, day(3), 7, 2, 1, 1),
        (1, day(4), 7, 0, 0, 2),
        (1, day(6), 6, -1, 1, 1),
        (2, day(4), 9, 9, 1, 0),
        (2, day(6), 9, 0, 0, 1),
        fact_case=[
            record(1, 50),
            record(1, 5),
            record(3, 2, county=2),
            record(4, 9, state=2),
        ]
        + [record(6, 4)],
    ),
    "monthly_cases_and_deaths": example(
        (1, JAN, "Northvale", 1, 10, 1, 0.1),
        (1, MAR, "Northvale", 2, 8, 2, 0.25),
        (1, APR, "Northvale", 1, -1, 0, None),
        dim_state=STATES,
        fact_case=[record(JAN, 10, 1), record(20, 99), record(20, 15, 3), record(2, 70)]
        + [record(5, 3, county=2), record(APR, 14, 3), record(1, 1, state=9)],
    ),
    "top_counties_by_week": example(
        (1, day(2), 1, 4, "D", 9),
        (1, day(2), 2, 1, "A", 5),
        (1, day(2), 3, 2, "B", 5),
        (1, day(16), 1, 3, "C", 2),
        dim_county=list(enumerate("ABCD", 1)),
        fact_case=[
            record(8, cases, county=n) for n, cases in enumerate([5, 5, 5, 9, 50], 1)
        ]
        + [record(2, 80, county=3), record(16, 7, county=3), record(16, 5)],
    ),
    "county_growth_streaks": example(
        (1, 1, day(16), day(30), 3, 4),
        # County 1's weekly deltas are -3, -1, 1, 4 and 4. County 2 always grows but has a missing week.
        fact_case=[
            record(2 + 7 * week, cases)
            for week, cases in enumerate([10, 7, 6, 7, 11, 15])
        ]
        + [
            record(2 + 7 * week, 2**week, county=2) for week in (0, 1, 2, 3, 5, 6, 7, 8)
        ],
    ),
    "repair_county_series": example(
        (1, 1, day(1), True, 0, 0, 0, 0),
        (1, 1, day(2), True, 4, 0, 4, 0),
        (1, 1, day(3), False, 5, 0, 1, 0),
        (1, 1, day(4), True, 7, 2, 2, 2),
        (1, 1, day(5), True, 9, 2, 2, 0),
        (1, 1, day(6), True, 9, 2, 0, 0),
        (1, 1, day(7), True, 9, 2, 0, 0),
        fact_case=[
            record(1, 0),
            record(2, 1),
            record(2, 4),
            record(4, 0, 2),
            record(5, 30),
        ]
        + [record(6, 9), record(7, -1)],
    ),
    "seven_day_flights_and_cases": example(
        (1, day(1), 2 / 7, 0, None),
        (1, day(2), 2 / 7, 1, 6.0),
        (1, day(3), 2 / 7, 2, 2.5),
        (1, day(7), 3 / 7, 2, 2.5),
        (1, day(8), 1 / 7, 2, 2.5),
        (1, day(9), 2 / 7, 1, -1.0),
        dim_state=STATES,
        fact_flight=[
            make_flight(1),
            make_flight(1, cancelled=True),
            make_flight(7),
            make_flight(9),
            make_flight(state=9),
        ],
        fact_case=[
            record(1, 4),
            record(2, 5),
            record(2, 5),
            record(3, 9),
            record(8, 50),
        ],
    ),
    "flights_cases_lag_correlation": example(
        (1, 0, 3, -1.0),
        (1, 7, 2, None),
        (1, 28, 1, None),
        dim_state=STATES,
        fact_flight=[make_flight(day_number) for day_number in (2, 3, 3, 4, 4, 4)],
        fact_case=[
            record(*row) for row in [(1, 0), (2, 6), (3, 10), (4, 12), (8, 20), (9, 25)]
        ]
        + [record(10, 30), record(31, 40), record(32, 41)],
    ),
    "inbound_case_exposure": example(
        (day(1), 2, 1, 0, None),
        (day(2), 2, 4, 12, 1),
        fact_case=[record(1, 10, state=state) for state in (1, 2, 3, 4)]
        + [record(2, cases, state=n) for n, cases in enumerate([13, 90, 16, 1], 1)],
        fact_flight=[
            make_flight(1),
            make_flight(2, cancelled=None),
            make_flight(2, state=3, cancelled=True),
        ]
        + [make_flight(2, state=state) for state in (1, 2, 3, 4)],
    ),
    "traffic_around_outbreak": example(
        (1, "Northvale", day(30), 2, 3, 1.5),
        (2, "Eastmoor", day(1), 0, 0, None),
        dim_state=STATES,
        fact_case=[record(1, 99), record(30, 50), record(30, 50), record(31, 200)]
        + [record(1, 100, state=state) for state in (2, 9)],
        fact_flight=[make_flight(day_number) for day_number in (1, 2, 29, 30, 57, 58)]
        + [make_flight(40, cancelled=None), make_flight(40, cancelled=True)],
    ),
    "flights_with_latest_case_total": example(
        (1, day(1), None, None, JAN, 7),
        (2, day(2), day(2), 10, JAN, 7),
        (3, day(8), day(2), 10, day(8), 1),
        fact_flight=[make_flight(1), make_flight(2, cancelled=True), make_flight(8)],
        fact_case=[record(2, 5), record(2, 5), record(9, 99), record(JAN, 7, state=2)]
        + [record(8, 1, state=2)],
    ),
    "link_codeshare_flights": example(
        (5, day(1), 3, 3, 2, 2),
        (6, day(1), 2, 3, 4, 3),
        (7, day(1), 3, 3, 3, 1),
        (8, day(1), 9, 0, None, None),
        fact_flight=[
            make_flight(airline=1, air_time=0),
            make_flight(airline=2, air_time=None, tail="n1"),
        ]
        + [make_flight(airline=1, duplicate=None), make_flight(airline=3, air_time=0)]
        + [
            make_flight(airline=airline, air_time=None, duplicate=True)
            for airline in (3, 2)
        ]
        + [make_flight(airline=3, air_time=5, duplicate=True)]
        + [
            make_flight(airline=9, tail="", duplicate=True),
            make_flight(tail=""),
            make_flight(2),
            make_flight(to=3),
        ],
    ),
    "repair_warehouse": example(
        ("dim_county", 1, 1, "kept"),
        ("dim_county", 2, 1, "superseded"),
        ("dim_state", 1, 1, "kept"),
        ("fact_case", 1, 2, "superseded"),
        ("fact_case", 2, 2, "rekeyed"),
        ("fact_case", 3, None, "orphan"),
        ("fact_case", 4, 4, "kept"),
        ("fact_flight", 1, None, "orphan"),
        dim_state=STATES[:1],
        dim_county=[(2, "PENA"), (1, "Peña")],
        fact_case=[
            record(1, 5),
            record(1, 6, county=2),
            record(1, 7, county=9),
            record(2, 8),
        ],
        fact_flight=[make_flight()],
    ),
    "audit_columns": example(
        ("raw_cases", "cases", "bad_number", 2),
        ("raw_flights", "fl_date", "bad_date", 1),
        ("raw_flights", "fl_date", "missing", 2),
        ("raw_flights", "tail_num", "too_long", 1),
        ("raw_states", "description", "too_long", 1),
        only="violations > 0",
        raw_flights=[
            {"fl_date": ""},
            {"fl_date": None, "tail_num": "é" * 10, "air_time": ""},
        ]
        + [{"fl_date": "2021-02-29", "tail_num": "N" * 11}],
        raw_cases=[{"cases": cases} for cases in (" ", " ", "", "-060.50")],
        raw_states=[(1, "é" * 255, "x" * 256)],
    ),
    "repeated_lookup_codes": example(
        ("airline_code", 1, "", 2, 0),
        ("airport_code", 2, "áaa", 2, 3),
        ("state_name", 1, "NORTHVALE", 2, 1),
        raw_airlines=[(1, None, ""), (2, "", ""), (3, "K1", "")],
        raw_airports=[(5, "AAA", ""), (2, "áaa", ""), (7, "AAA ", "")],
        raw_states=[(1, "NV", "NORTHVALE"), (2, "EM", "Northvale")],
        raw_flights=[{}, {"dest": "aaa", "fl_date": "soon"}],
        raw_cases=[{}],
    ),
    "county_identity_conflicts": example(
        (1, "Peña", 3, 2, 1, 1),
        (4, "Lake", 2, 1, 1, 2),
        raw_cases=[
            {"county": "Peña"},
            {"county": "PENA", "state": "northvale", "fips": ""},
        ]
        + [{"county": "Peña", "state": ""}, {}, {"fips": "1001"}, {"county": "Lake "}]
        + [{"county": "", "state": state} for state in ("A", "B")],
    ),
    "compare_load_profiles": example(
        (MAR, 3, 3, 2, 801, 401, 20.0, 60.0),
        (APR, 1, 0, 0, 0, 0, None, None),
        raw_airlines=[(1, "K1", ""), (2, "k1", ""), (3, "W9", "")],
        raw_airports=AIRPORTS,
        raw_states=STATES,
        raw_flights=[
            {"air_time": ""},
            {"mkt_carrier": "W9", "distance": "0.5"},
            {"dest": "ZZZ"},
        ]
        + [{"distance": "far"}, {"fl_date": "2020-04-01", "origin_state_abr": "NV "}],
    ),
    "late_lines_by_file": example(
        ("cases", "cases.csv", FEB, 2, 0, 0),
        ("flights", "flights.csv", MAR, 5, 2, 30),
        raw_flights=[
            {"fl_date": str(day(day_number))} for day_number in (1, 31, 0, -29, 32)
        ]
        + [{"fl_date": ""}],
        raw_cases=[{"date": "2020-03-01"}, {"date": "2020-02-10"}],
    ),
    "audit_airport_states": example(
        (1, 7, 1, 1, 1),
        (3, 6, 0, 1, 5),
        fact_flight=[
            make_flight(),
            make_flight(to=3, to_state=5),
            make_flight(to=3, to_state=6),
            make_flight(state=7),
        ]
        + [make_flight(origin=2, state=2, to=1, to_state=7)],
    ),
    "repeated_flights": example(
        (day(1), 1, 1, 1, 2, 1, 1, 2),
        (day(2), 1, 1, 1, 4, 3, 3, 6),
        fact_flight=[make_flight(1, air_time=None)] * 2
        + [
            make_flight(2),
            make_flight(2),
            make_flight(2, cancelled=None),
            make_flight(2, tail="n1"),
            make_flight(origin=3),
        ],
    ),
    "case_reporting_gaps": example(
        (1, 1, day(0), day(0), 1, 1, 3),
        (1, 1, day(3), day(5), 3, 4, 2),
        fact_case=[
            record(-1, 1),
            record(1, 9),
            record(1, 3),
            record(2, 4),
            record(6, 2),
        ]
        + [record(4, 1, state=2)],
    ),
    "state_day_coverage": example(
        (1, "Northvale", 1, 1, 2, 2),
        (2, "Eastmoor", 0, 0, 0, 0),
        (9, None, 0, 0, 1, 0),
        dim_state=STATES,
        fact_flight=[make_flight(1), make_flight(2), make_flight(2, cancelled=True)],
        fact_case=[
            record(1, 0),
            record(3, 1),
            record(3, 1),
            record(4, 1),
            record(2, 1, state=9),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future per query. Queries run concurrently because each leaves most cores idle."""
    queries = all_queries()
    data_dirs = {name: tmp_path_factory.mktemp("tables") for name in EXAMPLES}

    def run_query(name):
        tables, row_filter, _ = EXAMPLES[name]
        return collect_sorted(
            queries[name](spark, write_tables(data_dirs[name], tables)).where(
                row_filter
            )
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][-1]
    ]
