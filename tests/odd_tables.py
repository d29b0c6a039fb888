"""Small edge-case tables. All values, including malformed text, are synthetic test data."""

import random
from datetime import date, timedelta

from flightcase.schemas import CASE_FIELDS, FLIGHT_FIELDS

NAMES = [
    "Peña",
    "PENA",
    "Pen\N{COMBINING TILDE}a",
    "Peña ",
    " ",
    "",
    'Wren "Express", Ltd',
    "back\\slash\\",
    '"',
    "#1",
    "null",
    "Ærø",
    "\N{AIRPLANE DEPARTURE}" * 200,
    "x" * 256,
]
CODES = ["K1", "k1", "ÉM", "em", "NV", "NV ", "Z,", ""]
DATES = [
    "2020-02-28",
    "2020-02-29",
    "2020-03-01",
    "2020-03-03",
    "2020-07-01",
    "1000-01-01",
]
BAD_DATES = [
    "2021-02-29",
    "2020-3-1",
    "0999-12-31",
    "2020-03-01 ",
    "2020-03-01T00",
    "",
    None,
]
NUMBERS = [
    "0",
    "1",
    "2",
    "060",
    "60.50",
    "-0.5",
    "-0.49",
    "0.4999999999",
    "999999999.5",
]
BAD_NUMBERS = [
    " ",
    " 1",
    "1.",
    ".5",
    "+1",
    "1e3",
    "1234567890",
    "١",
    "NaN",
    "1,0",
    "",
    None,
]
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_b",
    ".c",
    "d e+f%20.csv",
    "g[1]*{x}?.txt",
    "h:i=é~000001",
    "j.gz",
]
IDS = [-3, 0, 1, 2, 5, 2**40]
UNKNOWN_ID = 77


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    tables = {
        "raw_flights": _assign_ids_and_shuffle(
            rng, [_flight_line(rng) for _ in range(240)]
        ),
        "raw_cases": _assign_ids_and_shuffle(
            rng, [_case_line(rng) for _ in range(240)]
        ),
        "drop_lines": _assign_ids_and_shuffle(rng, _archived_lines(rng)),
        "dim_county": [(county, rng.choice(NAMES)) for county in IDS],
        "fact_flight": _assign_ids_and_shuffle(rng, _flights(rng)),
        "fact_case": _assign_ids_and_shuffle(rng, _case_records(rng)),
    }
    for dimension in ("airline", "airport", "state"):
        lookup_rows = [(code, rng.choice([*NAMES, None])) for code in [*CODES, None]]
        tables[f"raw_{dimension}s"] = _assign_ids_and_shuffle(
            rng, rng.sample(lookup_rows, len(lookup_rows))
        )
        names = ["Peña", "PENA", "line\nbreak\r", *rng.sample(NAMES, 3)]
        tables[f"dim_{dimension}"] = list(zip(IDS, rng.sample(CODES, len(IDS)), names))
    return tables


def _assign_ids_and_shuffle(rng, rows: list[tuple]) -> list[tuple]:
    """Prepend increasing ids with a negative starting offset and large gaps, then shuffle the rows."""
    rows_with_ids, last_id = [], -50
    for row in rows:
        last_id += rng.choice([1, 1, 1, 1, 1, 2, 2**21, 2**36])
        rows_with_ids.append((last_id, *row))
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _weighted_choice(rng, common: list, rare: list):
    return rng.choice(rare if rng.random() < 0.06 else common)


def _flight_line(rng) -> tuple:
    file_name = rng.choice([*FILE_NAMES, "", "..", "sub/folder.csv"])
    fields = {
        field: _weighted_choice(rng, CODES, ["??", None]) for field in FLIGHT_FIELDS
    }
    for field in ("mkt_carrier_fl_num", "cancelled", "air_time", "distance"):
        fields[field] = _weighted_choice(rng, [*NUMBERS, ""], BAD_NUMBERS)
    fields["fl_date"] = _weighted_choice(rng, DATES, BAD_DATES)
    fields["tail_num"] = _weighted_choice(
        rng, ["N1", "n1", "é" * 10, 'N"1,', "", None], ["N" * 11]
    )
    fields["dup"] = rng.choice(["Y", "y", "Ý", "Y ", "N", "", None])
    fields["origin_city_name"] = rng.choice([*NAMES, "lone\rreturn"])
    return (file_name, *fields.values())


def _case_line(rng) -> tuple:
    return (
        rng.choice(FILE_NAMES),
        _weighted_choice(rng, DATES, BAD_DATES),
        rng.choice([*NAMES, None]),
        rng.choice([*NAMES[:3] * 4, *NAMES, None]),
        rng.choice(["01001", "1001", "", None]),
        _weighted_choice(rng, NUMBERS, BAD_NUMBERS),
        _weighted_choice(rng, NUMBERS, BAD_NUMBERS),
    )


def _archived_lines(rng) -> list[tuple]:
    row_factories = {
        "lookups": lambda: [rng.choice(CODES), rng.choice(NAMES)],
        "flights": lambda: list(_flight_line(rng)[1:]),
        "cases": lambda: list(_case_line(rng)[1:]),
        "notes": lambda: list(CASE_FIELDS),
    }
    lines = [("cases/blank_header.csv", "\r"), ("flights/header_only.csv", "a,b")]
    lines.append(("cases/blank_header.csv", "2020-03-01,Lake,Peña,,1,0"))
    for _ in range(400):
        folder = rng.choice(list(row_factories))
        fields = row_factories[folder]()
        fields = _weighted_choice(
            rng, [fields], [fields[:-1], [*fields, ""], [], [" "]]
        )
        line = ",".join(_csv_field(rng, field or "") for field in fields) + rng.choice(
            ["", "\r"]
        )
        lines.append(
            (f"{folder}/{rng.choice([*FILE_NAMES, 'old/a.csv', '_old/a.csv'])}", line)
        )
    return lines


def _csv_field(rng, value: str) -> str:
    must_quote = any(character in value for character in ',"\r')
    return (
        '"' + value.replace('"', '""') + '"'
        if must_quote or rng.random() < 0.3
        else value
    )


def _flights(rng) -> list[tuple]:
    days = [
        date(2019, 12, 20) + timedelta(offset)
        for offset in [*range(100), *range(170, 200)]
    ]
    flights = [
        (
            rng.choice(
                [rng.choice(days), rng.choice(days), date.fromisoformat(DATES[2])]
            ),
            rng.choice([0, 1, 2]),
            rng.choice(["N1", "n1", "né", "NÉ", " ", "", "N2", "N3", "N4"]),
            rng.choice([False, False, True, None]),
            rng.choice([False, True, None]),
            _weighted_choice(rng, [100, 400, 900], [None, 0, -5, 2**31 - 1]),
            _weighted_choice(rng, [30, 60, 61, 120, None], [0, -5, 2**31 - 1]),
            *(_weighted_choice(rng, IDS, [UNKNOWN_ID]) for _ in range(5)),
        )
        for _ in range(700)
    ]
    isolated_cancelled_flight = (
        date(2019, 10, 1),
        1,
        "N9",
        True,
        None,
        None,
        None,
        9,
        9,
        9,
        9,
        9,
    )
    return [*flights, *flights[:20], isolated_cancelled_flight]


def _case_records(rng) -> list[tuple]:
    records = []
    for state in [*IDS[1:], UNKNOWN_ID]:
        for county in rng.sample([*IDS, UNKNOWN_ID], rng.randint(1, 5)):
            cases = 0
            for offset in range(rng.randint(0, 20), rng.choice([70, 86, 90, 90])):
                cases += rng.randint(0, offset // 8)
                day = date(2019, 12, 25) + timedelta(offset)
                for _ in range(
                    0
                    if offset % 29 == 0
                    else _weighted_choice(rng, [1, 1, 1, 0], [2, 4])
                ):
                    reported_cases = _weighted_choice(
                        rng, [cases], [0, 0, cases + 1, -(2**31), 2**31 - 1]
                    )
                    arrival_offset = offset + _weighted_choice(rng, [0], [3, 60])
                    records.append(
                        (arrival_offset, day, reported_cases, cases // 9, state, county)
                    )
    return [record[1:] for record in sorted(records, key=lambda record: record[0])]
