"""A CSV delivery small enough to verify by hand. All names and values are synthetic."""

from pathlib import Path

from flightcase.schemas import AIRLINES, AIRPORTS, STATES
from tests.support import make_df

FLIGHT_HEADER = (
    "DATE,CARRIER,NUMBER,TAIL,FROM,CITY,STATE,TO,CITY,STATE,CANCELLED,DUP,TIME,MILES,\n"
)
CASE_HEADER = "date,county,state,fips,cases,deaths\n"

FILES = {
    # Rows are sorted by neither code nor name.
    "lookups/states.csv": (
        'Code,Description\n"NV","Northvale"\n"EM","Eastmoor"\n"IS","Isles, Outer"\n"DV","Dovia"\n'
    ),
    "lookups/airlines.csv": (
        'Code,Description\n"K1","Kite Air"\n"K2","Kite Air"\n"W9","Wren ""Express"", Ltd"\n'
    ),
    "lookups/AIRPORTS.csv": (
        "Code,Description\r\n"
        '"AAA","Ash, NV: Ash Field"\r\n'
        '"BBB","Birch, EM: Birch Regional"\r\n'
        '"CCC","Cove, IS: Cove Strip"\r\n'
    ),
    "flights/02.csv": (
        FLIGHT_HEADER
        + '2020-02-28,K1,1,N1,AAA,"Ash, NV",NV,BBB,"Birch, EM",EM,0.00,N,60.00,400.00,\n'
        + '2020-02-29,K1,2,"",AAA,"Ash, NV",NV,BBB,"Birch, EM",EM,1.00,N,,400.00,\n'
        + '2020-02-29,K2,3,N3,BBB,"Birch, EM",EM,AAA,"Ash, NV",NV,0.00,Y,65.00,,\n'
    ),
    "flights/03.csv": (
        FLIGHT_HEADER
        + '2020-03-01,K1,4,N1,AAA,"Ash, NV",NV,CCC,"Cove, IS",IS,0,N,120,900,\n'
        + '2020-03-03,W9,5,N5,AAA,"Ash, NV",NV,BBB,"Birch, EM",EM,0.00,N,55.00,400.00,\n'
        + '2020-03-03,W9,6,N6,CCC,"Cove, IS",IS,AAA,"Ash, NV",NV,0.00,N,130.00,900.00,\n'
    ),
    # Covers a leap day, a decreasing cumulative total, a missing date and a county spelling variant.
    "cases/counties.csv": (
        CASE_HEADER
        + "2020-02-28,Lake,Northvale,01001,5,0\n"
        + "2020-02-29,Lake,Northvale,01001,6,1\n"
        + "2020-02-29,Peña,Northvale,01003,2,\n"
        + "2020-02-29,Lake,Eastmoor,02001,4,0\n"
        + "2020-03-01,Lake,Northvale,01001,7,1\n"
        + "2020-03-01,pena,Northvale,,,\n"
        + "2020-03-01,Hill,Dovia,03001,9,0\n"
        + "2020-03-03,Lake,Northvale,01001,12,1\n"
    ),
}

DIMENSIONS = {
    AIRLINES: [(1, "K1", "Kite Air"), (2, "K2", "Kite Air")],
    AIRPORTS: [(1, "AAA", "Ash"), (2, "BBB", "Birch")],
    STATES: [(1, "NV", "Northvale"), (2, "EM", "Eastmoor")],
}


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())
    return str(folder)


def edit_delivery(path: str, old: str, new: str) -> dict[str, str]:
    """Return a copy of FILES with the first `old` in the file at `path` replaced by `new`."""
    assert old in FILES[path]
    return FILES | {path: FILES[path].replace(old, new, 1)}


def make_dimension_dfs(spark):
    return {
        dimension: make_df(spark, dimension.table, rows)
        for dimension, rows in DIMENSIONS.items()
    }
