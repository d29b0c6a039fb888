"""Schemas and keys for the warehouse tables and the raw staging tables that feed them."""

from dataclasses import dataclass

# Fields of the three CSV file types, in file order.
LOOKUP_FIELDS = ("code", "description")
FLIGHT_FIELDS = (
    "fl_date",
    "mkt_carrier",
    "mkt_carrier_fl_num",
    "tail_num",
    "origin",
    "origin_city_name",
    "origin_state_abr",
    "dest",
    "dest_city_name",
    "dest_state_abr",
    "cancelled",
    "dup",
    "air_time",
    "distance",
    "placeholder",
)
CASE_FIELDS = ("date", "county", "state", "fips", "cases", "deaths")

# The five inputs of a load. Each is staged as the table raw_<input>.
INPUT_FIELDS = {
    "airlines": LOOKUP_FIELDS,
    "airports": LOOKUP_FIELDS,
    "states": LOOKUP_FIELDS,
    "flights": FLIGHT_FIELDS,
    "cases": CASE_FIELDS,
}

KEPT_CASE_FIELDS = tuple(field for field in CASE_FIELDS if field != "fips")
KEPT_FLIGHT_FIELDS = tuple(
    field
    for field in FLIGHT_FIELDS
    if field not in ("origin_city_name", "dest_city_name", "placeholder")
)

_LOOKUP_LINES = {"line_no": "bigint"} | dict.fromkeys(LOOKUP_FIELDS, "string")
_LINEAGE_COLUMNS = {"line_id": "bigint", "file_name": "string"}

STAGED_TABLES = {
    "raw_airlines": _LOOKUP_LINES,
    "raw_airports": _LOOKUP_LINES,
    "raw_states": _LOOKUP_LINES,
    "raw_flights": _LINEAGE_COLUMNS | dict.fromkeys(FLIGHT_FIELDS, "string"),
    "raw_cases": _LINEAGE_COLUMNS | dict.fromkeys(CASE_FIELDS, "string"),
}

STAR_TABLES = {
    "dim_airline": {"airline_id": "bigint", "code": "string", "name": "string"},
    "dim_airport": {"airport_id": "bigint", "code": "string", "name": "string"},
    "dim_state": {"state_id": "bigint", "code": "string", "name": "string"},
    "dim_county": {"county_id": "bigint", "name": "string"},
    "fact_flight": {
        "flight_id": "bigint",
        "date": "date",
        "flight_number": "int",
        "tail_number": "string",
        "cancelled": "boolean",
        "duplicate": "boolean",
        "distance": "int",
        "air_time": "int",
        "airline_id": "bigint",
        "origin_airport_id": "bigint",
        "origin_state_id": "bigint",
        "destination_airport_id": "bigint",
        "destination_state_id": "bigint",
    },
    "fact_case": {
        "record_id": "bigint",
        "date": "date",
        "cases": "int",
        "deaths": "int",
        "state_id": "bigint",
        "county_id": "bigint",
    },
}

# The only nullable columns in the star schema.
OPTIONAL_COLUMNS = frozenset({"cancelled", "duplicate", "distance", "air_time"})

_VALIDATION_COLUMNS = {"ragged_line": "string", "outcome": "string", "reason": "string"}

QUARANTINE_TABLES = {
    "rejected_codes": _LINEAGE_COLUMNS | {"ragged_line": "string"},
    "rejected_flights": STAGED_TABLES["raw_flights"] | _VALIDATION_COLUMNS,
    "rejected_cases": STAGED_TABLES["raw_cases"] | _VALIDATION_COLUMNS,
}

# Maps each fact table to its quarantine table and the measure used as its control total.
RECONCILIATION_CONTROLS = {
    "fact_flight": ("rejected_flights", "distance"),
    "fact_case": ("rejected_cases", "cases"),
}

# Audit tables for the rows that a repair removed from each star schema table.
REMOVED_TABLES = {
    f"removed_{table}": columns | {"kept_id": "bigint", "reason": "string"}
    for table, columns in STAR_TABLES.items()
}

# Unparsed CSV files, archived with one row per physical line.
ARCHIVE_TABLES = {
    "drop_lines": {"line_id": "bigint", "file_path": "string", "line_text": "string"}
}

TABLES = (
    STAGED_TABLES | STAR_TABLES | QUARANTINE_TABLES | REMOVED_TABLES | ARCHIVE_TABLES
)

# Names in dim_county are shared across states, so identifying a county requires a composite key.
COUNTY_KEY = ("state_id", "county_id")
ROUTE_KEY = ("origin_airport_id", "destination_airport_id")
FLIGHT_KEY = ("date", "airline_id", "flight_number", "origin_airport_id")
CASE_KEY = ("date", *COUNTY_KEY)


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[table].items()
    )


def id_column(table: str) -> str:
    """Return the name of the table's unique id column, which is always its first column."""
    return next(iter(TABLES[table]))


@dataclass(frozen=True)
class CodeList:
    """Mapping from a staged list of codes and names to its dimension table."""

    name: str
    staged_table: str
    table: str
    id_column: str


AIRLINES = CodeList("airline", "raw_airlines", "dim_airline", "airline_id")
AIRPORTS = CodeList("airport", "raw_airports", "dim_airport", "airport_id")
STATES = CodeList("state", "raw_states", "dim_state", "state_id")
CODE_LISTS = (AIRLINES, AIRPORTS, STATES)


@dataclass(frozen=True)
class DimensionRole:
    """Mapping from a staged flight's code field to the foreign key that replaces it."""

    field: str
    code_list: CodeList
    id_column: str


FLIGHT_ROLES = (
    DimensionRole("mkt_carrier", AIRLINES, "airline_id"),
    DimensionRole("origin", AIRPORTS, "origin_airport_id"),
    DimensionRole("origin_state_abr", STATES, "origin_state_id"),
    DimensionRole("dest", AIRPORTS, "destination_airport_id"),
    DimensionRole("dest_state_abr", STATES, "destination_state_id"),
)
