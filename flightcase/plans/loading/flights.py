"""Transform raw flight lines into fact rows in a single pass, without shuffling the lines."""

from pyspark.sql import Column, DataFrame, SparkSession

from flightcase.functions.fields import parse_date, parse_flag, parse_integer
from flightcase.functions.text import match_key, text
from flightcase.operators.lookup import every_match, first_match, look_up
from flightcase.operators.numbering import get_max_id, unique_id
from flightcase.plans.loading.dimensions import Dimensions, build_staged_dimensions
from flightcase.plans.loading.profiles import BULK, STRICT, LoadProfile
from flightcase.plans.loading.rules import FLIGHT_RULES
from flightcase.plans.loading.screening import (
    is_rejected,
    rejected_lines,
    require_no_rejections,
    validate_lines,
)
from flightcase.schemas import FLIGHT_FIELDS, FLIGHT_ROLES, STAR_TABLES
from flightcase.sources.tables import PendingWrite, TableSource, read_table
from flightcase.sources.warehouse import Warehouse


def duplicate_flag(profile: LoadProfile) -> Column:
    """Return whether the line is flagged as a codeshare duplicate; blank means false."""
    return text("dup") == "Y" if profile.exact_flags else match_key("dup") == "y"


def with_foreign_keys(
    lines_df: DataFrame,
    dimensions: Dimensions,
    profile: LoadProfile,
    how: str = "inner",
) -> DataFrame:
    """Add the airline, airport and state foreign keys; a left join keeps unmatched lines."""
    build_lookup = every_match if profile.every_match else first_match
    lookups = {
        codes: build_lookup(df, "code", codes.id_column)
        for codes, df in dimensions.items()
    }
    for role in FLIGHT_ROLES:
        lines_df = look_up(
            lines_df, role.field, lookups[role.code_list], role.id_column, how
        )
    return lines_df


def validate_flights(
    lines_df: DataFrame, dimensions: Dimensions, profile: LoadProfile
) -> DataFrame:
    """Convert each line to a typed row with foreign keys (no ``flight_id``), or a rejection."""
    return validate_lines(
        with_foreign_keys(lines_df, dimensions, profile, "left"),
        FLIGHT_FIELDS,
        FLIGHT_RULES,
        ids={role.field: role.id_column for role in FLIGHT_ROLES},
        values={
            "date": parse_date("fl_date"),
            "flight_number": parse_integer("mkt_carrier_fl_num"),
            "tail_number": text("tail_num"),
            "cancelled": parse_flag("cancelled"),
            "duplicate": duplicate_flag(profile),
            "distance": parse_integer("distance", profile.blank_measure),
            "air_time": parse_integer("air_time", profile.blank_measure),
        },
    )


def rejected_flights(lines_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the lines rejected under both profiles, each with its rejection reason."""
    return rejected_lines(validate_flights(lines_df, dimensions, STRICT), FLIGHT_FIELDS)


def draft_flights(
    warehouse: Warehouse,
    lines_df: DataFrame,
    dimensions: Dimensions,
    profile: LoadProfile,
    after: int = 0,
) -> tuple[PendingWrite, DataFrame]:
    """Write valid flights with ids above ``after``; return the pending write and rejected lines."""
    validated_df = validate_flights(lines_df, dimensions, profile).withColumn(
        "flight_id", unique_id(after)
    )
    flight_write = warehouse.draft("fact_flight", validated_df, set_aside=is_rejected())
    rejected_df = rejected_lines(flight_write.aside, FLIGHT_FIELDS)
    return flight_write, rejected_df.distinct() if profile.every_match else rejected_df


def replace_flights(
    warehouse: Warehouse,
    lines_df: DataFrame,
    dimensions: Dimensions,
    profile: LoadProfile,
    fail_on_rejection: bool = False,
) -> DataFrame:
    """Overwrite the flight table with the valid lines, and return its rows with ``line_id``.

    Rejected lines are quarantined individually. With ``fail_on_rejection``, any rejection aborts
    the load before anything is written.
    """
    if fail_on_rejection:
        require_no_rejections(rejected_flights(lines_df, dimensions))
    flight_write, rejected_df = draft_flights(warehouse, lines_df, dimensions, profile)
    with warehouse.transaction():
        warehouse.draft("rejected_flights", rejected_df).start_over()
        flight_write.start_over()
    return flight_write.rows.select("line_id", *STAR_TABLES["fact_flight"])


class FlightAppender:
    """Appends batches using the strict profile, but rejects individual lines instead of files.

    New flights get ids above the existing maximum. The table's ids are scanned once; later appends
    scan only the previous batch.
    """

    def __init__(self, warehouse: Warehouse, dimensions: Dimensions):
        self._warehouse = warehouse
        self._dimensions = dimensions
        self._last_id = 0
        self._unscanned = warehouse.read("fact_flight")

    def append(self, lines_df: DataFrame, label: str = "") -> None:
        """Append the valid lines and quarantine the rest. Idempotent per ``label``."""
        if label in self._warehouse.table("fact_flight").labels():
            return
        self._last_id = max(self._last_id, get_max_id(self._unscanned, "flight_id"))
        flight_write, rejected_df = draft_flights(
            self._warehouse, lines_df, self._dimensions, STRICT, after=self._last_id
        )
        self._unscanned = flight_write.rows
        # Commit the flights last, so their label marks the whole batch as complete.
        self._warehouse.append("rejected_flights", rejected_df, label)
        flight_write.append(label)


def load_flights_bulk(spark: SparkSession, data: TableSource) -> DataFrame:
    """Load staged flights in bulk mode: blank measures become 0 and duplicate codes fan out."""
    return _load_staged_flights(spark, data, BULK)


def load_flights_strict(spark: SparkSession, data: TableSource) -> DataFrame:
    """Load staged flights in strict mode: blank measures stay null; lookups use the first match."""
    return _load_staged_flights(spark, data, STRICT)


def _load_staged_flights(
    spark: SparkSession, data: TableSource, profile: LoadProfile
) -> DataFrame:
    lines_df = read_table(spark, data, "raw_flights")
    dimensions = build_staged_dimensions(spark, data)
    return replace_flights(
        Warehouse.scratch(spark), lines_df, dimensions, profile
    ).drop("flight_id")
