"""Validation and parsing of date, numeric and boolean CSV fields.

These functions never trim input or raise, regardless of ANSI mode. The ``parse_`` functions do not
revalidate the format: they expect fields that passed ``is_date`` or ``is_number``, or are blank.
Blank fields skip the cast, because Spark throws an internal exception for every failed cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightcase.functions.text import text, null_if_blank

_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z"


def is_date(field: str) -> Column:
    """Check whether the field is a valid ``yyyy-MM-dd`` date in the year 1000 or later."""
    return text(field).rlike(_DATE_PATTERN) & parse_date(field).isNotNull()


def is_number(field: str) -> Column:
    """Check whether the field is one to nine digits with an optional minus sign and decimals."""
    return text(field).rlike(_NUMBER_PATTERN)


def parse_date(field: str) -> Column:
    """Parse the field as a date, returning null if it is blank."""
    return null_if_blank(field).try_cast("date")


def parse_integer(field: str, blank: int | None = None) -> Column:
    """Parse the field as an integer, rounding half away from zero. Blanks default to ``blank``."""
    number = null_if_blank(field).try_cast("decimal(10,0)").try_cast("int")
    return number if blank is None else F.coalesce(number, F.lit(blank))


def parse_flag(field: str) -> Column:
    """Parse the field as a boolean: true if it rounds to a nonzero integer, null if blank."""
    return parse_integer(field) != 0
