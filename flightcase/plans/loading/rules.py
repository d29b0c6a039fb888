"""Field validation rules for input lines."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.functions.fields import is_date, is_number
from flightcase.functions.text import is_blank, text

# Optional column that flags lines already validated by an earlier pass.
PASSED = "_passed"


@dataclass(frozen=True)
class Rule:
    """A named validation rule for one field. ``is_broken`` never evaluates to null."""

    field: str
    name: str
    is_broken: Callable[[], Column]


def required(field: str) -> Rule:
    """The field must not be blank."""
    return Rule(field, "missing", lambda: is_blank(field))


def date_or_blank(field: str) -> Rule:
    """The field must be a date unless it is blank."""
    return Rule(field, "bad_date", lambda: ~is_blank(field) & ~is_date(field))


def number_or_blank(field: str) -> Rule:
    """The field must be a number unless it is blank."""
    return Rule(field, "bad_number", lambda: ~is_blank(field) & ~is_number(field))


def max_length_rule(field: str, max_length: int) -> Rule:
    """The field must have at most ``max_length`` code points."""
    return Rule(field, "too_long", lambda: F.length(text(field)) > max_length)


# A line that violates any of these rules is malformed.
FLIGHT_RULES = (
    required("fl_date"),
    date_or_blank("fl_date"),
    required("mkt_carrier_fl_num"),
    number_or_blank("mkt_carrier_fl_num"),
    max_length_rule("tail_num", 10),
    number_or_blank("cancelled"),
    number_or_blank("air_time"),
    number_or_blank("distance"),
)
CASE_RULES = (
    required("date"),
    date_or_blank("date"),
    number_or_blank("cases"),
    number_or_blank("deaths"),
)


def passed_validation(lines_df: DataFrame) -> Column:
    """Return whether a line has already passed validation and can skip the rule checks."""
    return F.col(PASSED) if PASSED in lines_df.columns else F.lit(False)


def well_formed(lines_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the lines that satisfy all rules."""
    passes_all_rules = reduce(operator.and_, (~rule.is_broken() for rule in rules))
    return lines_df.where(passed_validation(lines_df) | passes_all_rules)
