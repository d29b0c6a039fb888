"""Aggregates with well-defined results for empty and degenerate groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether the group has multiple distinct values. Unlike a variance check, it is exact."""
    return F.min(column) != F.max(column)


def mean_to_four_decimals(column: Column | str) -> Column:
    """Return the exact mean of an integer column as ``decimal(14,4)``, rounded half away from zero.

    Values are summed as integers; only the final division uses decimal arithmetic.
    """
    numerator = F.sum(column).cast("decimal(19,0)")
    return F.try_divide(numerator, F.count(column).cast("decimal(19,0)")).cast(
        "decimal(14,4)"
    )


def arg_max(value_col: str, score_col: str) -> Column:
    """Return the value with the highest score, breaking ties by the lowest value."""
    return F.min_by(value_col, F.struct(-F.col(score_col), value_col))
