"""Validate input lines, keeping valid and rejected rows in a single DataFrame.

Reading, validation and lookups dominate the cost of a load. Valid and rejected rows can be written
to separate outputs in the same job, so that work is done only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.plans.loading.rules import Rule, passed_validation

RAGGED = "wrong_field_count"
_UNKNOWN = "unknown"


class RejectedLinesError(ValueError):
    """Raised before any write when a load that allows no rejections finds invalid lines."""


def validate_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    rules: Sequence[Rule],
    ids: Mapping[str, str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute the typed ``values`` for valid lines and a ``rejection`` for invalid ones.

    ``ids`` maps each lookup field to its foreign key column, which is null if there was no match.
    The first rejection reason and the raw fields are packed into one array column to minimize the
    overhead for valid rows.
    """
    ragged_line = (
        F.col("ragged_line") if "ragged_line" in lines_df.columns else F.lit(None)
    )
    needs_validation = ~passed_validation(lines_df)
    reason = F.coalesce(
        F.when(ragged_line.isNotNull(), RAGGED),
        *(
            F.when(needs_validation & rule.is_broken(), f"{rule.name}: {rule.field}")
            for rule in rules
        ),
        *(
            F.when(F.isnull(column), f"{_UNKNOWN}: {field}")
            for field, column in ids.items()
        ),
    )
    is_valid = F.isnull("reason")
    # Exploding a one-element array blocks predicate pushdown, which would duplicate every check.
    # It also splits the generated code, which would be too large to JIT-compile as one method.
    return lines_df.withColumn("reason", F.explode(F.array(reason))).select(
        "line_id",
        "file_name",
        *(F.when(is_valid, value).alias(name) for name, value in values.items()),
        *ids.values(),
        F.when(~is_valid, F.array("reason", ragged_line, *fields)).alias("rejection"),
    )


def is_rejected() -> Column:
    """Return whether a row was rejected during validation."""
    return F.isnotnull("rejection")


def rejected_lines(validated_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the rejected lines with their raw fields, a ``reason`` and an ``outcome``.

    The outcome is ``malformed`` if the line violates a rule, and ``unmatched`` if it is well-formed
    but has an unknown code or name.
    """
    rejection_fields = ("reason", "ragged_line", *fields)
    select_exprs = (
        f"rejection[{index}] AS {name}" for index, name in enumerate(rejection_fields)
    )
    outcome = F.when(F.col("reason").startswith(_UNKNOWN), "unmatched").otherwise(
        "malformed"
    )
    return (
        validated_df.where(is_rejected())
        .selectExpr("line_id", "file_name", *select_exprs)
        .withColumn("outcome", outcome)
    )


def rejection_counts() -> list[Column]:
    """Return the ``malformed_lines`` and ``unmatched_lines`` aggregates for rejected lines."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_lines")
        for outcome in ("malformed", "unmatched")
    ]


def require_no_rejections(rejected_df: DataFrame) -> None:
    """Raise ``RejectedLinesError`` if any lines were rejected, reporting the first one."""
    error_detail = F.format_string("%s in %s", "reason", "file_name")
    count, first_error = rejected_df.agg(
        F.count("*"), F.min_by(error_detail, "line_id")
    ).first()
    if count:
        raise RejectedLinesError(
            f"{count} line(s) cannot be loaded; the first is {first_error}."
        )
