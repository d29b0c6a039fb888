"""Operators for time series with one row per key and day or period.

Facts are aggregated to this grain first. A window partition then holds at most one row per
calendar day, regardless of how many fact rows its key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(keys: Sequence[str], date_column: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(date_column)


def trailing_days_window(
    keys: Sequence[str], days: int, date_column: str = "date"
) -> WindowSpec:
    """Return a per-key window of ``days`` calendar days ending on the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_column))
        .rangeBetween(1 - days, 0)
    )


def lag_by_days(
    column: str, keys: Sequence[str], days: int = 1, date_column: str = "date"
) -> Column:
    """Return the previous row's value if that row is exactly ``days`` older, otherwise null."""
    window = date_ordered_window(keys, date_column)
    return F.when(
        F.lag(date_column).over(window) == F.date_sub(date_column, days),
        F.lag(column).over(window),
    )


def daily_change(counter: str, keys: Sequence[str]) -> Column:
    """Return the day-over-day change in a cumulative counter.

    A missing previous day counts as 0, so the first day after a gap gets the full counter value.
    """
    return F.col(counter).cast("bigint") - F.coalesce(
        lag_by_days(counter, keys), F.lit(0)
    )


def daily_change_or_null(counter: str, keys: Sequence[str]) -> Column:
    """Like ``daily_change``, but return null unless both days have a value."""
    return F.col(counter).cast("bigint") - lag_by_days(counter, keys)


def change_since_last(
    counter: str, keys: Sequence[str], date_column: str = "date"
) -> Column:
    """Return a cumulative counter's change from the previous row of any age, or from 0 if none."""
    return F.col(counter).cast("bigint") - F.lag(counter, 1, 0).over(
        date_ordered_window(keys, date_column)
    )


def as_of_join(targets: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each key and ``date`` in ``targets`` to the latest series row on or before that date.

    That row's date becomes ``as_of_date``; it and the series' other columns are null if there is
    no match. Both inputs are unioned and forward-filled to avoid a range join.
    """
    value_columns = [
        column for column in series.columns if column not in (*keys, "date")
    ]
    entry = F.struct(F.col("date").alias("as_of_date"), *value_columns).alias("_entry")
    timeline = series.select(*keys, "date", entry).unionByName(
        targets.select(*keys, "date"), allowMissingColumns=True
    )
    is_target = F.col("_entry").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date", is_target)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", F.last("_entry", ignorenulls=True).over(running_window)
        )
        .where(is_target)
        .select(*keys, "date", "_latest.*")
    )
