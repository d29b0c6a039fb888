"""Calendar period expressions. They operate only on dates, so they are time zone independent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(date: Column | str = "date") -> Column:
    """Truncate the date to the first day of its month, aliased as ``month``."""
    return F.trunc(date, "month").alias("month")


def week_of(date: Column | str = "date") -> Column:
    """Truncate the date to the Monday of its week, aliased as ``week_start``."""
    return F.trunc(date, "week").alias("week_start")


def distinct_months(df: DataFrame) -> Column:
    """Return a scalar subquery with the distinct months in ``df`` as a sorted array.

    The array's size is bounded by the number of calendar months, regardless of row count.
    """
    months_df = df.select(month_of()).distinct()
    return months_df.agg(F.sort_array(F.collect_list("month"))).scalar()


def is_holdout_day(date: Column | str = "date") -> Column:
    """Check whether the date is held out for model evaluation (every fifth day of the month)."""
    return F.dayofmonth(date) % 5 == 0
