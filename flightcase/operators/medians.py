"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's ``size`` and ``median``, averaging the middle two for an even size.

    Intended for low-cardinality values, such as whole minutes. Rows are first counted per value,
    so a task sorts only a group's histogram rather than all its rows.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, column)
        .agg(F.count("*").alias("copies"))
        .withColumn("at_or_below", F.sum("copies").over(group_window.orderBy(column)))
        .withColumn("size", F.sum("copies").over(group_window))
    )
    twice_cumulative = 2 * F.col("at_or_below")
    lower_median = F.min(F.when(twice_cumulative >= F.col("size"), F.col(column))).cast(
        "double"
    )
    upper_median = F.min(F.when(twice_cumulative > F.col("size"), F.col(column))).cast(
        "double"
    )
    return histogram.groupBy(*keys).agg(
        F.sum("copies").alias("size"),
        ((lower_median + upper_median) / 2).alias("median"),
    )
