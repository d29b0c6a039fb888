"""Deduplication and upserts for data with any number of row versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only one row
    per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(order_by))
    )
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the existing rows with no matching key. Each side is read once."""
    versions = existing.withColumn("_is_change", F.lit(False)).unionByName(
        updates.withColumn("_is_change", F.lit(True))
    )
    return latest_per_key(versions, keys, "_is_change").drop("_is_change")
