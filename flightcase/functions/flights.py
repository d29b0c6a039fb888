"""Column expressions shared by the flight analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightcase.functions.text import upper_ascii


def was_flown() -> Column:
    """Check whether the flight was flown, treating a null ``cancelled`` flag as flown."""
    return F.col("cancelled").isNull() | ~F.col("cancelled")


def has_valid_air_time() -> Column:
    """Check for a flown flight with positive air time. Loaders store missing times as null or 0."""
    return was_flown() & (F.col("air_time") > 0)


def was_flown_by_known_aircraft() -> Column:
    """Check whether the flight was flown and has a tail number."""
    return was_flown() & (F.col("tail_number") != "")


def normalized_tail_number() -> Column:
    """Return the tail number with ASCII letters uppercased, aliased as ``tail_number``."""
    return upper_ascii("tail_number").alias("tail_number")
