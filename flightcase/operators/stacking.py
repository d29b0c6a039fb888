"""Helpers for unioning DataFrames and unpivoting groups of columns into rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[dict[str, Column]]) -> Column:
    """Return a column that explodes each input row into one row per record, in a single scan."""
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
