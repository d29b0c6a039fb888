"""Global row numbering and ranking without sorting a large table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcase.operators.sizing import prepare_lookup, is_broadcastable
from flightcase.workspace import materialize

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the largest id in use, or 0 if there are no rows."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def number_rows(
    df: DataFrame, order_by: str | Sequence[str] | None, id_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive ids from ``after + 1``, sorted by ``order_by``. Ties are broken arbitrarily.

    Large inputs are range-partitioned on boundaries that Spark samples from the data, so the value
    distribution does not matter. Each partition numbers its own rows, offset by the sizes of the
    earlier partitions. Without ``order_by``, rows are numbered in input order, with no shuffle.
    """
    order_by = [order_by] if isinstance(order_by, str) else order_by
    if order_by and is_broadcastable(df):
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.withColumn(id_column, row_number + after)
    ordered = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    numbered = materialize(
        ordered.withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(id_column, _ROW_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    first_ids = [after + 1]
    for partition in range(max(partition_sizes, default=0)):
        first_ids.append(first_ids[-1] + partition_sizes.get(partition, 0))
    first_id = F.from_json(F.lit(str(first_ids)), "array<bigint>")[partition_id]
    return numbered.withColumn(id_column, first_id + F.col(id_column) % 2**_ROW_BITS)


def unique_id(after: int = 0) -> Column:
    """Generate unique, non-consecutive ids above ``after`` without a shuffle.

    Each partition has its own id range, so a retried task cannot collide with another one.
    The ids are nondeterministic until they are written.
    """
    return F.monotonically_increasing_id() + (after + 1)


def rank_descending(df: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Add a rank of 1 plus the number of rows with a larger count, so ties share a rank.

    Only the distinct counts are sorted in a single task. Counts that sum to n have fewer than
    sqrt(2 n) + 1 distinct values: 1.4 million for a trillion flights.
    """
    df = prepare_lookup(df)
    histogram = df.groupBy(count_column).agg(F.count("*").alias("_ties"))
    num_larger = F.sum("_ties").over(Window.orderBy(F.desc(count_column))) - F.col(
        "_ties"
    )
    return df.join(
        prepare_lookup(
            histogram.select(count_column, (num_larger + 1).alias(rank_column))
        ),
        count_column,
    )
