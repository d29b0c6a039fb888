"""Size checks for choosing between a small-input plan and one that scales to any input.

The library uses broadcast hints only where the size has a fixed bound. Any other join side is
broadcast only below ``spark.sql.autoBroadcastJoinThreshold``; these helpers give Spark the size
estimates it needs to decide.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.session import temporary_settings
from flightcase.workspace import materialize

_MAX_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 20_000
_HASH_BUCKETS = 2**22


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on the underlying file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate is within the broadcast threshold."""
    return size_in_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps per-task memory bounded for ``row_count`` rows.

    Spark sizes tasks by compressed bytes, but sorted or hashed rows need many times more memory.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / _MAX_ROWS_PER_TASK), usable_cores, 1)


def scoped_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count to the ``task_count`` for ``row_count`` rows.

    Unlike ``repartition``, this preserves partial aggregation of hot keys before the shuffle.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(task_count(spark, row_count)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a derived DataFrame for a fact table join, materializing it unless it is small.

    Spark assumes an aggregate is about as large as its input, and would shuffle the whole fact
    table before learning the actual size. Materialized data is broadcast if it really is small.
    Otherwise both join sides are plain scans, which adaptive execution needs to split a skewed key.
    """
    return df if is_broadcastable(df) else materialize(df)


def prefilter_by_keys(
    df: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Keep rows whose keys are in ``targets``, plus some false positives, without shuffling ``df``.

    Only truncated key hashes are broadcast, at most 4 million of them. Computing them takes a scan
    of ``targets``. The filter is skipped if the row ``counts`` of both sides show it is not worth
    the cost, because ``df`` is small or nearly every hash would match.
    """
    if counts and not _should_prefilter(*counts, len(keys)):
        return df
    hash_bucket = F.xxhash64(*keys).bitwiseAND(_HASH_BUCKETS - 1)
    target_buckets = targets.select(hash_bucket.alias("_hash")).distinct()
    return df.join(
        F.broadcast(target_buckets), hash_bucket == F.col("_hash"), "left_semi"
    )


def estimate_prefiltered_count(row_count: int, target_count: int) -> int:
    """Estimate the maximum row count after ``prefilter_by_keys``, assuming distinct keys."""
    return min(row_count, target_count + row_count * target_count // _HASH_BUCKETS)


def _should_prefilter(row_count: int, target_count: int, num_key_columns: int) -> bool:
    """Return whether the filter would drop more key values than there are hashes to shuffle."""
    dropped_fraction = math.exp(-target_count / _HASH_BUCKETS)
    return row_count * dropped_fraction * num_key_columns > target_count
