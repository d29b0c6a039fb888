"""Case- and accent-insensitive lookups that resolve codes and names to dimension ids.

An *index* is a DataFrame of ``key`` and ``value`` built from one string column of a dimension.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.functions.text import match_key, text
from flightcase.operators.sizing import prepare_lookup, is_broadcastable

# Any spelling outside the top 1000 appears in less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
# Several buckets per task keep the load balanced when some hash to the same partition.
_SALT_BUCKETS_PER_TASK = 16


def every_match(dimension: DataFrame, column: str, id_column: str) -> DataFrame:
    """Build an index of all ids; duplicate keys fan out the rows joined to them."""
    return prepare_lookup(
        dimension.select(
            match_key(column).alias("key"), F.col(id_column).alias("value")
        )
    )


def first_match(dimension: DataFrame, column: str, id_column: str) -> DataFrame:
    """Build an index of the lowest id per key."""
    return _build_lookup_index(dimension, column, F.min(id_column))


def first_row_index(dimension: DataFrame, column: str, id_column: str) -> DataFrame:
    """Build an index of the lowest ``id`` per key, with that row's spelling as ``name``."""
    first_row = F.struct(
        F.min(id_column).alias("id"), F.min_by(column, id_column).alias("name")
    )
    return _build_lookup_index(dimension, column, first_row)


def match_counts(dimension: DataFrame, column: str) -> DataFrame:
    """Build an index of the row count per key."""
    return _build_lookup_index(dimension, column, F.count("*"))


def look_up(
    df: DataFrame, field: str, index: DataFrame, output_column: str, how: str = "inner"
) -> DataFrame:
    """Add the index value for ``field`` as ``output_column``. A left join keeps unmatched rows."""
    entries = index.select(
        F.col("key").alias("_key"), F.col("value").alias(output_column)
    )
    return df.join(entries, match_key(field) == F.col("_key"), how).drop("_key")


def look_up_salted(
    df: DataFrame, field: str, index: DataFrame, output_column: str, how: str = "inner"
) -> DataFrame:
    """Like ``look_up``, but salt skewed keys if the index is too large to broadcast.

    That case needs a shuffle join, which a single key may dominate. The most frequent keys are
    counted first, their rows are salted by ``line_id``, and their entries are replicated per salt.
    """
    if is_broadcastable(index) or not (salt_counts := _salt_counts(df, field)):
        return look_up(df, field, index, output_column, how)
    map_args = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    num_salts_sql = f"coalesce(map({map_args})[xxhash64(_key)], 1)"
    entries = index.select(
        F.col("key").alias("_key"), F.col("value").alias(output_column)
    )
    replicated = entries.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts_sql} - 1))")
    )
    return (
        df.withColumn("_key", match_key(field))
        .withColumn("_salt", F.expr(f"pmod(xxhash64(line_id), {num_salts_sql})"))
        .join(replicated, ["_key", "_salt"], how)
        .drop("_key", "_salt")
    )


def rows_matching(dimension: DataFrame, column: str, value: Column | str) -> DataFrame:
    """Return the dimension rows whose code or name matches ``value``."""
    return dimension.where(match_key(column) == match_key(F.lit(value)))


def unmatched_rows(
    df: DataFrame, field: str, dimension: DataFrame, column: str
) -> DataFrame:
    """Return the rows whose ``field`` has no match in the dimension's ``column``."""
    dimension_keys = dimension.select(match_key(column).alias("_key")).distinct()
    return df.join(dimension_keys, match_key(field) == F.col("_key"), "left_anti")


def deduplicate_names(df: DataFrame, field: str, order_by: str) -> DataFrame:
    """Deduplicate by match key, keeping the lowest ``order_by`` value and that row's ``name``."""
    spellings = df.groupBy(text(field).alias("name")).agg(
        F.min(order_by).alias(order_by)
    )
    return (
        spellings.groupBy(match_key("name").alias("key"))
        .agg(F.min(order_by).alias(order_by), F.min_by("name", order_by).alias("name"))
        .drop("key")
    )


def _salt_counts(df: DataFrame, field: str) -> Counter[int]:
    """Return the number of salt buckets for each frequent key, indexed by key hash."""
    top_keys = (
        df.rollup(field)
        .agg(F.count("*").alias("rows"), F.grouping_id().alias("is_total"))
        .orderBy(F.desc("rows"), F.desc("is_total"))
        .select(F.xxhash64(match_key(field)), "rows")
        .take(1 + _MAX_SALTED_KEYS)
    )
    num_buckets = _SALT_BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = Counter()
    for key_hash, row_count in top_keys[1:]:
        salt_counts[key_hash] += num_buckets * row_count // top_keys[0]["rows"]
    return +salt_counts


def _build_lookup_index(
    dimension: DataFrame, column: str, agg_expr: Column
) -> DataFrame:
    return prepare_lookup(
        dimension.groupBy(match_key(column).alias("key")).agg(agg_expr.alias("value"))
    )
