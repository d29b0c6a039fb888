"""Membership tests against a key set of any size, with minimal shuffling of non-matching rows.

The keys are hashed into a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key maps to
one 512-bit block and sets one bit per 64-bit word. The filter is broadcast, and only rows that pass
it reach the exact hash join. The filter's size is capped, so a larger key set sends more false
positives to the join but does not affect the result. Null is treated as a regular key.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.llm.expressions import unused_column_name
from flightcase.workspace import materialize

# 32 MiB, enough for 17 million keys at a false positive rate of about 0.1%.
MAX_BLOCKS = 2**19
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8


class BloomFilteredKeySet:
    """The distinct keys of a single-column DataFrame, with a Bloom filter to prefilter lookups.

    The lookup column must have the same type as the keys. The keys are materialized in ``folder``,
    or in their own working folder by default.
    """

    def __init__(
        self, keys: DataFrame, folder: str | None = None, max_blocks: int = MAX_BLOCKS
    ):
        self._keys = materialize(keys.toDF("key").distinct(), folder)
        self._block_count = min(
            math.ceil(self._keys.count() / _KEYS_PER_BLOCK) or 1, max_blocks
        )
        words_sql = ", ".join(
            f"bit_or(shiftleft(1L, {bit}))"
            for bit in _bit_position_exprs("xxhash64(key)")
        )
        block_idx = F.expr(self._block("xxhash64(key)"))
        self._blocks = self._keys.groupBy(block_idx).agg(
            F.expr(f"array({words_sql}) AS words")
        )

    def possibly_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return self._filtered(df, column, passing=True)

    def listed(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        flag_col = unused_column_name(df, "listed")
        return self._confirmed(df, column, flag_col).where(flag_col).drop(flag_col)

    def unlisted(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose key is not in the set."""
        flag_col = unused_column_name(df, "listed")
        return self.flagged(df, column, flag_col).where(~F.col(flag_col)).drop(flag_col)

    def flagged(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's key is in the set."""
        unmatched_df = self._filtered(df, column, passing=False).withColumn(
            flag_col, F.lit(False)
        )
        return unmatched_df.union(self._confirmed(df, column, flag_col))

    def _confirmed(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        # Use a left join because the optimizer pushes semi- and anti-joins below the Bloom filter.
        key_col = unused_column_name(df, "list_key")
        hit_col = unused_column_name(df, "list_hit")
        lookup_df = self._keys.select(
            F.col("key").alias(key_col), F.lit(True).alias(hit_col)
        )
        return (
            self.possibly_listed(df, column)
            .join(
                lookup_df.hint("shuffle_hash"),
                F.col(column).eqNullSafe(F.col(key_col)),
                "left",
            )
            .withColumn(flag_col, F.col(hit_col).isNotNull())
            .drop(key_col, hit_col)
        )

    def _filtered(self, df: DataFrame, column: str, passing: bool) -> DataFrame:
        hash_col, block_col, words_col = (
            unused_column_name(df, name) for name in ("hashed", "block", "words")
        )
        joined_df = df.withColumn(hash_col, F.xxhash64(column)).join(
            F.broadcast(self._blocks.toDF(block_col, words_col)),
            F.expr(f"{self._block(hash_col)} = {block_col}"),
            "inner" if passing else "left",
        )
        bit_checks = (
            f"bit_get({words_col}[{i}], {bit}) = 1"
            for i, bit in enumerate(_bit_position_exprs(hash_col))
        )
        is_hit = F.expr(" AND ".join([f"{words_col} IS NOT NULL", *bit_checks]))
        return joined_df.where(is_hit if passing else ~is_hit).drop(
            hash_col, block_col, words_col
        )

    def _block(self, hash_expr: str) -> str:
        return f"pmod({hash_expr}, {self._block_count})"


def _bit_position_exprs(hash_expr: str) -> list[str]:
    """Return SQL expressions for a key's bit position in each word of its block."""
    return [
        f"int(shiftright(xxhash64({hash_expr}), {6 * i}) & 63)"
        for i in range(_WORDS_PER_BLOCK)
    ]
