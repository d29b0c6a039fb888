"""Shuffle rows reproducibly into shards whose row counts differ by at most one.

Rows are numbered in key order, and a Feistel network permutes the row numbers. Its domain size is a
power of four, so it is reapplied to out-of-range results until they fall in range (cycle walking;
Black and Rogaway, 2002). The mapping from row number to shard and slot is computed arithmetically
in both directions, so the permutation is never materialised.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.llm.arrays import mix64
from flightcase.llm.expressions import unused_column_name
from flightcase.operators.numbering import number_rows

_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(
            row_numbers, lambda values: self._feistel(values, self._keys())
        )

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * n_shards + shard``) back to row numbers."""
        return self._walk(
            positions, lambda values: self._feistel(values, self._keys()[::-1])
        )

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _feistel(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both consecutive from 0.

    The result depends only on ``seed`` and the ``order`` columns, with nulls sorted first. Rows
    that tie on those columns get distinct slots, but may swap them between runs.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    position_col = unused_column_name(df, "position")
    numbered = number_rows(df, order, position_col, after=-1)
    permutation = Permutation(numbered.count(), seed)

    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return (
        numbered.withColumn(position_col, permute(position_col))
        .withColumn("shard", (F.col(position_col) % n_shards).cast("int"))
        .withColumn(
            "slot", F.call_function("div", F.col(position_col), F.lit(n_shards))
        )
        .drop(position_col)
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. A large shard is split
    across several tasks.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
