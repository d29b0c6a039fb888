"""Helpers for reading corpus tables and splitting labels into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.sources.files import escape_glob


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(escape_glob(f"{folder}/{table}.parquet"))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def training_sample(df: DataFrame, limit: int, strata: str | None = None) -> DataFrame:
    """Sample at most ``limit`` rows by ``doc_id`` hash, so partitioning does not affect the result.

    Each value of the ``strata`` column gets a roughly equal share, so rare classes are represented.
    """
    stratum = F.col(strata) if strata else F.lit(True)
    counts = df.groupBy(stratum).count().collect()
    if not counts:
        return df
    fractions = F.create_map(
        *(
            F.lit(entry)
            for value, count in counts
            for entry in (value, limit / len(counts) / count)
        )
    )
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.where(unit_hash <= fractions[stratum])
        .orderBy(unit_hash / fractions[stratum])
        .limit(limit)
    )
