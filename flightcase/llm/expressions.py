"""Text and array column expressions shared by several operators."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Appending copies the array, so long arrays are built in chunks of this many elements.
_CHUNK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark re-evaluates it per element."""
    return F.transform(F.array(value), body)[0]


def word_shingles(text: Column, width: int) -> Column:
    """Return the ``width``-word shingles of a text in order, lowercased and without punctuation.

    A text with fewer than ``width`` words yields one shingle. A null or wordless text yields none.
    """

    def build_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *(F.get(words, start + i) for i in range(width))
            ),
        )
        return F.when(F.size(words) > 0, shingles).otherwise(F.array())

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), build_shingles
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return n + 1 running aggregates; element i reduces the first i numbers, starting from 0."""

    def append_total(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan_chunks(values: Column) -> Column:
        def scan_chunk(offset: Column) -> Column:
            initial = F.aggregate(F.slice(values, 1, offset), F.lit(0), combine)
            return F.aggregate(
                F.slice(values, offset + 1, _CHUNK_SIZE - 1),
                F.array(initial),
                append_total,
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_CHUNK_SIZE)), scan_chunk
        )

    return F.flatten(let(numbers, scan_chunks))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)``, avoiding floating-point rounding errors."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    return F.ceil(count.cast("bigint") * ratio.numerator / ratio.denominator)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
