"""Benchmark contamination detection using a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the item. Therefore only the item gets a fixed-length sketch, made of its lowest shingle hashes.
Each hash occurs in a document with probability equal to the containment, regardless of its length.

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition's upper
bound sets its sketch length. To avoid false negatives, sketches are longer than the number of
shingles a match may be missing. A document probes the index with its hashes up to the largest
sketch value among the partitions it is long enough to match. Candidates with enough hits are then
verified against the full shingle sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcase.llm.bloom import BloomFilteredKeySet
from flightcase.llm.expressions import ceil_fraction, word_shingles
from flightcase.llm.odds import binomial_lower_bound
from flightcase.workspace import materialize, scratch_folder

# Require at least this many hits so a single common phrase does not produce a candidate.
_EXTRA_SKETCH_VALUES = 3
# Only items with hundreds of shingles reach this cap; the false negative rate below applies to them.
_MAX_SKETCH_SIZE = 128
_FALSE_NEGATIVE_RATE = 1e-9
# Sketch values shared by more items than this are boilerplate and are probed only when necessary.
_FREQUENT_VALUE_THRESHOLD = 16


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per ``(doc_id, item_id)`` pair whose ``containment`` meets the threshold.

    Containment is the fraction of the item's distinct word shingles found anywhere in the document,
    ignoring case and punctuation. An item with fewer than ``width`` words matches only a document
    consisting of exactly those words. Texts that are null or have no words never match. Rows that
    share an id, including null, are grouped and report their maximum containment.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = documents.select("doc_id", "text")
    shingles = word_shingles(F.col("text"), width)
    with scratch_folder(documents.sparkSession, "decontamination") as folder:
        items = materialize(_shingle_benchmark_items(benchmark, shingles), folder)
        index = _build_sketch_index(items, threshold, folder)
        candidates = materialize(
            _find_candidates(texts, shingles, index, threshold, folder), folder
        )

        candidate_docs = BloomFilteredKeySet(
            candidates.select("doc_id"), folder
        ).listed(texts, "doc_id")
        overlap_size = F.size(F.array_intersect("own_shingles", "shingles"))
        return materialize(
            candidate_docs.select("doc_id", shingles.alias("own_shingles"))
            .join(
                candidates.join(items, "item").withColumnRenamed("doc_id", "suspect"),
                F.col("doc_id").eqNullSafe(F.col("suspect")),
            )
            .groupBy("doc_id", "item_id")
            .agg(F.max(overlap_size / F.col("size")).alias("containment"))
            .where(F.col("containment") >= threshold)
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop rows whose ``doc_id`` is matched by ``find_benchmark_items``; keep the rest as is."""
    matches = find_benchmark_items(documents, benchmark, **kwargs)
    return BloomFilteredKeySet(matches.select("doc_id")).unlisted(documents, "doc_id")


def _shingle_benchmark_items(benchmark: DataFrame, shingles: Column) -> DataFrame:
    """Compute each item's shingle set. Equal sets share an ``item`` key and are searched once."""
    shingle_sets = benchmark.select(
        "item_id", F.sort_array(F.array_distinct(shingles)).alias("shingles")
    )
    item_key = F.unhex(F.md5(F.concat_ws(",", "shingles")))
    return shingle_sets.distinct().withColumns(
        {"item": item_key, "size": F.size("shingles")}
    )


def _build_sketch_index(items: DataFrame, threshold: float, folder: str) -> DataFrame:
    """Return one row per ``item`` and sketch ``value``, with the minimum hit count in ``needed``."""

    def max_missing(size: Column) -> Column:
        return size - ceil_fraction(size, threshold)

    size_bound = F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("bigint")
    sketch_size = F.least(
        max_missing(size_bound) + _EXTRA_SKETCH_VALUES,
        F.col("size"),
        F.lit(_MAX_SKETCH_SIZE),
    )
    hits_lower_bound = F.when(
        sketch_size == _MAX_SKETCH_SIZE,
        binomial_lower_bound(_MAX_SKETCH_SIZE, threshold, _FALSE_NEGATIVE_RATE),
    )
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    sketches = materialize(
        items.where("size > 0")
        .select(
            "item",
            "size",
            size_bound.alias("partition"),
            F.greatest(
                sketch_size - max_missing(F.col("size")), hits_lower_bound, F.lit(1)
            ).alias("needed"),
            F.explode(F.slice(hashes, 1, sketch_size.cast("int"))).alias("value"),
        )
        .distinct(),
        folder,
    )
    frequent_values = (
        sketches.groupBy("value")
        .count()
        .where(F.col("count") > _FREQUENT_VALUE_THRESHOLD)
    )
    item_window = Window.partitionBy("item")
    rank = F.row_number().over(item_window.orderBy(F.desc("count"), "value"))
    return materialize(
        sketches.join(frequent_values, "value", "left")
        .withColumn("skipped", F.col("count").isNotNull() & (rank < F.col("needed")))
        .withColumn("needed", F.col("needed") - F.count_if("skipped").over(item_window))
        .where(~F.col("skipped"))
        .drop("count", "skipped"),
        folder,
    )


def _find_candidates(
    texts: DataFrame, shingles: Column, index: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Return the ``(doc_id, item)`` pairs where the document has enough sketch hits."""
    partition_bounds = index.groupBy("partition").agg(
        ceil_fraction(F.min("size"), threshold), F.max("value")
    )
    hash_bounds = [
        F.when(F.size("shingles") >= min_size, F.lit(max_hash).cast("bigint"))
        for _, min_size, max_hash in partition_bounds.collect()
    ]
    # Use explode_outer: explode adds an empty-array filter that would compute the shingles twice.
    probes = (
        texts.select("doc_id", shingles.alias("shingles"))
        .withColumn("ceiling", F.array_max(F.array(*hash_bounds)))
        .select("doc_id", "ceiling", F.explode_outer("shingles").alias("shingle"))
        .withColumn("value", F.xxhash64("shingle"))
        .where((F.col("value") <= F.col("ceiling")).eqNullSafe(True))
        .select("doc_id", "value")
    )
    return (
        BloomFilteredKeySet(index.select("value"), folder)
        .possibly_listed(probes, "value")
        .distinct()
        .join(index, "value")
        .groupBy("doc_id", "item", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select("doc_id", "item")
    )
