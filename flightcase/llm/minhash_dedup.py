"""Near-duplicate text detection with bottom-k MinHash sketches (Broder, 1997).

1. Shingles are hashed with a single hash function, and a text's sketch is its k smallest hashes.
   Texts with identical shingle sets are deduplicated first.
2. Similar texts share many sketch values, so each text can be omitted from the posting lists of its
   most frequent values and still share a list with every match (prefix filtering). This prevents
   boilerplate from producing long lists. Lists with the same minimum id are merged into a
   candidate group (the ``circle`` column).
3. Tasks compare the members of a group in tiles of bounded size: the union sketch estimates the
   similarity, and the full sets verify it. Tasks emit only the edges that merge two components.
4. A group too large for one tile is randomly partitioned twice, which connects a large cluster of
   near-duplicates in linear time. Texts with too many exclusive shingles, such as most pages built
   from one template, are then pruned. The remaining texts outside the largest component are
   compared with all the others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightcase.llm.arrays import merge_groups, mix64
from flightcase.llm.bloom import BloomFilteredKeySet
from flightcase.llm.expressions import ceil_fraction
from flightcase.llm.odds import binomial_lower_bound
from flightcase.llm.workers import (
    limit_arrow_batch_size,
    release_unused_memory,
    configure_worker_memory,
)
from flightcase.operators.graph.components import min_reachable_ids
from flightcase.workspace import materialize, scratch_folder

# When sizing tiles, a text counts as at least this many shingles, which also bounds the pair count.
_MIN_TEXT_WEIGHT = 1000
_TEXTS_PER_COUNT_BATCH = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets meet a Jaccard ``threshold``.

    Texts are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle. Shingles are compared as 64-bit hashes. The sketches have a
    false negative rate of ``miss`` at the threshold, and a much lower one for more similar pairs.
    """

    width: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss: float = 1e-6

    @property
    def least_overlap(self) -> int:
        """Minimum number of values in a full union sketch that both texts must share."""
        return binomial_lower_bound(self.sketch_size, self.threshold, self.miss)

    def shingle_set(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = hashes
        for offset in range(1, min(self.width, len(words))):
            shingles = mix64(shingles[:-1]) + hashes[offset:]
        shingles = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its minimum id, and only that document is kept. Rows
    with a null id, or a null or wordless text, are never linked and are kept. Duplicate input rows
    produce duplicate output rows. Each task holds about twice ``block_shingles`` shingles at a time.
    """
    if not 0 < config.threshold <= 1 or not config.least_overlap:
        raise ValueError(
            "The threshold must be at most 1, and high enough for the sketch size."
        )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    with scratch_folder(documents.sparkSession, "near-duplicates") as scratch_dir:
        sketches = materialize(_compute_sketches(texts, config), scratch_dir)
        unique_docs = materialize(
            sketches.where(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint", "n_shingles", "sketch")
            .agg(F.min("doc_id").alias("node")),
            scratch_dir,
        )
        members = materialize(
            _build_candidate_groups(unique_docs, config, scratch_dir), scratch_dir
        )
        candidates = BloomFilteredKeySet(
            members.select("node"), scratch_dir
        ).possibly_listed(texts, "doc_id")
        member_texts = materialize(
            candidates.toDF("node", "text").distinct(), scratch_dir
        )
        components = _CandidateGroupLinker(
            member_texts, config, block_shingles, scratch_dir
        ).link(members)
        canonical_ids = unique_docs.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("lowest")
        )
        component = F.coalesce("lowest", "doc_id")
        return materialize(
            sketches.join(
                materialize(canonical_ids, scratch_dir), "fingerprint", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates`` unchanged, deduplicating non-null ids."""
    doc_id = F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    duplicates = materialize(
        group_near_duplicates(documents, config)
        .where(doc_id.isNotNull())
        .groupBy(doc_id.alias("doc_id"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    unique_docs = BloomFilteredKeySet(duplicates.select("doc_id")).unlisted(
        documents, "doc_id"
    )
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        BloomFilteredKeySet(repeated_ids)
        .listed(documents, "doc_id")
        .dropDuplicates(["doc_id"])
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``sketch`` and, for linkable rows, a ``fingerprint`` of the shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        for batch in batches:
            sizes, fingerprints, sketches = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = config.shingle_set(text.as_py())
                is_linkable = doc_id.is_valid and len(shingles)
                sizes.append(len(shingles))
                fingerprints.append(
                    xxhash.xxh3_128_digest(shingles) if is_linkable else None
                )
                sketches.append(shingles[: config.sketch_size].copy())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )
        release_unused_memory()

    schema = (
        "doc_id bigint, n_shingles bigint, fingerprint binary, sketch array<bigint>"
    )
    return limit_arrow_batch_size(texts).mapInArrow(sketch_batches, schema)


def _build_candidate_groups(
    unique_docs: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return ``circle``, ``node`` and ``n_shingles`` rows, with similar texts sharing a ``circle``.

    With values ranked by descending frequency, if two sketches share m values, the rarest of them
    has rank m or higher in both. A value that occurs in only one text needs no posting list.
    """
    postings = unique_docs.select(
        "node", "n_shingles", F.explode("sketch").alias("value")
    )
    doc_frequencies = materialize(
        postings.groupBy("value").count().where("count > 1"), scratch_dir
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "value")
    )
    min_overlap = F.least(
        ceil_fraction(F.col("n_shingles"), config.threshold),
        F.lit(config.least_overlap),
    )
    inverted_index = materialize(
        postings.join(doc_frequencies, "value")
        .withColumn("rank", rank)
        .where(F.col("rank") >= min_overlap)
        .select("value", "node", "n_shingles"),
        scratch_dir,
    )
    group_ids = inverted_index.groupBy("value").agg(
        F.min("node").alias("circle"), F.count("*").alias("count")
    )
    shared_values = materialize(group_ids.where("count > 1").drop("count"), scratch_dir)
    return (
        inverted_index.join(shared_values, "value")
        .select("circle", "node", "n_shingles")
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateGroupLinker:
    """Finds links within candidate groups. A tile is a (``row``, ``column``) pair of blocks."""

    texts: DataFrame
    similarity: SimilarityConfig
    block_shingles: int
    folder: str

    def link(self, members: DataFrame) -> DataFrame:
        """Return each ``node`` that is connected to a smaller id, with its ``component``."""
        members = members.withColumn(
            "weight", F.greatest("n_shingles", F.lit(_MIN_TEXT_WEIGHT))
        )
        block_counts = members.groupBy("circle").agg(
            self._blocks(F.sum("weight")).alias("columns")
        )
        members = members.join(materialize(block_counts, self.folder), "circle")
        components = min_reachable_ids(self._links(_assign_random_tiles(members)))

        large_groups = materialize(
            members.where("columns > 1")
            .join(components, "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .drop("columns"),
            self.folder,
        )
        if large_groups.isEmpty():
            return components
        candidates = self._within_reach(
            large_groups.join(self._unsettled(large_groups).select("circle"), "circle")
        )
        tiles = _assign_exhaustive_tiles(
            candidates.join(self._unsettled(candidates), "circle")
        )
        new_edges = materialize(self._links(tiles), self.folder)
        return (
            components
            if new_edges.isEmpty()
            else min_reachable_ids(new_edges.union(components))
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the ``largest`` component and block counts of each multi-component group."""
        return materialize(
            members.groupBy("circle", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("circle")
            .agg(
                F.max_by("component", "weight").alias("largest"),
                self._blocks(F.sum("weight") - F.max("weight")).alias("rows"),
                self._blocks(F.sum("weight")).alias("columns"),
            )
            .where("rows > 0"),
            self.folder,
        )

    def _within_reach(self, members: DataFrame) -> DataFrame:
        """Return the members whose Jaccard upper bound within their group meets the threshold.

        A member's exclusive shingles cannot be in any intersection. The other text's exclusive
        shingles add to the union, and there are at least ``fewest`` of them, the group minimum.
        """
        texts = self.texts.join(members.select("node").distinct(), "node")
        exclusive_counts = _count_exclusive_shingles(texts, self.similarity)
        member_counts = materialize(
            members.join(exclusive_counts, "node", "left").fillna(0, "own"), self.folder
        )
        min_counts = member_counts.groupBy("circle").agg(F.min("own").alias("fewest"))
        upper_bound = F.expr("(n_shingles - own) / (n_shingles + fewest)")
        candidates = member_counts.join(materialize(min_counts, self.folder), "circle")
        return candidates.where(upper_bound >= self.similarity.threshold)

    def _links(self, tiles: DataFrame) -> DataFrame:
        config = self.similarity
        return (
            tiles.select("circle", "row", "column", "node", "component", "probes")
            .join(self.texts, "node")
            .groupBy("circle", "row", "column")
            .applyInArrow(
                lambda tile: _find_links_in_tile(tile, config),
                "source bigint, target bigint",
            )
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)


def _count_exclusive_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count the shingles of each ``node`` that occur in no other text, as column ``own``."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _TEXTS_PER_COUNT_BATCH):
                chunk = batch.slice(offset, _TEXTS_PER_COUNT_BATCH)
                shingle_sets = [
                    config.shingle_set(text.as_py()) for text in chunk["text"]
                ]
                nodes = np.repeat(
                    chunk["node"].to_numpy(),
                    [len(shingles) for shingles in shingle_sets],
                )
                values, indices, _, doc_counts = np.unique_all(
                    np.concatenate(shingle_sets)
                )
                yield pa.record_batch(
                    {"value": values, "node": nodes[indices], "holders": doc_counts}
                )
        release_unused_memory()

    return (
        texts.mapInArrow(count_shingles, "value bigint, node bigint, holders bigint")
        .groupBy("value")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to up to two random blocks of its group, with one tile per block."""
    block_ids = F.array_distinct(
        F.array(_hash_block_id("columns", 1), _hash_block_id("columns", 2))
    )
    return members.withColumn("column", F.explode(block_ids)).withColumns(
        {"row": F.lit(0), "component": F.col("node"), "probes": F.lit(True)}
    )


def _assign_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare each member outside the largest component with its whole group."""
    probe_members = members.where(F.col("component") != F.col("largest"))
    probes = probe_members.withColumn(
        "column", _explode_block_ids("columns")
    ).withColumns({"row": _hash_block_id("rows"), "probes": F.lit(True)})
    targets = members.withColumn("row", _explode_block_ids("rows")).withColumns(
        {"column": _hash_block_id("columns"), "probes": F.lit(False)}
    )
    return probes.unionByName(targets)


def _hash_block_id(count_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(count_col))


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))


def _find_links_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe text with the rest of the tile and return edges that merge components."""
    tile = tile.sort_by([("probes", "descending"), ("node", "ascending")])
    shingle_sets = [config.shingle_set(text.as_py()) for text in tile["text"]]
    sketches = _SketchMatrix(shingle_sets, config)
    old_components = tile["component"].to_numpy()
    components = old_components.copy()
    for probe in range(tile["probes"].to_numpy().sum()):
        targets = (
            probe + 1 + np.flatnonzero(components[probe + 1 :] != components[probe])
        )
        for target in sketches.promising(probe, targets) if len(targets) else ():
            if components[target] != components[probe]:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[probe], shingle_sets[target], assume_unique=True
                    )
                )
                if (
                    overlap
                    / (len(shingle_sets[probe]) + len(shingle_sets[target]) - overlap)
                    >= config.threshold
                ):
                    merge_groups(components, [probe, target])
    edges = np.unique(
        np.stack([old_components, components])[:, old_components != components], axis=1
    )
    return pa.table({"source": edges[0], "target": edges[1]})


class _SketchMatrix:
    """A matrix of a tile's sketches, with hash values encoded as dense ranks starting at 1."""

    def __init__(self, shingle_sets: list[np.ndarray], config: SimilarityConfig):
        self._similarity = config
        self._least_overlap = config.least_overlap
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketch_values = np.concatenate(
            [shingles[: config.sketch_size] for shingles in shingle_sets]
        )
        self._values = np.zeros((len(shingle_sets), config.sketch_size), np.intp)
        is_filled = np.arange(config.sketch_size) < self._sizes[:, None]
        self._values[is_filled] = 1 + np.unique(sketch_values, return_inverse=True)[1]

    def promising(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the targets that pass the set size and union sketch filters for the probe."""
        k = self._similarity.sketch_size
        threshold = self._similarity.threshold
        size = self._sizes[probe]
        sizes = self._sizes[targets]
        in_size_range = (sizes >= math.floor(size * threshold)) & (
            sizes <= math.ceil(size / threshold)
        )
        targets = targets[in_size_range & (sizes > 0)]

        ranks = np.arange(1, k + 1, dtype=np.int16)
        rank_lookup = np.zeros(self._values.size + 1, np.int16)
        rank_lookup[self._values[probe, :size]] = ranks[:size]
        probe_ranks = rank_lookup[self._values[targets]]
        cumulative_overlap = np.cumsum(probe_ranks > 0, axis=1, dtype=np.int16)
        union_ranks = probe_ranks + ranks - cumulative_overlap
        overlap = ((probe_ranks > 0) & (union_ranks <= k)).sum(axis=1)
        # If the union fits in the sketch, the Jaccard similarity is exact.
        union_size = size + self._sizes[targets] - cumulative_overlap[:, -1]
        return targets[
            (overlap >= self._least_overlap) | (overlap / union_size >= threshold)
        ]
