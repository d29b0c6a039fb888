"""Near-duplicate vector detection with collision-counting LSH (Huang et al., 2015).

Unit vectors are projected onto random directions, and each projection is sorted. A vector collides
with a query when it falls in the window centred on the query. Similar pairs collide in most
projections and dissimilar pairs in few, so the exact cosine similarity is only computed for pairs
that reach a collision count calibrated to the target recall.

To distribute the work, vectors are hashed into buckets (``cell``) by the signs of additional
projections, using as many independent hash tables (``deal``) as the target recall requires. A pair
is counted only in the first table where it shares a bucket. Large buckets are split into tiles, and
each task returns one row per vector instead of one per pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.llm.arrays import merge_groups
from flightcase.llm.odds import binomial_lower_bound, required_trials
from flightcase.operators.graph.components import min_reachable_ids
from flightcase.workspace import materialize, scratch_folder

# Window radius, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0
_CELL_KEYS = ["label", "dimensions", "deal", "cell"]


@dataclass(frozen=True)
class CosineLSH:
    """LSH for cosine similarity, with false negative rate ``miss`` for pairs at ``threshold``."""

    threshold: float = 0.98
    lines: int = 32
    miss: float = 1e-6
    seed: int = 0

    @property
    def least_collisions(self) -> int:
        """Minimum number of projections in which a candidate pair must collide."""
        return binomial_lower_bound(
            self.lines, math.erf(_WINDOW_DEVIATIONS / math.sqrt(2)), self.miss / 2
        )

    def collisions(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls within each query's window."""
        radius = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)
        directions = np.random.default_rng([self.seed, 0]).normal(
            size=(self.lines, vectors.shape[1])
        )
        counts = np.zeros((len(queries), len(vectors)), np.min_scalar_type(self.lines))
        ranks = np.empty(len(vectors), np.min_scalar_type(len(vectors)))
        for centres, projections in zip(directions @ queries.T, directions @ vectors.T):
            order = np.argsort(projections)
            ranks[order] = np.arange(len(vectors))
            bounds = np.searchsorted(
                projections[order], [centres - radius, centres + radius]
            )
            start, end = bounds.astype(ranks.dtype)[:, :, None]
            counts += ((start <= ranks) & (ranks < end)).view(np.uint8)
        return counts

    def cells(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return each vector's bucket in each hash table, out of 2 ** ``bits`` buckets."""
        same_sign_prob = 1 - math.acos(self.threshold) / math.pi
        rng = np.random.default_rng([self.seed, 1])
        bucket_ids = [
            (vectors @ rng.normal(size=(vectors.shape[1], bits)) > 0)
            @ 2 ** np.arange(bits)
            for _ in range(required_trials(same_sign_prob**bits, self.miss / 2))
        ]
        return np.stack(bucket_ids, axis=1)


def group_similar_vectors(
    embeddings: DataFrame, lsh: CosineLSH = CosineLSH(), block_size: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding``s, in
    double precision, meets the threshold. Each connected component is identified by its minimum id,
    and only that vector is kept. Vectors of different dimensions are not compared. A row has no
    links if its id or label is null, or its vector is null, all zeros, or contains a null or
    non-finite value. A duplicate row counts as an additional copy. Each task holds about twice
    ``block_size`` vectors in memory at a time.
    """
    if not 0 < lsh.threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    ).eqNullSafe(True)
    with scratch_folder(embeddings.sparkSession, "similar-vectors") as scratch_dir:
        unique_vectors = materialize(
            vectors.where(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("dimensions", F.size("embedding")),
            scratch_dir,
        )
        edges = materialize(
            _assign_tiles(unique_vectors, lsh, block_size, scratch_dir)
            .groupBy(*_CELL_KEYS, "row", "column")
            .applyInArrow(
                lambda tile: _find_links_in_tile(tile, lsh),
                "source bigint, target bigint, links bigint",
            ),
            scratch_dir,
        )
        degrees = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("links").alias("links")
        )
        assignments = materialize(
            unique_vectors.join(degrees, "node", "left")
            .join(min_reachable_ids(edges), "node", "left")
            .select(
                "label",
                "embedding",
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"),
            ),
            scratch_dir,
        )
        valid_rows = vectors.where(is_valid).join(assignments, ["label", "embedding"])
        invalid_rows = vectors.where(~is_valid).select("vec_id", F.lit(0), "vec_id")
        groups = valid_rows.select("vec_id", "n_links", "component_id").union(
            invalid_rows
        )
        return materialize(
            groups.withColumn("kept", F.equal_null("vec_id", "component_id"))
        )


def _assign_tiles(
    unique_vectors: DataFrame, lsh: CosineLSH, block_size: int, scratch_dir: str
) -> DataFrame:
    """Replicate each vector per hash table and per tile of its bucket that covers its ``block``."""

    @F.arrow_udf("array<bigint>")
    def assign_buckets(vectors: pa.Array, bits: pa.Array) -> pa.Array:
        shapes = np.stack(
            [pc.list_value_length(vectors).to_numpy(), bits.to_numpy()], axis=1
        )
        buckets = [None] * len(vectors)
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            for row, bucket_ids in zip(
                indices, lsh.cells(_to_unit_vectors(vectors.take(indices)), shape[1])
            ):
                buckets[row] = bucket_ids
        return pa.array(buckets, pa.list_(pa.int64()))

    bits = F.greatest(F.ceil(F.log2(F.count("*") / block_size)), F.lit(0)).alias("bits")
    bit_counts = materialize(
        unique_vectors.groupBy("label", "dimensions").agg(bits), scratch_dir
    )
    bucketed = materialize(
        unique_vectors.join(bit_counts, ["label", "dimensions"])
        .withColumn("cells", assign_buckets("embedding", "bits"))
        .drop("bits"),
        scratch_dir,
    ).select("*", F.posexplode("cells").alias("deal", "cell"))
    block_counts = bucketed.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        bucketed.withColumn("cells", F.slice("cells", 1, F.col("deal")))
        .join(
            materialize(block_counts.where("blocks > 1"), scratch_dir),
            _CELL_KEYS,
            "left",
        )
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _find_links_in_tile(tile: pa.Table, lsh: CosineLSH) -> pa.Table:
    """Return each linked vector with its minimum reachable id and link count within the tile."""
    vectors = _to_unit_vectors(tile["embedding"])
    prior_buckets = _to_matrix(tile["cells"])
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    queries = np.flatnonzero(block == row)
    targets = np.flatnonzero(block == column)
    is_candidate = (
        lsh.collisions(vectors[queries], vectors[targets]) >= lsh.least_collisions
    )
    if row == column:
        is_candidate = np.triu(is_candidate, 1)

    components = nodes.copy()
    degrees = np.zeros_like(copies)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[i]
        neighbours = targets[is_candidate[i]]
        neighbours = neighbours[
            (prior_buckets[neighbours] != prior_buckets[query]).all(axis=1)
        ]
        neighbours = neighbours[vectors[neighbours] @ vectors[query] >= lsh.threshold]
        degrees[query] += copies[neighbours].sum()
        degrees[neighbours] += copies[query]
        merge_groups(components, np.append(neighbours, query))
    return pa.table({"source": nodes, "target": components, "links": degrees}).filter(
        degrees > 0
    )


def _to_unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(list_array).astype(np.float64)
    vectors /= np.abs(vectors).max(
        axis=1, keepdims=True
    )  # Avoid overflow/underflow when squaring
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .reshape(len(list_array), len(list_array[0]))
    )
