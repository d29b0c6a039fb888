import math

import numpy as np
import pytest

from flightcase.llm.embedding_dedup import CosineLSH, group_similar_vectors
from tests.llm.support import expected_component_ids, table
from tests.support import collect_sorted


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return random unit vectors with exactly this cosine similarity to the given unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("block_size", [1024, 40], ids=["one-cell", "many-tiles"])
def test_neighbor_counts_and_groups_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(100, 24)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = vectors_at_cosine(rng, np.tile(base_vectors[1], (150, 1)), 0.99)
    above_threshold, below_threshold = (
        vectors_at_cosine(rng, base_vectors, cosine) for cosine in (0.98001, 0.97999)
    )
    vectors = np.vstack(
        [
            base_vectors,
            7 * above_threshold,
            below_threshold,
            chain,
            cluster,
            cluster[:9],
            cluster[:9],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = expected_component_ids(len(vectors), np.argwhere(adjacency))
    embeddings_df = table(
        spark, "embeddings", zip(range(len(vectors)), vectors, labels)
    )
    assert collect_sorted(
        group_similar_vectors(embeddings_df, block_size=block_size)
    ) == [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_invalid_vectors_have_no_neighbors(spark, without_broadcast):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ] * 2
    unmatched_rows = (
        [(vector, 1) for vector in invalid_vectors]
        + [([1, 2], None)] * 2
        + [([1, 2, 0], 1)]
    )
    valid_rows = [(-3, [1e-30, 2e-30], 1), (-2, [1e30, 2e30], 1), (-2, [1e30, 2e30], 1)]
    all_rows = [
        *valid_rows,
        *((i, *row) for i, row in enumerate(unmatched_rows)),
        (None, [1, 2], 1),
    ]
    assert collect_sorted(
        group_similar_vectors(table(spark, "embeddings", all_rows))
    ) == [
        (-3, 2, -3, True),
        *[(-2, 2, -3, False)] * 2,
        *((i, 0, i, True) for i in [*range(len(unmatched_rows)), None]),
    ]


def test_collision_threshold_accepts_similar_pairs_with_few_false_positives():
    rng, lsh = np.random.default_rng(1), CosineLSH()
    vectors = l2_normalize(rng.normal(size=(1000, 64)))
    neighbors = vectors_at_cosine(rng, vectors, lsh.threshold)
    is_candidate = lsh.collisions(vectors, neighbors) >= lsh.least_collisions
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() < 1100
    assert (
        (lsh.cells(vectors, bits=20) == lsh.cells(neighbors, bits=20)).any(axis=1).all()
    )
