import itertools
import random

import pytest

from flightcase.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    expected_component_ids,
    random_prose,
    shingle_set,
    table,
    words,
)
from tests.support import measured_stages, collect_sorted


def make_edge_case_texts() -> list[str | None]:
    """Build duplicates, an edit chain, a loose cluster, boilerplate, and pairs around Jaccard 0.8."""
    rng = random.Random(0)
    cluster_base = random_prose(rng, 120)
    passage = random_prose(rng, 60)
    long_text = random_prose(rng, 60_000)
    texts = [
        replace_random_words(rng, cluster_base, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [f"{passage} {random_prose(rng, rng.randint(1, 60))}" for _ in range(60)]
    texts += itertools.accumulate(
        range(40), lambda text, _: replace_random_words(rng, text, 1), initial=passage
    )
    for count in range(1, 30):
        tokens = words(rng, 3 + 5 * count)
        texts += [
            " ".join(tokens),
            " ".join(tokens[count:]),
            " ".join(tokens[: -count - 1]),
        ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        "a b",
        "A\tB\n",
        "b a",
        "a b c",
        "é",
        "É",
        "a\N{NO-BREAK SPACE}b",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["la " * 4, "la " * 500]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "block_shingles", [250_000, 12_000], ids=["one-tile", "many-tiles"]
)
def test_groups_match_brute_force_comparison(spark, block_shingles):
    texts = make_edge_case_texts()
    shingle_sets = [
        shingle_set((text or "").encode().lower().split(), 4) for text in texts
    ]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    )
    component_ids = expected_component_ids(len(texts), edges)
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(width=4), block_shingles
    )
    assert collect_sorted(groups_df) == [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in enumerate(component_ids)
    ]


def test_avoids_all_pairs_comparison_for_boilerplate_and_large_duplicate_groups(spark):
    rng = random.Random(2)
    template = random_prose(rng, 60)
    base_text = random_prose(rng, 150)
    texts = [
        f"{template} {' '.join(f'p{n}x{i}' for i in range(10))}" for n in range(1500)
    ]
    texts += [replace_random_words(rng, base_text, 1) for _ in range(1500)]
    with measured_stages(spark) as stages:
        groups_df = group_near_duplicates(documents(spark, texts), block_shingles=6000)
    assert collect_sorted(groups_df.where("kept"), "doc_id") == [
        (n,) for n in range(1501)
    ]
    # Tiling all pairs in either set of documents would produce 750,000 rows.
    assert max(stage.shuffleWriteRecords() for stage in stages) < 250_000


def test_keeps_one_unmodified_row_per_group(spark, without_broadcast):
    rng = random.Random(1)
    text = random_prose(rng, 200)
    expected_rows = [
        (-5, text),
        (7, "twice"),
        (8, None),
        (9, None),
        (None, text),
        (None, text),
    ]
    duplicate_rows = [
        (1, replace_random_words(rng, text, 1)),
        (2, text.upper()),
        (2, text.upper()),
        (7, "twice"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "documents", duplicate_rows + expected_rows)
    )
    assert collect_sorted(deduplicated_df) == collect_sorted(
        table(spark, "documents", expected_rows)
    )


def test_rejects_threshold_too_low_for_sketch_size(spark):
    with pytest.raises(ValueError):
        group_near_duplicates(
            documents(spark, []), SimilarityConfig(threshold=0.1, sketch_size=16)
        )
