import random
import re

import pytest

from flightcase.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_prose,
    shingle_set,
    table,
)
from tests.support import collect_sorted


def shingles(text: str | None, width: int) -> set:
    return shingle_set(re.findall(r"[^\W_]+", (text or "").lower()), width)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.55)])
def test_find_benchmark_items_matches_brute_force(spark, width, threshold):
    rng = random.Random(0)
    template = random_prose(rng, 14)
    items = [
        random_prose(rng, num_words)
        for num_words in (2, 5, 6, 9, 14, 24, 40, 70, 300, 1500)
    ]
    items += [f"{template} {random_prose(rng, rng.randint(1, 12))}" for _ in range(25)]
    texts = [
        f"{random_prose(rng, 30)} {replace_random_words(rng, item, num_edits * (1 + len(item) // 400))} {random_prose(rng, 30)}"
        for item in items
        for num_edits in (0, 1, 2)
    ]
    texts += [item.upper().replace(" ", ",\n") for item in items[:6]]
    texts += [" ".join(items[5].split()[:num_words]) for num_words in range(10, 24)]
    texts += [f"{random_prose(rng, 100_000)} {items[3]}", template, *EDGE_CASE_TEXTS]
    items += [items[4], *EDGE_CASE_TEXTS]

    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(shingles(text, width) for text in texts)
        for item_id, item_shingles in enumerate(shingles(item, width) for item in items)
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]
    benchmark_df = table(spark, "benchmark", enumerate(items))
    matches_df = find_benchmark_items(
        documents(spark, texts), benchmark_df, width, threshold
    )
    assert collect_sorted(matches_df) == expected
    assert min(row[2] for row in expected) < threshold + 0.02


def test_drops_contaminated_rows_with_null_or_duplicate_ids(spark, without_broadcast):
    item = "which of these five made up words is longest"
    clean_rows = [(2, "nothing of the kind"), (2, "nothing of the kind"), (3, None)]
    documents_df = table(
        spark,
        "documents",
        [(1, item), (1, item), (None, f"Quiz: {item}?"), *clean_rows],
    )
    result_df = drop_contaminated(
        documents_df, table(spark, "benchmark", [(None, item), (None, item)])
    )
    assert collect_sorted(result_df) == collect_sorted(
        table(spark, "documents", clean_rows)
    )
