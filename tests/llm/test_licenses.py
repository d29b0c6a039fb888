import random
import re

import pytest

from flightcase.llm.license_notices import NOTICES, common_notices
from flightcase.llm.licenses import WindowPlan, find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_prose,
    shingle_set,
    table,
    words,
)
from tests.support import collect_sorted


def test_detects_each_notice_with_correct_license_version(spark):
    rng = random.Random(0)
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    texts = [
        f"{random_prose(rng, 40)}\n# {text.upper()}\n{random_prose(rng, 9)}"
        for _, text in notices
    ]
    texts.append(
        f"All rights reserved. {random_prose(rng, 100_000)} Released under the MIT License."
    )
    texts += [
        "The license under the bridge was released; rights are all reserved.",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted(
        find_licenses(documents(spark, texts), common_notices(spark))
    )
    assert [row[:3] for row in actual[:-2]] == [
        (n, name, 1) for n, (name, _) in enumerate(notices)
    ]
    assert actual[-2:] == [
        (len(notices), "LicenseRef-All-Rights-Reserved", 1, 0, 2),
        (len(notices), "MIT", 1, 100_003, 100_007),
    ]


def test_windowed_search_matches_brute_force_at_any_offset(spark, without_broadcast):
    def get_shingles(text):
        return shingle_set(re.findall(r"\w+", text or ""), 3)

    rng = random.Random(1)
    # Synthetic templates use distinct words so that their shingles never match by chance.
    templates = {
        f"L{n}": " ".join(f"w{n}x{i}" for i in range(n)) for n in (3, 8, 14, 17, 60)
    }
    texts = [
        " ".join(
            [
                *words(rng, offset),
                replace_random_words(rng, text, offset % 4),
                *words(rng, 5),
            ]
        )
        for text in templates.values()
        for offset in range(34)
    ]
    expected = sorted(
        (doc_id, name, containment)
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
        if (
            containment := len(get_shingles(text) & get_shingles(template))
            / len(get_shingles(template))
        )
        >= 0.8
    )
    templates_df = table(
        spark, "templates", [*templates.items(), *templates.items(), ("none", None)]
    )
    matches_df = find_licenses(documents(spark, texts), templates_df)
    assert collect_sorted(matches_df, "doc_id", "license", "containment") == expected
    assert 0.8 in [row[2] for row in expected]


def test_duplicate_ids_match_once_and_empty_templates_match_nothing(spark):
    docs_df = table(spark, "documents", [(None, "All rights reserved.")] * 2)
    assert collect_sorted(find_licenses(docs_df, common_notices(spark)), "doc_id") == [
        (None,)
    ]
    assert collect_sorted(find_licenses(docs_df, table(spark, "templates", []))) == []


@pytest.mark.parametrize("plan", [WindowPlan(2, 1, 1), WindowPlan(64, 26, 21)])
def test_band_count_is_minimal_for_target_false_negative_rate(plan):
    band_miss_prob = 1 - plan.least_similarity**2
    assert (
        band_miss_prob ** plan.bands(1e-4)
        <= 1e-4
        < band_miss_prob ** (plan.bands(1e-4) - 1)
    )
