import pytest
from pyspark.sql import functions as F

from flightcase.llm.bloom import BloomFilteredKeySet
from flightcase.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.support import table
from tests.support import measured_stages, collect_sorted

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.example.org", "/e"),
]


def pages(spark, urls):
    return table(spark, "pages", enumerate(urls))


def test_uses_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "https://B.Example.ORG/en/12?x#y": (
            "b.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://a.example.org/en/1": (
            "a.example.org",
            "/en/1",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://example.org?u=x://y/z": ("example.org", "", None, ALLOW),
        "http://listed.example.org/": ("listed.example.org", "/", "org/", ALLOW),
        "https://WWW.example.net/bad/#top": ("www.example.net", "/bad/", None, BLOCK),
        "https://example.net/bad/er": ("example.net", "/bad/er", None, ALLOW),
        "x://É.test/a\nb" + "c" * 10**6: ("É.test", "/a\nb" + "c" * 10**6, None, ALLOW),
        "example.net/bad": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = ["http://example.net/bad"] * 2 + [
        "http://listed.example.org",
        None,
        "",
        "no url",
    ]
    classified_df = classify_urls(
        pages(spark, [*expected] * 2), pages(spark, blocklist), RULES
    )
    actual = collect_sorted(
        classified_df, "page_id", "host", "path", "rule", "verdict", "block"
    )
    assert [row[1:] for row in actual] == [
        (*row, "mine") for row in expected.values()
    ] * 2


def test_url_variants_normalize_to_canonical_url(spark):
    expected_by_url = {
        "http://example.com/a?x=1&y=2": "example.com/a?x=1&y=2",
        "HTTPS://me@WWW.Example.com.:443/a/?y=2&utm_source=f&&x=1&ref#top": "example.com/a?x=1&y=2",
        "http://example.com:8080/A?refer=1": "example.com:8080/A?refer=1",
        "http://www2.example.com//?utm_medium=x": "www2.example.com",
        "file:///etc": None,
    }
    canonical_df = pages(spark, expected_by_url).select(
        "page_id", canonical_url(F.col("url"))
    )
    assert collect_sorted(canonical_df) == list(enumerate(expected_by_url.values()))


def test_empty_blocklist_blocks_nothing_and_empty_input_returns_no_rows(spark):
    pages_df = pages(spark, ["http://example.com/"])
    empty_df = pages(spark, [])
    assert collect_sorted(classify_urls(pages_df, empty_df), "rule", "verdict") == [
        (None, ALLOW)
    ]
    assert collect_sorted(classify_urls(empty_df, pages_df)) == []


@pytest.mark.parametrize(
    ("max_blocks", "false_hits"), [(1000, range(80)), (1, [18_000])]
)
def test_exact_join_removes_false_positives_even_with_saturated_bloom_filter(
    spark, max_blocks, false_hits
):
    df = spark.range(20_000)
    key_set = BloomFilteredKeySet(df.where("id % 10 = 0"), max_blocks=max_blocks)
    assert key_set.possibly_listed(df, "id").count() - 2000 in false_hits
    assert collect_sorted(key_set.flagged(df, "id", "hit")) == [
        (n, n % 10 == 0) for n in range(20_000)
    ]


def test_bloom_filter_negatives_are_not_shuffled(spark, without_broadcast):
    key_set = BloomFilteredKeySet(spark.range(100))
    with measured_stages(spark) as stages:
        assert key_set.unlisted(spark.range(100_000), "id").count() == 99_900
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
