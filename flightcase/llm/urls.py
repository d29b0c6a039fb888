"""Classify URLs using a small set of host and path rules and a block list of any size.

The block list is stored in a blocked Bloom filter of canonical URLs. Only pages that match the
filter are shuffled for an exact hash join, which removes false positives; see ``bloom``.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.llm.bloom import MAX_BLOCKS, BloomFilteredKeySet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches user info, a leading www, a trailing dot and the default ports.
_HOST_STRIP_PATTERN = r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?\z"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|gclid|fbclid|ref)(?:=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to each row.

    Both inputs need a ``url`` column. The longest matching rule applies, with ties going to the
    first. If no rule matches, a page is blocked when its canonical URL is on the block list. A URL
    that is null or lacks ``://`` has an empty host and path and no canonical form, and is allowed.
    """
    blocked_urls = block_list.select(canonical_url(F.col("url")).alias("url")).dropna()
    url = F.col("url")
    flagged = BloomFilteredKeySet(blocked_urls, max_blocks=max_blocks).flagged(
        pages.withColumn("canonical_url", canonical_url(url)), "canonical_url", "listed"
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(_matches_rule(rule), rule.name) for rule in longest_first]
    verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in longest_first]
    return flagged.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    ).withColumns(
        {
            "rule": F.coalesce(*rule_names, F.lit(None).cast("string")),
            "verdict": F.coalesce(
                *verdicts, F.when(F.col("listed"), BLOCK), F.lit(ALLOW)
            ),
        }
    )


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")
    base_url = F.concat(host, F.rtrim(url_path(url), F.lit("/")))
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(_part(url, 1) != "", F.concat_ws("?", base_url, query))


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = F.concat(F.lit("."), F.col("host")).endswith(f".{rule.host}")
    return host_matches & F.col("path").startswith(rule.path)
