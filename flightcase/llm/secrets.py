"""Detect and redact credentials using regex patterns and entropy.

Three patterns match known secret formats. In addition, every long run of one character class is a
candidate. A candidate is flagged if the Shannon entropy of any sliding window reaches the threshold
for its class, unless it matches the allow-list. Detection is a single column expression, so a scan
needs no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets if capture ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with a sliding ``window`` size and an entropy threshold in ``bits``."""

    kind: str
    alphabet: str
    window: int
    bits: float

    @property
    def pattern(self) -> str:
        escaped_alphabet = "".join(f"\\x{ord(char):02x}" for char in self.alphabet)
        return f"[{escaped_alphabet}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least=12,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", least=18),
    SecretPattern("hex", "[0-9a-f]{16,}", least=16),
)

# 24 random characters have about 3.5 bits of entropy each with 16 symbols, and 4.25 with 64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, bits=3.0),
    CharacterClass(
        "entropy_token", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Patterns for high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^(?:[A-Z]?[a-z]++|[A-Z]++(?![a-z])|[/_+-])++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` array of the (``start``, ``end``, ``kind``) spans found in ``text``.

    Offsets are zero-based code point positions, with ``end`` exclusive. Spans are sorted by start,
    then by detector order, and spans of different kinds may overlap. The allow-list suppresses only
    entropy findings, never ``SECRET_PATTERNS`` matches. A null or empty text has no spans.
    """
    return documents.withColumn(
        "secrets", _secret_spans(F.col("text"), classes, allow_list)
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each span of ``text`` detected by ``find_secrets`` with ``mask``.

    Overlapping spans share one mask. Texts without secrets, including nulls, are unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        masked = let(
            F.split(text, ""), lambda characters: _mask_spans(characters, spans, mask)
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return documents.withColumn(
        "text", let(_secret_spans(text, classes, allow_list), redact)
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum entropy, in bits per character, over all full windows of ``candidate``.

    The candidate must contain only characters from ``char_class``. A window of w characters with
    counts c has entropy log2(w) - sum(c log2 c) / w. Each step adds one character and removes one,
    so only those two counts and terms change.
    """
    window_size = char_class.window
    # deltas[c] is the increase in the sum when a count goes from c to c + 1.
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = F.get(symbols, index - (window_size - 1))
            is_same = incoming.eqNullSafe(outgoing).cast("int")
            window_total = acc["total"] + deltas[acc["counts"][incoming]]
            decrement = deltas[acc["counts"][outgoing] + is_same - 1]
            counts = F.transform(
                acc["counts"],
                lambda n, i: n
                + (i == incoming).cast("int")
                - i.eqNullSafe(outgoing).cast("int"),
            )
            is_full = outgoing.isNotNull()
            min_total = F.least(acc["lowest"], F.when(is_full, window_total))
            return make_state(
                counts,
                window_total - F.when(is_full, decrement).otherwise(0.0),
                min_total,
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(zero_counts, F.lit(0.0), F.lit(None).cast("double"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.position(char, alphabet) - 1
    )
    return math.log2(window_size) - let(symbols, find_min_total) / window_size


def _secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def is_secret(
        candidate: Column, detector: SecretPattern | CharacterClass
    ) -> Column:
        if isinstance(detector, SecretPattern):
            value = F.regexp_extract(candidate, detector.pattern, detector.group)
            return F.length(value) >= detector.least
        is_allowed = candidate.rlike(
            "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
        )
        return ~is_allowed & (peak_entropy(candidate, detector) >= detector.bits)

    def detect_spans(rank: int, detector: SecretPattern | CharacterClass) -> Column:
        matches = _find_matches(F.coalesce(text, F.lit("")), detector.pattern)
        return F.transform(
            F.filter(matches, lambda match: is_secret(match["found"], detector)),
            lambda match: F.struct(
                (match["end"] - F.length(match["found"])).alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(detector.kind).alias("kind"),
            ),
        )

    ranked = F.concat(
        *(detect_spans(*entry) for entry in enumerate([*SECRET_PATTERNS, *classes]))
    )
    return F.transform(F.sort_array(ranked), lambda span: span.dropFields("rank"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the text (``found``) and ``end`` offset of each leftmost non-overlapping match."""

    def add_end_offsets(matched_texts: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matched_texts,
            lambda a, b: F.length(a) + F.length(b),
        )
        ends = F.slice(
            prefix_scan(lengths, lambda acc, x: acc + x), 2, F.size(matched_texts)
        )
        matches = F.arrays_zip(matched_texts, ends).cast(
            "array<struct<found: string, end: int>>"
        )
        return F.when(F.size(matched_texts) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _mask_spans(characters: Column, spans: Column, mask: str) -> Column:
    # Index into a character array, as substring() would rescan from the start for each span.
    def slice_text(start: Column, end: Column) -> Column:
        segment = F.transform(
            F.sequence(start, end - 1), lambda index: characters[index]
        )
        return F.when(start < end, F.array_join(segment, "")).otherwise("")

    def build_masked_text(max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, F.lit(mask)))

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, mask_span), suffix)

    return let(
        prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end)),
        build_masked_text,
    )
