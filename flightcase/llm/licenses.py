"""License notice detection with MinHash LSH over sliding windows of text.

Each template has a stride: a power of two no smaller than its length. Texts are split into windows
two strides long and one stride apart, so every occurrence is fully contained in some window. This
gives a lower bound on the Jaccard similarity of template and window, which determines the number of
bands. Templates that share a band with a window are verified by exact shingle containment.

Two optimisations reduce the work without affecting recall. Shingles that appear in no template are
filtered out of the windows, which can only raise the similarity. Identical windows, which most
notices produce, are deduplicated before hashing and verification.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.llm.bloom import BloomFilteredKeySet
from flightcase.llm.expressions import ceil_fraction, word_shingles
from flightcase.llm.odds import required_trials
from flightcase.workspace import materialize, scratch_folder

_ROWS_PER_BAND = 2


@dataclass(frozen=True)
class WindowPlan:
    """Window settings for templates of at least ``size`` shingles, of which ``shared`` must match."""

    stride: int
    size: int
    shared: int

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity between a template and a matching window."""
        return self.shared / (2 * self.stride + self.size - self.shared)

    def bands(self, miss_prob: float) -> int:
        """Return the number of bands needed for a false negative rate of at most ``miss_prob``."""
        return required_trials(self.least_similarity**_ROWS_PER_BAND, miss_prob)


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    width: int = 3,
    threshold: float = 0.8,
    miss_prob: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and matched ``license``; templates have ``license`` and ``text``.

    ``containment`` is the fraction of a template's distinct word shingles found in one window,
    ignoring case and punctuation; ``first_word`` and ``last_word`` are zero-based. For each license,
    the match with the highest containment is returned, with ties broken by earliest position. It is
    dropped if it overlaps a higher-containment match of another license, such as a different
    version. A true match is missed with probability at most ``miss_prob``.

    Null or wordless texts match nothing, and a template with fewer than ``width`` words matches only
    a text of exactly those words. Rows with the same id, including null, count as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    shingles = word_shingles(F.col("text"), width)
    with scratch_folder(documents.sparkSession, "licenses") as scratch_dir:
        notices = materialize(
            _prepare_templates(templates, shingles, threshold), scratch_dir
        )
        size = F.size("shingles")
        sizes = notices.select("stride", size, ceil_fraction(size, threshold))
        min_overlaps, band_counts = {}, {}
        for plan in (WindowPlan(*row) for row in sizes.distinct().collect()):
            min_overlaps[plan.stride] = min(
                plan.shared, min_overlaps.get(plan.stride, plan.shared)
            )
            band_counts[plan.stride] = max(
                plan.bands(miss_prob), band_counts.get(plan.stride, 0)
            )

        vocabulary = BloomFilteredKeySet(
            notices.select(F.explode("shingles")), scratch_dir
        )
        doc_shingles = documents.select(
            "doc_id", F.posexplode(shingles).alias("place", "shingle")
        )
        filtered_shingles = vocabulary.possibly_listed(doc_shingles, "shingle")
        windows = materialize(
            _candidate_windows(filtered_shingles, min_overlaps), scratch_dir
        )
        verified = materialize(
            _match_windows(windows, notices, band_counts, threshold), scratch_dir
        )

        match_positions = F.filter(
            "placed", lambda x: F.array_contains("shared", x["shingle"])
        )["place"]
        matches = windows.join(verified, "content").select(
            "doc_id",
            "license",
            "containment",
            F.array_min(match_positions).alias("first_word"),
            (F.array_max(match_positions) + width - 1).alias("last_word"),
        )
        return materialize(_best_matches(matches))


def _prepare_templates(
    templates: DataFrame, shingles: Column, threshold: float
) -> DataFrame:
    # The stride allows for extra words inserted into an edited notice.
    stride = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles") / threshold))).cast("int")
    notices = templates.select("license", shingles.alias("shingles")).where(
        F.size("shingles") > 0
    )
    return _with_content_key(notices.withColumn("stride", stride), F.col("shingles"))


def _candidate_windows(
    doc_shingles: DataFrame, min_overlaps: dict[int, int]
) -> DataFrame:
    """Return the windows with enough shingles to match the smallest template of their stride."""
    last_window = F.floor(F.col("place") / F.col("stride"))
    windows = (
        doc_shingles.withColumn(
            "stride", F.explode(F.map_keys(_stride_map(min_overlaps)))
        )
        .withColumn(
            "window",
            F.explode(F.sequence(F.greatest(last_window - 1, F.lit(0)), last_window)),
        )
        .groupBy("doc_id", "stride", "window")
        .agg(F.collect_set(F.struct("place", "shingle")).alias("placed"))
    )
    has_enough_shingles = (
        F.size("shingles") >= _stride_map(min_overlaps)[F.col("stride")]
    )
    return _with_content_key(windows, F.col("placed.shingle")).where(
        has_enough_shingles
    )


def _match_windows(
    windows: DataFrame,
    notices: DataFrame,
    band_counts: dict[int, int],
    threshold: float,
) -> DataFrame:
    """Find candidate licenses for each ``content`` key with LSH, then verify exact containment."""
    unique_windows = windows.select("content", "stride", "shingles").distinct()
    notice_bands = _lsh_bands(notices, band_counts).withColumnRenamed(
        "content", "notice"
    )
    candidates = (
        _lsh_bands(unique_windows, band_counts)
        .join(notice_bands, "band")
        .drop("band")
        .distinct()
    )
    notice_shingles = notices.select("content", "license", "shingles").toDF(
        "notice", "license", "wanted"
    )
    return (
        candidates.join(notice_shingles, "notice")
        .join(unique_windows, "content")
        .withColumn("shared", F.array_intersect("shingles", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
        .where(F.col("containment") >= threshold)
        .select("content", "license", "shared", "containment")
    )


def _lsh_bands(shingle_sets: DataFrame, band_counts: dict[int, int]) -> DataFrame:
    """Return one row per ``content`` key and ``band``, the hash of that band's MinHash values."""

    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda x: F.xxhash64(band, F.lit(row), x))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            "stride", *(min_hash(band, row) for row in range(_ROWS_PER_BAND))
        )

    bands = F.sequence(F.lit(1), _stride_map(band_counts)[F.col("stride")])
    return shingle_sets.select(
        "content", F.explode(F.transform(bands, hash_band)).alias("band")
    )


def _best_matches(matches: DataFrame) -> DataFrame:
    def overlaps_better_match(candidate: Column) -> Column:
        return F.exists(
            "matches",
            lambda other: (other["containment"] > candidate["containment"])
            & (other["first_word"] <= candidate["last_word"])
            & (candidate["first_word"] <= other["last_word"]),
        )

    match = F.struct("license", "containment", "first_word", "last_word")
    sort_key = F.struct(-F.col("containment"), "first_word", -F.col("last_word"))
    return (
        matches.groupBy("doc_id", "license")
        .agg(F.min_by(match, sort_key).alias("match"))
        .groupBy("doc_id")
        .agg(F.collect_list("match").alias("matches"))
        .select(
            "doc_id", F.inline(F.filter("matches", lambda x: ~overlaps_better_match(x)))
        )
    )


def _with_content_key(df: DataFrame, shingles: Column) -> DataFrame:
    """Add the sorted, distinct ``shingles`` and a ``content`` hash of the stride and shingles."""
    shingle_sets = df.withColumn("shingles", F.sort_array(F.array_distinct(shingles)))
    return shingle_sets.withColumn(
        "content", F.unhex(F.md5(F.concat_ws(",", "stride", "shingles")))
    )


def _stride_map(values_by_stride: dict[int, int]) -> Column:
    entries = (F.lit(x) for entry in values_by_stride.items() for x in entry)
    return F.create_map(*entries).cast("map<int, int>")
