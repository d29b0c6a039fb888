"""Score text quality with a sparse rule ensemble over document-level statistics."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightcase.llm.bloom import BloomFilteredKeySet
from flightcase.llm.corpus import training_sample
from flightcase.llm.expressions import unused_column_name
from flightcase.llm.rule_ensemble import RuleEnsemble, fit_rules
from flightcase.llm.workers import limit_arrow_batch_size, configure_worker_memory
from flightcase.workspace import materialize, scratch_folder

# Each of these statistics is the fraction of a text's bytes that belong to the class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "commonest_word",
    "words_repeated_at_once",
    "repeated_lines",
    "lines_ending_a_sentence",
)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, **fit_kwargs
) -> RuleEnsemble:
    """Train a model to predict the ``quality`` label, using at most ``max_documents`` documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate labels
    each count as an example. With no labels, every text scores 0.5. ``fit_kwargs`` are passed to
    ``fit_rules``.
    """
    valid_labels = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1))
    labelled = documents.select("doc_id").join(valid_labels, "doc_id")
    with scratch_folder(documents.sparkSession, "quality") as folder:
        sample = materialize(training_sample(labelled, max_documents), folder)
        sample_keys = BloomFilteredKeySet(sample.select("doc_id"), folder)
        examples = (
            sample_keys.possibly_listed(
                limit_arrow_batch_size(documents).select("doc_id", "text"), "doc_id"
            )
            .select("doc_id", text_statistics(F.col("text")).alias("statistics"))
            .groupBy("doc_id")
            .agg(F.min("statistics").alias("statistics"))
            .join(sample, "doc_id")
            .select("statistics.*", "quality")
            .toArrow()
        )
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, examples["quality"].to_numpy(), **fit_kwargs)


def score_quality(
    documents: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's ``text`` is high quality. Null text scores as empty."""
    statistics_col = unused_column_name(documents, "statistics")
    return (
        limit_arrow_batch_size(documents)
        .withColumn(statistics_col, text_statistics(F.col("text")))
        .withColumn(output_col, model.probability(F.col(statistics_col)))
        .drop(statistics_col)
    )


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unused_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS``, which are all 0 for a null or empty text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        configure_worker_memory()
        rows = [_compute_statistics(value.as_py() or b"") for value in texts]
        columns = np.array(rows).reshape(-1, len(STATISTICS)).T
        return pa.StructArray.from_arrays(list(map(pa.array, columns)), STATISTICS)

    return compute_batch_statistics(text.cast("binary"))


def _compute_statistics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_bytes = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return [
        *(
            (len(text) - len(text.translate(None, byte_class))) / n_bytes
            for byte_class in _BYTE_CLASSES.values()
        ),
        math.log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]
