"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows, which overlap so that the filters cover every byte
n-gram. The network scores windows in batches, and a text's probabilities are the mean over its
windows, weighted by letter count. Scoring takes a single scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.llm.byte_network import FILTER_WIDTHS, ByteNetwork
from flightcase.llm.corpus import training_sample
from flightcase.llm.expressions import unused_column_name
from flightcase.llm.workers import limit_arrow_batch_size

UNDETERMINED = "und"

_STRIDE = 64
_OVERLAP = max(FILTER_WIDTHS) - 1
_TEXTS_PER_CHUNK = 256

# Count non-ASCII bytes as letters, since most are part of a multi-byte letter.
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each class; empty if there was no labelled data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(_has_letter(texts)) if self.network else []
        for offset in range(0, len(valid_indices), _TEXTS_PER_CHUNK):
            chunk = valid_indices[offset : offset + _TEXTS_PER_CHUNK]
            windows, starts = _extract_windows(texts.take(chunk).to_pylist())
            weighted_probs = (
                self.network.probabilities(windows) * _count_letters(windows)[:, None]
            )
            class_scores = np.add.reduceat(weighted_probs, starts)
            languages[chunk] = np.array(self.languages, dtype=object)[
                class_scores.argmax(axis=1)
            ]
            scores[chunk] = class_scores.max(axis=1) / class_scores.sum(axis=1)
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame,
    max_documents: int = 4000,
    windows_per_document: int = 16,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    Training uses at most ``max_documents`` documents, roughly balanced across languages. Each
    contributes at most ``windows_per_document`` windows, evenly spaced over its full length.
    """

    def sample_windows(text: str) -> bytes:
        windows, _ = _extract_windows([text])
        valid_indices = np.flatnonzero(_count_letters(windows))
        positions = np.linspace(
            0, len(valid_indices), windows_per_document, endpoint=False, dtype=int
        )
        return windows[valid_indices[np.unique(positions)]].tobytes()

    @F.arrow_udf("binary")
    def extract_training_windows(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), _has_letter(texts))
        return pa.array(
            [sample_windows(text) if valid else b"" for text, valid in pairs],
            pa.binary(),
        )

    training_data = labelled.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", extract_training_windows("text").alias("windows")
    )
    sample = training_sample(training_data, max_documents, strata="lang").collect()
    examples = sorted((row.lang, bytes(row.windows)) for row in sample if row.windows)
    if not examples:
        return LanguageModel()
    languages = tuple(dict.fromkeys(language for language, _ in examples))
    window_size = _STRIDE + _OVERLAP
    windows = np.frombuffer(b"".join(data for _, data in examples), np.uint8).reshape(
        -1, window_size
    )
    classes = np.repeat(
        [languages.index(language) for language, _ in examples],
        [len(data) // window_size for _, data in examples],
    )
    network = ByteNetwork(len(languages), seed)
    network.train(windows, classes, steps)
    return LanguageModel(languages, network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    untrained. Ties are broken by choosing the first language in sorted order.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    prediction_col = unused_column_name(documents, "guess")
    return (
        limit_arrow_batch_size(documents)
        .withColumn(prediction_col, predict("text"))
        .withColumns(
            {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def _extract_windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows of the lowercased texts, and the index of each text's first window.

    Texts are padded with spaces on both sides so that no window spans two texts.
    """
    padding = b" " * _OVERLAP
    padded = [padding + text.lower().encode() for text in texts]
    padded = [data + b" " * (-len(data) % _STRIDE) for data in padded]
    stream = np.frombuffer(b"".join([*padded, padding]), np.uint8)
    starts = np.cumsum([0, *map(len, padded[:-1])]) // _STRIDE
    return sliding_window_view(stream, _STRIDE + _OVERLAP)[::_STRIDE], starts


def _count_letters(windows: np.ndarray) -> np.ndarray:
    return _IS_LETTER_BYTE[windows[:, :_STRIDE]].sum(axis=1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)
