import random

import numpy as np
import pyarrow as pa
import pytest

from flightcase.llm.byte_network import ByteNetwork
from flightcase.llm.corpus import training_sample
from flightcase.llm.language import identify_languages, train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, words
from tests.support import collect_sorted

# The first two synthetic languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {"ab": "ka lo mi nu", "ba": "ak ol im un", "el": "κα λό μι νυ"}


def random_sentence(rng, language: str, num_words: int) -> str:
    return " ".join(words(rng, num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (random_sentence(rng, language, 40), language)
        for language in list(SYLLABLES) * 20
    ]
    rows += [(text, "xx") for text in EDGE_CASE_TEXTS] + [("unlabelled", None)]
    training_df = table(
        spark, "documents", [(i or None, *row) for i, row in enumerate(rows)]
    )
    return train_language_model(training_df, steps=200)


def test_identifies_language_of_unseen_texts_regardless_of_case(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    texts = [
        rng.choice([str, str.upper])(random_sentence(rng, language, 12))
        for language in languages
    ]
    predictions_df = identify_languages(documents(spark, texts), model)
    actual = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == tuple(SYLLABLES)
    assert [row[1] for row in actual] == languages
    assert all(0.5 < row[2] <= 1 for row in actual)


def test_long_text_is_scored_without_truncation(model):
    rng = random.Random(2)
    text = (
        f"{random_sentence(rng, 'ab', 100_000)} {random_sentence(rng, 'ba', 200_000)}"
    )
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert prediction == {"lang_pred": "ba", "score": pytest.approx(2 / 3, abs=0.02)}


def test_prediction_is_independent_of_other_rows_in_batch(model):
    rng = random.Random(3)
    texts = [
        random_sentence(rng, rng.choice(list(SYLLABLES)), 30)[:length]
        for length in range(1, 140)
    ]
    batch_scores = model.predict(pa.array(texts)).field("score").to_pylist()
    single_row_scores = [
        model.predict(pa.array([text])).field("score")[0].as_py() for text in texts
    ]
    assert batch_scores == pytest.approx(single_row_scores, abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, model):
    edge_case_df = table(
        spark, "documents", [(None, text) for text in [*EDGE_CASE_TEXTS, "12 345"] * 2]
    )
    actual = collect_sorted(
        identify_languages(edge_case_df, model), "lang_pred", "score", "guess"
    )
    assert actual == [("und", 0.0, "mine")] * edge_case_df.count()


def test_model_trained_without_labels_predicts_undetermined(spark):
    untrained_model = train_language_model(documents(spark, ["kalo"]))
    assert untrained_model.predict(pa.array(["kalo"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_training_sample_is_bounded_and_keeps_rare_classes(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'usual') AS lang"
    )
    sample = collect_sorted(training_sample(df, 100, strata="lang"))
    assert 40 < len(sample) <= 100
    assert sample[:7] == [(i, "rare") for i in range(7)]
    assert sample == collect_sorted(
        training_sample(df.repartition(3), 100, strata="lang")
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 103, (5, 20), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    network = ByteNetwork(classes=3)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        network.weights[name] += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )
