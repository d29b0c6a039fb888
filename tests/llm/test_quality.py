import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightcase.llm.quality import (
    STATISTICS,
    drop_low_quality,
    score_quality,
    text_statistics,
    train_quality_model,
)
from flightcase.llm.rule_ensemble import Condition, RuleEnsemble, fit_rules
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_prose, table
from tests.support import collect_sorted


def low_quality_text(rng) -> str:
    """Generate deliberately degraded prose."""
    text = random_prose(rng, rng.randint(20, 200))
    return rng.choice(
        [text.upper(), text.replace(" ", "### "), text[:4] * 5 + " buy" * 80]
    )


def labelled_texts(rng, count: int) -> list[tuple[str, int]]:
    positives = [(random_prose(rng, rng.randint(20, 200)), 1) for _ in range(count)]
    return positives + [(low_quality_text(rng), 0) for _ in range(count // 2)]


@pytest.fixture(scope="module")
def model(spark):
    texts, qualities = zip(*labelled_texts(random.Random(0), 120))
    labels = [*enumerate(qualities), (0, 1), (1, None), (2, 7), (None, 0), (10**6, 0)]
    return train_quality_model(documents(spark, texts), table(spark, "labels", labels))


def test_drops_only_low_quality_documents_from_held_out_data(spark, model):
    texts, qualities = zip(*labelled_texts(random.Random(1), 60))
    docs_df = documents(spark, texts)
    assert (
        collect_sorted(drop_low_quality(docs_df, model))
        == collect_sorted(docs_df)[: sum(qualities)]
    )


def test_scores_every_row_using_its_full_text(spark, model):
    rng = random.Random(2)
    text_with_bad_suffix = (
        random_prose(rng, 20_000) + random_prose(rng, 200_000).upper()
    )
    docs_df = table(
        spark,
        "documents",
        [*enumerate([*EDGE_CASE_TEXTS, text_with_bad_suffix]), *[(None, "")] * 2],
    )
    scores = [
        row[1]
        for row in collect_sorted(score_quality(docs_df, model), "doc_id", "score")
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[-1] == scores[-2]
    assert scores[len(EDGE_CASE_TEXTS)] < 0.5


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, ["A a a #1.\n\nb b!\nb b!", None])
    text_stats, null_stats = (
        row[0] for row in docs_df.select(text_statistics(F.col("text"))).collect()
    )
    assert text_stats == pytest.approx(
        [1 / 20, 1 / 20, 1 / 20, 2 / 20, 1 / 20]
        + [math.log(9), 20 / 8, 8 / 3, 5 / 8, 2 / 8, 1 / 8, 1 / 3, 1]
    )
    assert list(null_stats) == [0] * len(STATISTICS)


def test_rule_ensemble_learns_conjunction_with_few_rules(spark):
    columns = dict(zip("abcd", np.random.default_rng(0).random((4, 3000))))
    labels = ((columns["a"] > 0.4) & (columns["b"] <= 0.7)).astype(int)
    model = fit_rules(
        {name: values[:2000] for name, values in columns.items()}, labels[:2000]
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(c.feature, c.above) for c in top_rule} == {("a", True), ("b", False)}
    assert len(model.weights) < 30

    held_out_df = spark.createDataFrame(pa.table(columns)[2000:])
    scores = (
        held_out_df.select(model.probability(F.struct(*columns)))
        .toArrow()[0]
        .to_numpy()
    )
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.98


def test_ensemble_str_lists_one_rule_per_line():
    rule = (Condition("digits", True, 0.25), Condition("log_words", False, 3))
    assert (
        str(RuleEnsemble(1, {rule: -2}))
        == "+1.000\n-2.000 if digits > 0.25 and log_words <= 3"
    )


@pytest.mark.parametrize(("labels", "odds"), [([], 1), ([1] * 9, 10), ([0, 1] * 9, 1)])
def test_falls_back_to_smoothed_mean_without_informative_rules(labels, odds):
    model = fit_rules({"constant": np.ones(len(labels))}, np.array(labels))
    assert model == RuleEnsemble(math.log(odds), {})
