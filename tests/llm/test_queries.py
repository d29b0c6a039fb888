"""Tests for the production queries and pipeline on sample, synthetic and empty corpora."""

import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightcase.llm import queries
from flightcase.queries import get_reference_sql
from flightcase.session import map_concurrently
from flightcase.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_prose,
    table,
    write_corpus,
)
from tests.support import collect_sorted, to_tuples

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.near_duplicate_documents,
    queries.similar_embeddings,
]
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.document_licenses,
    queries.document_quality,
    queries.document_secrets,
    queries.document_shards,
    queries.packed_documents,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Collect each query's rows on the sample, concurrently because each leaves most cores idle."""
    return map_concurrently(
        spark,
        lambda query: collect_sorted(query(spark, sample_dir)),
        QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
    )


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sorted(to_tuples(pq.read_table(f"{sample_dir}/documents.parquet")))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert results[query] == sorted(
            connection.sql(get_reference_sql(query)).fetchall()
        )


def test_language_detection_is_accurate_on_held_out_data(results, sample):
    predictions = results[queries.document_languages]
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % row[0]) % 4 == 2 for row in sample
    ]
    is_correct = [
        prediction[2] == doc[2]
        for prediction, doc in zip(predictions, sample)
        if prediction[1]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_quality_model_has_high_held_out_recall_for_both_classes(results, sample_dir):
    scored_by_id = {row[0]: row for row in results[queries.document_quality]}
    assert all(
        row[1] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    labels = to_tuples(
        pq.read_table(f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"])
    )
    for label in (0, 1):
        predictions = [
            scored_by_id[doc_id][3]
            for doc_id, quality in labels
            if quality == label and scored_by_id[doc_id][1]
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_license_is_detected_exactly_when_notice_is_present(results, sample):
    expected = [
        bool(re.search("[Ll]icense|All rights reserved", row[1])) for row in sample
    ]
    assert [row[1] > 0 for row in results[queries.document_licenses]] == expected


def test_shards_are_balanced_and_manifest_lists_every_document(results, sample):
    manifest = results[queries.document_shards]
    assert [row[:3] for row in manifest] == [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text, *_ in sample
    ]
    assert sorted(row[5] * queries.SHARDS + row[4] for row in manifest) == list(
        range(len(sample))
    )


def test_sample_packs_into_minimum_number_of_sequences(results):
    sequence_lengths = Counter()
    for _, _, _, length, _, sequence, _ in results[queries.packed_documents]:
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= queries.SEQUENCE_LENGTH
    assert (
        len(sequence_lengths) < sequence_lengths.total() / queries.SEQUENCE_LENGTH + 1
    )


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [corpus_pipeline.run, *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL]
    assert not any(
        map_concurrently(
            spark, lambda job: job(spark, data_dir).collect(), jobs
        ).values()
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_prose(rng, 25)
    texts = [random_prose(rng, rng.randint(80, 300)) for _ in range(60)]
    texts += [random_prose(rng, 100).upper() for _ in range(20)]
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        f"{random_prose(rng, 200)} {benchmark_text}",
    ]
    # This is a dummy password for testing.
    texts += [f"password=madeupforthetest {random_prose(rng, 200)}", *EDGE_CASE_TEXTS]
    rows = [
        (n, text, None, None, text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n not in range(60, 80))) for n in range(len(rows))]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs_df = table(spark, "documents", [*rows, rows[5], (None, random_prose(rng, 99))])
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_counts = Counter(collect_sorted(input_df, "doc_id")) - Counter(
            collect_sorted(docs_df, "doc_id")
        )
        removed_by_stage.append([doc_id for (doc_id,) in removed_counts.elements()])
    assert removed_by_stage == [list(range(60, 80)), [5, 80, 81], [82], []]

    redacted_text = texts[83].replace("password=madeupforthetest", "[REDACTED]")
    assert collect_sorted(docs_df.where("doc_id = 83"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert collect_sorted(pieces_df, "doc_id") == collect_sorted(docs_df, "doc_id")
