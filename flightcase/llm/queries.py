"""Queries that run each operator with production settings on a full table in a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.llm.corpus import in_fold, read_corpus
from flightcase.llm.decontamination import find_benchmark_items
from flightcase.llm.embedding_dedup import CosineLSH, group_similar_vectors
from flightcase.llm.language import identify_languages, train_language_model
from flightcase.llm.license_notices import common_notices
from flightcase.llm.licenses import find_licenses
from flightcase.llm.minhash_dedup import SimilarityConfig, group_near_duplicates
from flightcase.llm.packing import pack_documents
from flightcase.llm.quality import score_quality, train_quality_model
from flightcase.llm.rule_ensemble import RuleEnsemble
from flightcase.llm.secrets import SECRET_PATTERNS, find_secrets
from flightcase.llm.sharding import assign_shards

SHARDS = 24
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the three folds not ``held_out``."""
    documents = read_corpus(spark, folder, "documents")
    is_held_out = in_fold(2, folds=4)
    model = train_language_model(documents.where(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count and highest-containment item."""
    documents = read_corpus(spark, folder, "documents")
    matches = find_benchmark_items(documents, read_corpus(spark, folder, "benchmark"))
    top_item_id = F.max_by("item_id", F.struct("containment", "item_id"))
    return (
        _with_placeholder_rows(matches, documents)
        .groupBy("doc_id")
        .agg(
            (F.count("containment") > 0).alias("contaminated"),
            F.count("containment").alias("n_items"),
            F.zeroifnull(F.max("containment")).alias("containment"),
            top_item_id.alias("item_id"),
        )
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, comma-separated, and the highest containment."""
    documents = read_corpus(spark, folder, "documents")
    return (
        _with_placeholder_rows(
            find_licenses(documents, common_notices(spark)), documents
        )
        .groupBy("doc_id")
        .agg(
            F.count("license").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
                "licenses"
            ),
            F.zeroifnull(F.max("containment")).alias("containment"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest with each document's shard, slot, stored size and checksum.

    Shards are balanced by row count. Adding a shard would reassign most rows, so ``grown_shard``
    is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_corpus(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(manifest, SHARDS, order=["doc_id"])
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of those spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and group, at a cosine similarity of 0.98 within its label."""
    embeddings = read_corpus(spark, folder, "embeddings")
    return group_similar_vectors(embeddings, CosineLSH(threshold=0.98))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.8 on four-word shingles."""
    documents = read_corpus(spark, folder, "documents")
    return group_near_duplicates(documents, SimilarityConfig(width=4, threshold=0.8))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = pack_for_training(read_corpus(spark, folder, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the two folds not ``held_out``."""
    documents = read_corpus(spark, folder, "documents")
    return score_quality(documents, corpus_quality_model(spark, folder)).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def corpus_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality model on the corpus labels, holding out a third of them."""
    labels = read_corpus(spark, folder, "labels").where(~_is_quality_holdout())
    return train_quality_model(read_corpus(spark, folder, "documents"), labels)


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(documents, path, SEQUENCE_LENGTH, END_OF_DOCUMENT)


def _is_quality_holdout() -> Column:
    return in_fold(1, folds=3)


def _with_placeholder_rows(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a row of nulls per document, so unmatched documents still appear after grouping."""
    return matches.unionByName(documents.select("doc_id"), allowMissingColumns=True)
