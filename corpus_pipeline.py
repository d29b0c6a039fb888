"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory with the labels and the benchmark. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.llm.corpus import read_corpus
from flightcase.llm.decontamination import drop_contaminated
from flightcase.llm.minhash_dedup import drop_near_duplicates
from flightcase.llm.quality import drop_low_quality
from flightcase.llm.queries import corpus_quality_model, pack_for_training
from flightcase.llm.secrets import redact_secrets
from flightcase.workspace import materialize, create_work_folder, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as an empty string."""
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, and rows with no words or no id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, along with all rows that share their id."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and adjust ``n_chars`` by the change in text length."""
    text_length = F.zeroifnull(F.length("text"))
    masked_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into training sequences. Null text is treated as empty."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed chunks.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor never
    triggers recomputation of an earlier stage.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_work_folder(spark, name)
        docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            release(spark, previous_folder)
        previous_folder = folder
    return docs
