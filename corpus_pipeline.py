"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, mix sources, and tokenize.

Each stage reads the previous stage's output and writes Parquet to the shared directory. See each stage's docstring for
edge cases. All stages process untruncated text and return empty output for empty input, and all but the last pass
extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from outfall.llm.documents import read_table
from outfall.llm.queries import TRAINING_MIX, train_toxicity_model
from outfall.workspace import new_temp_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null texts and non-toxic duplicates are kept."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id (nulls last). Null text is treated as an empty string."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) in each near-duplicate cluster. Texts with no words form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, excluding those with no words. Null counts as a separate source."""
    return mixing.mix_sources(docs, TRAINING_MIX).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning only ``doc_id``, ``source``, ``token_ids``, a round-trip flag and ``n_tokens``.

    Null text produces no token ids. A document sampled twice is encoded twice.
    """
    encoded = bpe.encode(
        docs, bpe.load_vocabulary(), keep=["doc_id", "source"], verify=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory and return the final output."""
    docs = read_table(spark, sf_dir)
    output_dir = new_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
