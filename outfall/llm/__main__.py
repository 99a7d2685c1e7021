"""CLI for the corpus jobs: ``python -m outfall.llm <command>``. Sources are folders of Parquet files."""

import sys

from pyspark.sql import DataFrame, SparkSession

from outfall import cli
from outfall.llm import (
    archives,
    bpe,
    exact_dedup,
    fingerprints,
    languages,
    mixing,
    near_dedup,
    shards,
    token_counts,
    toxicity,
)


def score_toxicity(
    spark: SparkSession, source: str, labels: str, max_documents: int = 6000
) -> DataFrame:
    """Train on labelled documents and return each document's toxicity score and toxic spans."""
    docs = spark.read.parquet(source)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, spark.read.parquet(labels), max_documents)
    )


def identify_languages(spark: SparkSession, source: str, examples: str) -> DataFrame:
    """Train on examples with a lang column and return each document's languages and their proportions."""
    model = languages.fit_languages(spark.read.parquet(examples))
    return languages.identify_languages(spark.read.parquet(source), model)


def drop_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate documents by their whitespace-normalized text."""
    return exact_dedup.drop_exact_duplicates(spark.read.parquet(source))


def drop_near_copies(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(
        spark.read.parquet(source), near_dedup.SimilarityConfig(threshold)
    )


def fingerprint(spark: SparkSession, source: str) -> DataFrame:
    """Compute a piecewise fuzzy hash of each document, so that similar texts get similar hashes."""
    return fingerprints.fingerprint_documents(spark.read.parquet(source))


def mix(
    spark: SparkSession,
    source: str,
    weights: dict[str, float],
    total: float = 1,
    max_passes: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that word counts per source are proportional to the weights, given as a JSON object."""
    config = mixing.MixConfig(
        mixing.named_weights(weights), total, max_passes, seed=seed
    )
    return mixing.mix_sources(spark.read.parquet(source), config).select("row.*")


def count_tokens(
    spark: SparkSession, source: str, tokenizer: str = bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Count every document's bytes and tokens."""
    return token_counts.count_tokens(
        spark.read.parquet(source), bpe.load_vocabulary(tokenizer)
    )


def write_shards(
    spark: SparkSession,
    source: str,
    target: str,
    tokenizer: str = bpe.DEFAULT_TOKENIZER,
    separator: str = "<|endoftext|>",
    sequence_length: int = 4096,
    key: int = 0,
) -> DataFrame:
    """Tokenize the documents and write them to a new folder as binary shards in training order."""
    vocabulary = bpe.load_vocabulary(tokenizer)
    layout = shards.ShardLayout(
        vocabulary.size, vocabulary.specials[separator], sequence_length, key=key
    )
    return shards.write_shards(
        bpe.encode(spark.read.parquet(source), vocabulary), target, layout
    )


COMMANDS = {
    "convert-archives": archives.convert_archives,
    "languages": identify_languages,
    "toxicity": score_toxicity,
    "exact-dedup": drop_exact_copies,
    "near-dedup": drop_near_copies,
    "fingerprint": fingerprint,
    "mix": mix,
    "count-tokens": count_tokens,
    "write-shards": write_shards,
}

if __name__ == "__main__":
    sys.exit(
        cli.main(
            commands=COMMANDS,
            program="outfall.llm",
            purpose="Prepare text corpora for training.",
        )
    )
