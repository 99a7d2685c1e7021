"""Named queries over a corpus directory containing a ``documents`` table and, for toxicity, a ``labels`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.llm import (
    bpe,
    exact_dedup,
    languages,
    mixing,
    near_dedup,
    shards,
    token_counts,
    toxicity,
)
from outfall.llm.documents import held_out, read_table
from outfall.workspace import new_temp_path

CONTEXT_TOKENS = 512
TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), total=1.5, max_passes=2
)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    vocabulary = bpe.load_vocabulary()
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
    }
    encoded = bpe.encode(read_table(spark, data_dir), vocabulary).withColumns(
        summary_cols
    )
    decoded = bpe.decode(encoded, vocabulary, keep=["doc_id", *summary_cols])
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), bpe.load_vocabulary()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the training mix."""
    return mixing.compute_mix_shares(read_table(spark, data_dir), TRAINING_MIX)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    return toxicity.fit_toxicity(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Held-out rows show how well the model generalizes."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), "score", predicted, "toxic_words", "spans"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained without the held-out documents."""
    docs = read_table(spark, data_dir)
    predictions = languages.identify_languages(
        docs, languages.fit_languages(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "languages")


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards in training order and return each slot's location, documents and a hash of the IDs read back."""
    vocabulary = bpe.load_vocabulary()
    folder = new_temp_path(spark, "shards")
    layout = shards.ShardLayout(
        vocabulary.size, separator=vocabulary.specials["<|endoftext|>"]
    )
    index = shards.write_shards(
        bpe.encode(read_table(spark, data_dir), vocabulary), folder, layout
    )
    checksums = shards.read_shards(spark, folder).select(
        "slot", F.xxhash64("token_ids").alias("ids_xxhash64")
    )
    return index.withColumn(
        "byte_offset", F.col("slot") % layout.shard_sequences * layout.stride
    ).join(checksums, "slot")
