"""Small synthetic corpora for tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score spans size target taken kept keep_id class_id row row_key address digest start run group node label "
    "block bucket shard place weight token_ids n_tokens fingerprint held_out lang_pred number odd.`name"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


# Null, empty, blank, very long, non-Latin and tied texts, plus a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, random_text(4, 60_000)),
    (5, "naïve 日本語 🙂\x00 <|endoftext|> it's"),
    (6, "a row that comes twice in full"),
    (6, "a row that comes twice in full"),
    (7, "one of two texts under an id"),
    (7, "the other text under that id"),
    (None, "a text that has no id"),
    (8, "x" * 50_000),
]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, using a map type because many operations reject it."""
    return docs.select(
        "*",
        *(
            F.create_map(F.lit("own"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the edge-case rows with the conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def sort_rows(rows) -> list:
    """Sort tuples in the same order as :func:`tests.builders.values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
