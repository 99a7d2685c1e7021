"""Column expressions and joins shared by all document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.sources.readers import table_path


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_partition_count(df: DataFrame) -> int:
    """Return the target partition count: the larger of the current count and ``spark.sql.shuffle.partitions``."""
    return max(
        df.rdd.getNumPartitions(),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def held_out(num_folds: int = 5) -> Column:
    """Flag documents to exclude from training: one in ``num_folds`` by hash, plus any with a null ``doc_id``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    ).alias("held_out")


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_key(docs_df: DataFrame) -> Column:
    """Return a hash of all columns, used to distinguish rows with a duplicate or null ``doc_id``."""
    hash_inputs = (
        expr
        for column in _quoted_columns(docs_df)
        for expr in (column.isNull(), column.cast("string"))
    )
    return F.xxhash64(*hash_inputs).alias("row_key")


def attach_rows(selected_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``selected_df`` to ``docs_df`` on ``doc_id`` and ``row_key``, adding the full row as the struct ``row``.

    Operators work on narrow rows and shuffle the text once, in this join. Duplicate rows in ``docs_df`` are dropped.
    """
    join_keys = ["row_number", "row_key"]
    non_null_id = F.zeroifnull(doc_id()).alias("row_number")
    full_rows_df = docs_df.select(
        non_null_id, row_key(docs_df), F.struct(*_quoted_columns(docs_df)).alias("row")
    ).dropDuplicates(join_keys)
    return (
        selected_df.select("*", non_null_id)
        .join(full_rows_df, join_keys)
        .drop("row_number")
    )
