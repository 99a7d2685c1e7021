"""Byte-level BPE encoding and decoding. Neither operation triggers a shuffle."""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from outfall.llm.arrays import SLICE_BYTES, slice_batches
from outfall.llm.documents import sanitized_text
from outfall.llm.vocabulary import Vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@lru_cache(maxsize=4)
def load_vocabulary(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from a local directory, which defaults to ``TOKENIZER_DIR``.

    The file is only needed on the driver.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Vocabulary.from_json(Path(folder, name).read_text(encoding="utf-8"))


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row's text without truncation and return the ``keep`` columns plus ``token_ids``.

    The ids match the tokenizers library with no special tokens added; a special token that appears in the text is
    encoded as its id. Null or empty text yields no ids. Runtime is linear in text length for any input. Duplicate
    rows are preserved and other columns are ignored.

    If ``verify`` is set, decode the ids in the same task and add ``lossless``, which is true if the text round-trips.
    """
    input_df = docs_df.select(F.struct(*keep).alias("kept"), sanitized_text())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            token_ids = vocabulary.encode(batch["text"])
            verification_columns = (
                {"lossless": pc.equal(vocabulary.decode(token_ids), batch["text"])}
                if verify
                else {}
            )
            yield pa.record_batch(
                {"kept": batch["kept"], "token_ids": token_ids, **verification_columns}
            )

    schema = StructType(
        [input_df.schema["kept"], StructField("token_ids", ArrayType(IntegerType()))]
    )
    if verify:
        schema.add("lossless", "boolean")
    return input_df.mapInArrow(encode_batches, schema).select(
        "kept.*", *schema.names[1:]
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return the ``keep`` columns plus ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    input_df = encoded_df.select(F.struct(*keep).alias("kept"), token_ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids", SLICE_BYTES // 4):
            yield batch.select(["kept"]).append_column(
                "text", vocabulary.decode(batch["token_ids"])
            )

    schema = StructType([input_df.schema["kept"], StructField("text", StringType())])
    return input_df.mapInArrow(decode_batches, schema).select("kept.*", "text")
