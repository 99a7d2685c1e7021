"""Count tokens per document by encoding each distinct pre-token in the corpus only once.

1. Index each block of documents as its distinct pre-tokens and a sparse matrix of their frequencies per document.
2. Shuffle the pre-tokens of all blocks into hash buckets, deduplicate them, and count the subwords of each.
3. Join the subword counts back to the blocks. A document's token count is their dot product with its frequencies.

A pre-token is shuffled once per block regardless of its frequency, so common words do not cause data skew. Neither
the texts nor any document's token ids are ever materialized or shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    SLICE_BYTES,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    slice_batches,
)
from outfall.llm.documents import doc_id, get_partition_count, sanitized_text
from outfall.llm.segments import pre_tokens
from outfall.llm.vocabulary import Vocabulary
from outfall.workspace import materialize

_BLOCK_SCHEMA = (
    "doc_ids array<long>, n_bytes array<long>, frequencies binary, "
    "buckets array<struct<bucket: int, pre_tokens: binary>>"
)
# Safe as a delimiter because this byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, which is efficient when most values are small."""
    return zstandard.compress(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.tobytes(),
        "<i8",
    )


def _index_block(
    batch: pa.RecordBatch, special_tokens: list[str], num_buckets: int
) -> pa.RecordBatch:
    """Index a block as a single row. Its frequency matrix has one column per pre-token, ordered by bucket."""
    segments = pre_tokens(batch["text"], special_tokens)
    bucket_ids = (hash_strings(segments.distinct) % np.uint64(num_buckets)).astype(
        np.int32
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_ids, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    grouped = to_list_array(
        segments.distinct.take(order).cast(pa.binary()),
        lengths_to_offsets(bucket_sizes),
    )
    buckets = pa.StructArray.from_arrays(
        [used_ids, pc.binary_join(grouped, bytes([_SEPARATOR]))],
        ["bucket", "pre_tokens"],
    )

    row_starts = np.repeat(
        np.arange(len(batch)) * len(order), np.diff(segments.offsets)
    )
    flat_indices, frequencies = np.unique(
        row_starts + np.argsort(order)[segments.codes], return_counts=True
    )
    block_offsets = np.array([0, len(batch)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(batch["doc_id"], block_offsets),
            "n_bytes": to_list_array(
                pc.binary_length(batch["text"]).cast(pa.int64()), block_offsets
            ),
            "frequencies": [
                _pack_numbers(
                    np.concatenate([np.diff(flat_indices, prepend=0), frequencies])
                )
            ],
            "buckets": to_list_array(buckets, np.array([0, len(buckets)])),
        }
    )


def _count_subwords(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Map the pre-tokens in each (block, bucket) row to their subword counts.

    The input must be sorted by bucket. Only the current bucket's distinct pre-tokens are cached between batches.
    """
    cached = pa.array([], pa.binary())
    counts = np.empty(0, np.int32)
    current_bucket = None
    for batch in slice_batches(batches, "pre_tokens"):
        lists = pc.split_pattern(batch["pre_tokens"], bytes([_SEPARATOR]))
        bucket_ids = batch["bucket"].to_numpy()
        encoded = pa.concat_arrays([cached, lists.flatten()]).dictionary_encode()
        offsets = lists.offsets.to_numpy()
        uncached = encoded.dictionary[len(cached) :].cast(pa.string())
        indices = encoded.indices[len(cached) :].to_numpy()
        counts = np.append(
            counts, vocabulary.encode_pre_tokens(uncached).value_lengths()
        )
        yield batch.select(["block", "bucket"]).append_column(
            "pieces", to_list_array(counts[indices], offsets)
        )

        cached = encoded.dictionary
        if bucket_ids[-1] != current_bucket:
            current_bucket = bucket_ids[-1]
            current_indices = np.unique(
                indices[offsets[bucket_ids.searchsorted(current_bucket)] :]
            )
            cached = cached.take(current_indices)
            counts = counts[current_indices]


def _sum_document_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, n_bytes, packed, subword_counts in zip(
            *batch.columns, strict=True
        ):
            deltas, frequencies = _unpack_numbers(packed.as_py()).reshape(2, -1)
            flat_indices = np.cumsum(deltas)
            counts = subword_counts.values.to_numpy()
            row_offsets = flat_indices.searchsorted(
                np.arange(len(doc_ids) + 1) * len(counts)
            )
            n_tokens = row_sums(
                frequencies * counts[flat_indices % len(counts)], row_offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "n_bytes": n_bytes.values,
                    "n_tokens": n_tokens,
                }
            )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, buckets_per_partition: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` (the length of the BPE encoding) for every row.

    A task holds the distinct pre-tokens of one bucket at a time. The bucket count is ``buckets_per_partition`` times
    the larger of the shuffle and input partition counts, so bucket size does not grow with the corpus.

    Null and empty texts have 0 tokens, and a very long text gets its own block. Rows with null or duplicate ids are
    counted normally, and other columns are ignored.
    """
    texts = docs.select(doc_id(), sanitized_text())
    special_tokens = list(vocabulary.specials)
    num_buckets = buckets_per_partition * get_partition_count(texts)

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _index_block(batch, special_tokens, num_buckets)
            for batch in slice_batches(batches, "text", 2 * SLICE_BYTES)
        )

    blocks = materialize(
        texts.mapInArrow(index_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    subword_counts = (
        blocks.select("block", F.inline("buckets"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _count_subwords(batches, vocabulary),
            "block long, bucket int, pieces array<int>",
        )
        .groupBy("block")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("bucket", "pieces")))["pieces"]
            ).alias("pieces")
        )
    )
    return (
        blocks.join(subword_counts, "block", "left")
        .select(
            "doc_ids",
            "n_bytes",
            "frequencies",
            F.coalesce("pieces", F.array()).alias("pieces"),
        )
        .mapInArrow(_sum_document_tokens, "doc_id long, n_bytes long, n_tokens long")
    )
