"""Read and write token IDs as binary shards, pre-shuffled into training order.

Documents are packed into fixed-length sequences, and a keyed permutation assigns each sequence a slot. Shard ``k``
stores consecutive slots starting at ``k * shard_sequences`` as contiguous little-endian integers. A trainer reads the
files sequentially and can compute the offset to resume from after a restart. A shard folder contains:

- ``tokens/<shard>.bin``
- ``index``, a Parquet table of each slot's documents
- ``manifest.json``, written last to mark the output as complete
"""

import dataclasses
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    mix64,
    slice_batches,
    ragged_indices,
)
from outfall.llm.documents import doc_id
from outfall.sources import files
from outfall.sources.task_files import create_output_folder, new_file, read_range
from outfall.workspace import materialize

_FEISTEL_ROUNDS = 6
_SAMPLE_ROWS, _SAMPLE_IDS = 256, 512
_SEQUENCE_SCHEMA = "number long, n_tokens long, doc_ids array<long>, doc_starts array<long>, tokens binary"


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """Shard file layout. ``separator`` is the end-of-document and padding token; ``key`` seeds the shuffle."""

    vocabulary_size: int
    separator: int
    sequence_length: int = 4096
    shard_sequences: int = 8192
    key: int = 0

    @property
    def id_type(self) -> np.dtype:
        """Token ID dtype: uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * self.id_type.itemsize


def permute(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Map ``indices`` through a pseudo-random permutation of 0 to ``count - 1`` without building a lookup table.

    A Feistel network permutes integers whose bit width is rounded up to an even number. Out-of-range values are
    permuted again until they are in range (cycle walking), which takes fewer than four passes on average.
    """
    half_bits = np.uint64(((count - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = mix64(
        mix64(np.array([key % (1 << 64)], np.uint64))
        + GOLDEN_RATIO_64 * np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


class _SequenceCodec:
    """Codec that compresses sequences for materialization and the shuffle into shards.

    Token IDs are replaced by frequency ranks, whose high bytes are mostly zero, and each byte plane is compressed
    separately. Ranks are estimated from the first rows and affect only the compression ratio, never the output.
    """

    def __init__(self, docs: DataFrame, layout: ShardLayout):
        sample = docs.select(F.slice("token_ids", 1, _SAMPLE_IDS)).take(_SAMPLE_ROWS)
        valid_ids = np.array(
            [
                token
                for (ids,) in sample
                for token in ids
                if token in range(layout.vocabulary_size)
            ],
            int,
        )
        counts = np.bincount(valid_ids, minlength=layout.vocabulary_size)
        self.ids = np.argsort(-counts, kind="stable").astype(layout.id_type)
        self.ranks = np.argsort(self.ids).astype(layout.id_type)

    def compress(self, sequences: np.ndarray) -> pa.Array:
        """Compress each row of a token ID matrix into one binary value."""
        compressor = zstandard.ZstdCompressor()
        planes = (
            self.ranks.take(sequences)[:, :, None].view(np.uint8).swapaxes(1, 2).copy()
        )
        return pa.array(
            [b"".join(map(compressor.compress, sequence)) for sequence in planes],
            pa.binary(),
        )

    def expand(self, values: pa.Array) -> Iterator[np.ndarray]:
        """Decompress each binary value and yield its token IDs."""
        decompressor = zstandard.ZstdDecompressor()
        for value in values:
            planes = decompressor.decompressobj(read_across_frames=True).decompress(
                value.as_buffer()
            )
            ranks = np.stack(
                np.frombuffer(planes, np.uint8).reshape(self.ids.itemsize, -1), axis=1
            )
            yield self.ids.take(ranks.view(self.ids.dtype).ravel())


class _SequencePacker:
    """Packs a stream of documents into numbered sequences, buffering any leftover tokens."""

    def __init__(self, layout: ShardLayout, codec: _SequenceCodec):
        self.layout = layout
        self.transport = codec
        self.next_number = 0
        self.tokens = np.empty(0, layout.id_type)
        # Document i spans tokens bounds[i] to bounds[i + 1]. The first document may start before the buffer does.
        self.doc_ids = pa.array([], pa.int64())
        self.bounds = np.zeros(1, np.int64)

    def add(self, documents: pa.RecordBatch) -> None:
        """Append the documents, each followed by the separator."""
        lengths = documents["token_ids"].value_lengths().to_numpy()
        ids = documents["token_ids"].flatten().fill_null(-1).to_numpy()
        ids = np.insert(ids, np.cumsum(lengths), self.layout.separator)
        if ids.min() < 0 or ids.max() >= self.layout.vocabulary_size:
            raise ValueError(
                f"A token id is null or outside the vocabulary of {self.layout.vocabulary_size}."
            )
        self.tokens = np.concatenate([self.tokens, ids.astype(self.layout.id_type)])
        self.doc_ids = pa.concat_arrays([self.doc_ids, documents["doc_id"]])
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(lengths + 1))

    def fill_up(self) -> None:
        """Pad the last sequence with separator tokens."""
        pad_length = -len(self.tokens) % self.layout.sequence_length
        self.tokens = np.pad(
            self.tokens, (0, pad_length), constant_values=self.layout.separator
        )

    def cut(self) -> pa.RecordBatch:
        """Remove and return all complete sequences."""
        length = self.layout.sequence_length
        bounds = self.bounds
        num_sequences = len(self.tokens) // length
        starts = np.arange(num_sequences) * length
        num_tokens = num_sequences * length
        first_doc_idx = bounds[1:].searchsorted(starts, "right")
        doc_counts = bounds[:-1].searchsorted(starts + length) - first_doc_idx
        sequence_idx, positions = ragged_indices(doc_counts)
        doc_idx = first_doc_idx[sequence_idx] + positions
        offsets = lengths_to_offsets(doc_counts)
        columns = {
            "number": self.next_number + np.arange(num_sequences),
            "n_tokens": np.minimum(bounds[-1] - starts, length),
            "doc_ids": to_list_array(self.doc_ids.take(doc_idx), offsets),
            "doc_starts": to_list_array(
                bounds[doc_idx] - starts[sequence_idx], offsets
            ),
            "tokens": self.transport.compress(
                self.tokens[:num_tokens].reshape(num_sequences, length)
            ),
        }
        num_finished = bounds[1:].searchsorted(num_tokens, "right")
        self.tokens, self.doc_ids, self.bounds = (
            self.tokens[num_tokens:],
            self.doc_ids[num_finished:],
            bounds[num_finished:] - num_tokens,
        )
        self.next_number += num_sequences
        return pa.record_batch(columns)


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, codec: _SequenceCodec
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's documents into fixed-length sequences."""
    packer = _SequencePacker(layout, codec)
    for documents in slice_batches(batches, "token_ids", SLICE_BYTES // 4):
        packer.add(documents)
        yield packer.cut()
    packer.fill_up()
    yield packer.cut()


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/tokens/{shard:07d}.bin"


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, codec: _SequenceCodec
) -> Iterator[pa.RecordBatch]:
    """Write a partition containing one shard's sorted sequences, and yield their index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    with new_file(_shard_path(folder, first_batch["shard"][0].as_py())) as file:
        for batch in chain([first_batch], batches):
            for ids in codec.expand(batch["tokens"]):
                file.write(ids)
            yield batch.drop_columns("tokens")


def write_shards(encoded: DataFrame, folder: str, layout: ShardLayout) -> DataFrame:
    """Write the ``token_ids`` of all rows to a new shard folder and return its index.

    The index has one row per sequence: ``slot``, ``shard``, ``n_tokens`` before padding, and the sequence's ``doc_ids``
    with their ``doc_starts`` offsets, which are negative for documents that began in an earlier sequence.

    Each partition is packed independently in row order, and only its last sequence is padded. Long documents span as
    many sequences as needed, and null or empty documents produce only a separator. Duplicate rows and null document
    IDs are written normally, other columns are ignored, and empty input produces no shards. Null or out-of-vocabulary
    token IDs raise an error.
    """
    spark = encoded.sparkSession
    folder = create_output_folder(spark, folder)
    docs = encoded.select(
        doc_id(), F.coalesce("token_ids", F.array()).alias("token_ids")
    )
    codec = _SequenceCodec(docs, layout)
    packed = docs.mapInArrow(
        lambda batches: _pack_sequences(batches, layout, codec), _SEQUENCE_SCHEMA
    )
    sequences = materialize(packed.withColumn("part", F.spark_partition_id()))
    partition_sizes = dict(sequences.groupBy("part").count().collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )
    num_sequences = int(partition_offsets[-1])

    @F.arrow_udf("long")
    def assign_slot(partition_id: pa.Array, sequence_idx: pa.Array) -> pa.Array:
        return pa.array(
            permute(
                partition_offsets[partition_id.to_numpy()] + sequence_idx.to_numpy(),
                num_sequences,
                layout.key,
            )
        )

    assigned = sequences.withColumn("slot", assign_slot("part", "number")).selectExpr(
        "slot",
        f"int(slot div {layout.shard_sequences}) AS shard",
        "n_tokens",
        "doc_ids",
        "doc_starts",
        "tokens",
    )
    partitioned = assigned.repartitionById(
        max(-(-num_sequences // layout.shard_sequences), 1), "shard"
    ).sortWithinPartitions("slot")
    index = partitioned.mapInArrow(
        lambda batches: _write_shard(batches, folder, codec),
        assigned.drop("tokens").schema,
    )
    index.write.parquet(f"{folder}/index")
    manifest = {
        "layout": dataclasses.asdict(layout),
        "id_type": layout.id_type.str,
        "sequences": num_sequences,
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)
    return spark.read.parquet(f"{folder}/index")


def read_sequences(
    folder: str, layout: ShardLayout, start: int, end: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Read slots ``[start, end)`` in order, yielding each chunk's first slot and its matrix of sequences."""
    while start < end:
        shard, slot_in_shard = divmod(start, layout.shard_sequences)
        num_sequences = min(
            end - start,
            layout.shard_sequences - slot_in_shard,
            SLICE_BYTES // layout.stride + 1,
        )
        data = read_range(
            _shard_path(folder, shard),
            slot_in_shard * layout.stride,
            num_sequences * layout.stride,
        )
        yield start, np.frombuffer(data, layout.id_type).reshape(num_sequences, -1)
        start += num_sequences


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Return ``slot`` and ``token_ids`` for each sequence from ``first_slot`` onward, without reading earlier slots."""
    if not (manifest := files.read_json(spark, f"{folder}/manifest.json")):
        raise FileNotFoundError(f"{folder} holds no complete set of shards.")
    folder, layout, num_sequences = (
        files.qualified_path(spark, folder),
        ShardLayout(**manifest["layout"]),
        manifest["sequences"],
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (slots,) in (batch.columns for batch in batches):
            for start, ids in read_sequences(
                folder, layout, slots[0].as_py(), slots[-1].as_py() + 1
            ):
                token_ids = to_list_array(
                    ids.astype(np.int32).ravel(),
                    np.arange(len(ids) + 1) * layout.sequence_length,
                )
                yield pa.record_batch(
                    {"slot": start + np.arange(len(ids)), "token_ids": token_ids}
                )

    num_partitions = max(-((first_slot - num_sequences) // layout.shard_sequences), 1)
    return spark.range(
        first_slot, num_sequences, numPartitions=num_partitions
    ).mapInArrow(read_partition, "slot long, token_ids array<int>")
