"""Context-triggered piecewise hashing (Kornblum, 2006): short fuzzy hashes that stay similar for similar texts.

A text is split wherever the rolling hash of the last seven bytes falls below a threshold, and each chunk yields one
character. Boundaries are content-defined, so an edit only changes the characters of the affected chunks. The format is
``block size:signature:signature at twice that size``. The block size (mean chunk length) is the smallest of
3, 6, 12, ... such that it and every larger size split the text into at most 64 chunks.

Duplicate chunks count only at their first occurrence, so a repeated word or line cannot dominate the signature. If the
block size yields fewer than 16 chunks, the next smaller size is used and adjacent chunks share a character.
A text that is at least 25% repetition gets a fourth field, which encodes the repeated content and its coverage.
"""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outfall.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    strings_to_buffers,
    row_sums,
    mix64,
    slice_batches,
    ragged_indices,
    buffers_to_strings,
)
from outfall.llm.documents import doc_id

_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_MIN_CHUNKS = 16
_MAX_CHUNKS = 64
_NUM_PROBES = 32
_PROBE_BYTES = 16
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)


def _compute_rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. Windows are zero-padded at the start of each text."""
    padded = np.concatenate([np.zeros(_WINDOW_BYTES, np.uint8), data])
    windows = np.ndarray(len(data), "<u8", padded, strides=1) >> np.uint64(8)
    for pos in range(_WINDOW_BYTES - 1):
        indices = offsets[:-1][np.diff(offsets) > pos] + pos
        padding_bits = np.uint64(8 * (_WINDOW_BYTES - 1 - pos))
        windows[indices] = windows[indices] >> padding_bits << padding_bits
    return mix64(windows + GOLDEN_RATIO_64)


def _find_chunk_boundaries(
    hashes: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    should_split: np.ndarray | bool = True,
) -> np.ndarray:
    """Return chunk offsets at each text's block size, ``3 << levels``. Only texts with ``should_split`` are split."""
    thresholds = (
        np.uint64((1 << 64) // _MIN_BLOCK_SIZE) >> levels.astype(np.uint64)
    ) * should_split
    is_boundary = np.append(True, hashes < thresholds.repeat(np.diff(offsets)))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _hash_chunks(
    boundaries: np.ndarray, prefix_sums: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's hash and whether it duplicates an earlier chunk of the same text."""
    chunk_hashes = mix64(np.diff(prefix_sums[boundaries]))
    doc_indices = offsets.searchsorted(boundaries[:-1], "right")
    order = chunk_hashes.argsort(kind="stable")
    is_duplicate = np.zeros(len(chunk_hashes), bool)
    is_duplicate[order[1:]] = (np.diff(chunk_hashes[order]) == 0) & (
        np.diff(doc_indices[order]) == 0
    )
    return chunk_hashes, is_duplicate


def _get_distinct_chunk_hashes(
    boundaries: np.ndarray, prefix_sums: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's deduplicated chunk hashes, in order of first occurrence, as a ragged array."""
    chunk_hashes, is_duplicate = _hash_chunks(boundaries, prefix_sums, offsets)
    return chunk_hashes[~is_duplicate], boundaries[:-1][~is_duplicate].searchsorted(
        offsets
    )


def _select_block_levels(
    hashes: np.ndarray, prefix_sums: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's level: the number of times to double the minimum block size."""

    def count_distinct_chunks(
        levels: np.ndarray, should_split: np.ndarray
    ) -> np.ndarray:
        return np.diff(
            _get_distinct_chunk_hashes(
                _find_chunk_boundaries(hashes, offsets, levels, should_split),
                prefix_sums,
                offsets,
            )[1]
        )

    # Larger blocks can yield more distinct chunks, so count duplicates too to guarantee that all higher levels fit.
    levels = np.log2(
        np.maximum(4 * np.diff(offsets) / (_MAX_CHUNKS * _MIN_BLOCK_SIZE), 1)
    ).astype(np.int64)
    while (
        exceeds_limit := np.diff(
            _find_chunk_boundaries(hashes, offsets, levels).searchsorted(offsets)
        )
        > _MAX_CHUNKS
    ).any():
        levels += exceeds_limit

    is_active = levels > 0
    counts = count_distinct_chunks(levels, is_active)
    while is_active.any():
        finer_counts = count_distinct_chunks(levels - is_active, is_active)
        levels -= is_active & ((finer_counts <= _MAX_CHUNKS) | (counts < _MIN_CHUNKS))
        is_active &= (finer_counts <= _MAX_CHUNKS) & (levels > 0)
        counts = finer_counts
    return levels


def _encode_signatures(chunk_hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode one character per chunk. Over the limit, merge adjacent chunks into groups split at the lowest hashes."""
    doc_indices, positions = ragged_indices(np.diff(offsets))
    group_starts = np.sort(
        np.lexsort((mix64(chunk_hashes), positions > 0, doc_indices))[
            positions < _MAX_CHUNKS
        ]
    )
    group_hashes = row_sums(chunk_hashes, np.append(group_starts, len(chunk_hashes)))
    return buffers_to_strings(
        _BASE64_ALPHABET[group_hashes >> np.uint64(58)],
        group_starts.searchsorted(offsets),
    )


def _encode_repetitions(text: bytes, prefix_sums: np.ndarray) -> str | None:
    """Encode one character per evenly spaced probe that finds a consecutive repeat. Return None if under 25% do.

    The sum of hashes over one period is the same from any start, so the output does not depend on probe alignment.
    """
    if len(text) <= _PROBE_BYTES:
        return None
    periods = []
    for half_step in range(1, 2 * _NUM_PROBES, 2):
        pos = (len(text) - _PROBE_BYTES) * half_step // (2 * _NUM_PROBES)
        match_pos = text.rfind(
            text[pos : pos + _PROBE_BYTES],
            max(2 * pos - len(text), 0),
            pos + _PROBE_BYTES - 1,
        )
        if match_pos >= 0 and text.startswith(text[match_pos:pos], pos):
            periods.append((match_pos + _PROBE_BYTES, pos + _PROBE_BYTES))
    if len(periods) < _NUM_PROBES // 4:
        return None
    period_hashes = np.diff(prefix_sums[np.array(periods)]).ravel()
    # Salt each hash with its occurrence number so that one character collision does not make every probe match.
    occurrences = np.tril(period_hashes == period_hashes[:, None]).sum(
        axis=1, dtype=np.uint64
    )
    return (
        _BASE64_ALPHABET[mix64(period_hashes + occurrences) >> np.uint64(58)]
        .tobytes()
        .decode()
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = strings_to_buffers(texts)
    hashes = _compute_rolling_hashes(data, offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    levels = _select_block_levels(hashes, prefix_sums, offsets)
    fine, coarse = (
        _encode_signatures(
            *_get_distinct_chunk_hashes(
                _find_chunk_boundaries(hashes, offsets, levels + step),
                prefix_sums,
                offsets,
            )
        )
        for step in (0, 1)
    )
    block_sizes = pa.array(_MIN_BLOCK_SIZE << levels).cast(pa.string())
    repeats = [
        _encode_repetitions(data[start:end].tobytes(), prefix_sums[start:])
        for start, end in pairwise(offsets.tolist())
    ]
    return pc.binary_join_element_wise(
        block_sizes,
        fine,
        coarse,
        pa.array(repeats, pa.string()),
        ":",
        null_handling="skip",
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint each full value of a string or binary column. Null is treated as empty, which yields ``3::``."""

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", SLICE_BYTES // 16
        )
        return pa.concat_arrays(
            [_compute_fingerprints(batch["text"]) for batch in batches]
        )

    return piecewise_hash(F.coalesce(text.cast("binary"), F.lit(b"")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return fingerprint similarity from 0 to 1: one minus the normalized edit distance at a common block size.

    Equal fingerprints score 1, block sizes more than a factor of two apart score 0, and unrelated texts score below
    0.2. Null input returns null. Regardless of block size, two repetitive texts score at least the fraction of both
    that is covered by the same repeated content.
    """

    def parse_fingerprint(value: Column) -> tuple[Column, Column, Column, Column]:
        block_size, fine, coarse, repeats = (
            F.split_part(value, F.lit(":"), F.lit(pos)) for pos in (1, 2, 3, 4)
        )
        return block_size.cast("long"), fine, coarse, repeats

    def edit_similarity(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    left_size, left_fine, left_coarse, left_repeats = parse_fingerprint(left)
    right_size, right_fine, right_coarse, right_repeats = parse_fingerprint(right)
    chunk_similarity = (
        F.when(left_size == right_size, edit_similarity(left_fine, right_fine))
        .when(2 * left_size == right_size, edit_similarity(left_coarse, right_fine))
        .when(left_size == 2 * right_size, edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )
    matching_probes = F.greatest(
        F.length(left_repeats), F.length(right_repeats)
    ) - F.levenshtein(left_repeats, right_repeats)
    return F.greatest(chunk_similarity, matching_probes / _NUM_PROBES)


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, without a shuffle.

    Null text is treated as empty, and texts of any length are covered evenly. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs_df.select(doc_id(), fingerprint(F.col("text")).alias("fingerprint"))
