"""NumPy and Arrow helpers for executor-side code. A ragged array is stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Target input size per kernel call. Peak memory is bounded by a few tens of times this size.
SLICE_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 16

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert ``n`` row lengths to ``n + 1`` offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each value, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def _get_arrow_offsets(array: pa.Array) -> np.ndarray:
    if not len(array):
        return np.zeros(1, np.int64)
    is_large_type = array.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(array.type)
    raw_offsets = np.frombuffer(
        array.buffers()[1],
        np.int64 if is_large_type else np.int32,
        array.offset + len(array) + 1,
    )
    return raw_offsets[array.offset :].astype(np.int64)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of an Arrow string array. The array must not contain nulls."""
    offsets = _get_arrow_offsets(strings)
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array, inverting :func:`strings_to_buffers`. ``data_type`` may be ``pa.binary()``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``target_size`` bytes or list items of ``column``."""
    for batch in batches:
        row_offsets = _get_arrow_offsets(batch[column])[
            :-1
        ] + _ROW_OVERHEAD_BYTES * np.arange(len(batch))
        slice_starts = np.flatnonzero(
            np.diff((row_offsets - row_offsets[:1]) // target_size, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class SpanHasher:
    """Hashes any span of an integer sequence in constant time. Equal spans get the same hash regardless of position."""

    def __init__(self, sequence: np.ndarray):
        size = len(sequence)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            (sequence.astype(np.uint64) + GOLDEN_RATIO_64)
            * np.cumprod(np.full(size, GOLDEN_RATIO_64)),
            out=self.sums[1:],
        )
        self.inverse_powers = np.cumprod(
            np.full(size + 1, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = strings_to_buffers(strings)
    return SpanHasher(data)(offsets[:-1], offsets[1:])
