"""Weighted shingle sets and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

Each element's hash seeds a unit-rate Poisson process over the (weight, rank) plane, whose points the paper calls
darts. A dart hits a set if its weight coordinate is below the set's weight for that element. Each dart is assigned
to one signature position, which stores the minimum rank among its hits. The probability that two sets match at a
position equals their weighted Jaccard similarity, and only the lowest-ranked darts need to be generated.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from outfall.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    hash_strings,
    row_sums,
    mix64,
    ragged_indices,
)
from outfall.llm.segments import words

_ELEMENT_BITS = 44
# Inverse CDF lookup for Poisson(1): maps a 16-bit hash to the number of darts in a unit-area cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DART_COUNT_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.int8)


class WeightedSets(NamedTuple):
    """A batch of sets. Set ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``elements`` and positive ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def damped_count(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling, so that a repeated line cannot outweigh the rest of a text."""
    return 1 + np.log(counts)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> WeightedSets:
    """Build lowercase ``shingle_size``-word shingles, weighted by their counts. A shorter text yields one shingle."""
    segments = words(texts, letters_only=False)
    lengths = np.diff(segments.offsets)
    doc_indices, positions = ragged_indices(np.maximum(lengths - shingle_size + 1, 1))
    starts = segments.offsets[doc_indices] + positions
    shingles = SpanHasher(hash_strings(segments.distinct)[segments.codes])(
        starts, starts + np.minimum(lengths, shingle_size)[doc_indices]
    )
    element_mask = (1 << _ELEMENT_BITS) - 1
    keys, counts = np.unique(
        doc_indices << _ELEMENT_BITS | shingles.view(np.int64) & element_mask,
        return_counts=True,
    )
    offsets = keys.searchsorted(np.arange(len(texts) + 1) << _ELEMENT_BITS)
    return WeightedSets(
        (keys & element_mask).view(np.uint64),
        weight_fn(counts).astype(np.float64),
        offsets,
    )


def _generate_dart_hits(
    element_hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element index, rank and 16 random bits of every hit ranked below its element's limit.

    Region ``r`` covers the weights from ``2**r - 1`` to ``2**(r + 1) - 1`` and is divided into unit-area cells.
    """
    active, region = np.arange(len(element_hashes)), 0
    while len(active := active[weights[active] > 2**region - 1]):
        width = 2**region
        element_indices, cells = ragged_indices(
            np.ceil(rank_limits[active] * width).astype(np.int64)
        )
        element_indices = active[element_indices]
        cell_hashes = mix64(
            element_hashes[element_indices]
            + GOLDEN_RATIO_64 * (cells << 6 | region).view(np.uint64)
        )
        cell_indices, dart_indices = ragged_indices(
            _DART_COUNT_LOOKUP[cell_hashes.astype(np.uint16)]
        )
        dart_hashes = mix64(
            cell_hashes[cell_indices] + GOLDEN_RATIO_64 * dart_indices.view(np.uint64)
        )
        element_indices = element_indices[cell_indices]
        ranks = (cells[cell_indices] + (dart_hashes >> np.uint64(32)) / 2**32) / width
        dart_weights = width - 1 + dart_hashes.astype(np.uint16) * (width / 2**16)
        hits = np.flatnonzero(
            (ranks < rank_limits[element_indices])
            & (dart_weights < weights[element_indices])
        )
        yield element_indices[hits], ranks[hits], (
            dart_hashes[hits] >> np.uint64(16)
        ).astype(np.uint16)
        region += 1


def compute_minhash_signatures(
    sets: WeightedSets, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return the minimum hit rank at each of ``num_hashes`` signature positions for each non-empty set."""
    element_hashes = mix64(sets.elements + mix64(np.array([seed], np.uint64)))
    set_indices, _ = ragged_indices(np.diff(sets.offsets))
    # Most sets have a hit at every position within this rank limit. The rest are retried with the limit doubled.
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2) / row_sums(sets.weights, sets.offsets)
    )
    signatures = np.full((len(rank_limits), num_hashes), np.inf)
    pending = np.arange(len(element_hashes))
    while len(pending):
        signature_offsets = set_indices[pending] * num_hashes
        for element_indices, ranks, bits in _generate_dart_hits(
            element_hashes[pending],
            sets.weights[pending],
            rank_limits[set_indices[pending]],
        ):
            np.minimum.at(
                signatures.ravel(),
                signature_offsets[element_indices]
                + (bits.astype(np.int64) * num_hashes >> 16),
                ranks,
            )
        pending = pending[np.isinf(signatures).any(axis=1)[set_indices[pending]]]
        rank_limits = 2 * rank_limits
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return a signed 64-bit hash per band."""
    salted = mix64(
        signatures.view(np.uint64)
        + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
