"""Vectorized splitting of text batches into words or pre-tokens for a byte-level tokenizer."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outfall.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    ragged_indices,
    buffers_to_strings,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# Contraction suffixes that byte-level tokenizers keep attached to the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Segments(NamedTuple):
    """Dictionary-encoded segments of a batch. Text ``i`` has segments ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def _classify_characters(characters: pa.Array) -> np.ndarray:
    whitespace = pa.array(map(chr, _WHITE_SPACE))
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.is_in(characters, whitespace),
    )
    char_classes = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [_LETTER, _NUMBER, _SPACE],
        _OTHER,
    )
    return char_classes.astype(np.uint8)


_ASCII_CHAR_CLASSES = _classify_characters(
    pa.array(map(chr, range(128)))
).tobytes() + bytes(128)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = character_offsets(data[non_ascii])
    char_classes[non_ascii] = np.repeat(
        _classify_characters(buffers_to_strings(data[non_ascii], offsets)),
        np.diff(offsets),
    )
    return char_classes


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each UTF-8 character, followed by the end offset of the last one."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def words(texts: pa.Array, letters_only: bool = True) -> Segments:
    """Split texts into lowercased runs of letters, or of non-whitespace characters if ``letters_only`` is false.

    Case variants produce duplicate entries in ``distinct``.
    """
    data, text_offsets = strings_to_buffers(texts)
    in_word = (
        _classify_bytes(data) == _LETTER
        if letters_only
        else _classify_bytes(data) != _SPACE
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = buffers_to_strings(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Segments(
        pc.utf8_lower(encoded.dictionary),
        encoded.indices.to_numpy(),
        starts.searchsorted(text_offsets),
        starts,
        ends,
    )


def _find_special_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    """Return the start and end byte offsets of each special token, using leftmost-longest matching."""
    spans = []
    pattern = re.compile(
        b"|".join(
            re.escape(token.encode())
            for token in sorted(special_tokens, key=len, reverse=True)
        )
    )
    if special_tokens and pattern.search(data):
        spans = [
            match.span()
            for start, end in zip(text_offsets, text_offsets[1:])
            for match in pattern.finditer(data, start, end)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def pre_tokens(texts: pa.Array, special_tokens: Sequence[str] = ()) -> Segments:
    r"""Split texts into pre-tokens, whose boundaries no token may cross: special tokens and, between them, matches of

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``

    Whether a match starts at a byte depends only on a few neighboring bytes, so the check can be vectorized.
    """
    data, text_offsets = strings_to_buffers(texts)
    char_classes = _classify_bytes(data)
    special_spans = _find_special_token_spans(data, text_offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    # Split off the last character of each whitespace run. If it is a space, it prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_hard_boundary[1:-1]
    )
    for _ in range(2):
        last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for position, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + position]]
            matches = matches[data[matches + position] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    span_idx, position = ragged_indices(special_spans[:, 1] - special_spans[:, 0] - 1)
    is_boundary[special_spans[span_idx, 0] + 1 + position] = False

    offsets = np.flatnonzero(is_boundary)
    encoded = buffers_to_strings(data, offsets).dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets.searchsorted(text_offsets),
        offsets[:-1],
        offsets[1:],
    )
