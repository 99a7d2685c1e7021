"""Test fingerprints against a byte-by-byte reference implementation and check similarity after edits."""

import random
import string
from itertools import count, pairwise

import numpy as np
from pyspark.sql import functions as F

from outfall.llm.arrays import GOLDEN_RATIO_64, mix64
from outfall.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def hash_uint64(value):
    return mix64(np.array([value % (1 << 64)], np.uint64)).item()


def reference_fingerprint(text):
    data = bytes(6) + (text or "").encode()
    windows = [
        int.from_bytes(data[pos : pos + 7], "little") for pos in range(len(data) - 6)
    ]
    hashes = mix64(np.array(windows, np.uint64) + GOLDEN_RATIO_64).tolist()

    def get_chunk_spans(level):
        boundaries = [
            pos + 1
            for pos, value in enumerate(hashes)
            if value < (1 << 64) // 3 >> level
        ]
        return list(pairwise(sorted({0, *boundaries, len(hashes)})))

    def hash_chunk(start, end):
        return sum(hashes[start:end]) % (1 << 64)

    def get_distinct_chunk_hashes(level):
        return list(dict.fromkeys(hash_chunk(*span) for span in get_chunk_spans(level)))

    def build_signature(level):
        chunk_hashes = [
            hash_uint64(value) for value in get_distinct_chunk_hashes(level)
        ]
        starts = sorted(
            range(1, len(chunk_hashes)), key=lambda pos: hash_uint64(chunk_hashes[pos])
        )[:63]
        groups = pairwise(sorted({0, *starts, len(chunk_hashes)}))
        return "".join(
            BASE64_ALPHABET[sum(chunk_hashes[start:end]) % (1 << 64) >> 58]
            for start, end in groups
        )

    def build_repetition_suffix(text_bytes):
        repeat_hashes, symbols = [], ""
        for pos in [
            (len(text_bytes) - 16) * numerator // 64 for numerator in range(1, 64, 2)
        ]:
            probe = text_bytes[pos : pos + 16]
            start = next(
                (
                    start
                    for start in reversed(range(pos))
                    if text_bytes.startswith(probe, start)
                ),
                None,
            )
            if (
                start is not None
                and text_bytes[start:pos] == text_bytes[pos : 2 * pos - start]
            ):
                repeat_hashes.append(hash_chunk(start + 16, pos + 16))
                symbols += BASE64_ALPHABET[
                    hash_uint64(
                        repeat_hashes[-1] + repeat_hashes.count(repeat_hashes[-1])
                    )
                    >> 58
                ]
        return f":{symbols}" if len(symbols) >= 8 else ""

    max_level = next(level for level in count() if len(get_chunk_spans(level)) <= 64)
    level = next(
        (
            level + 1
            for level in reversed(range(max_level))
            if len(get_distinct_chunk_hashes(level)) > 64
        ),
        0,
    )
    if level and len(get_distinct_chunk_hashes(level)) < 16:
        level -= 1
    return f"{3 << level}:{build_signature(level)}:{build_signature(level + 1)}{build_repetition_suffix(data[6:])}"


def small_vocabulary_text(seed, length, order=0):
    """Return a text of ``length`` words sampled from a six-word vocabulary."""
    return " ".join(
        random.Random(order).choices(random_text(seed, 6).split(), k=length)
    )


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "number int, one string, other string",
    )
    similarity_df = pairs_df.select(
        "number",
        fingerprint_similarity(fingerprint(F.col("one")), fingerprint(F.col("other"))),
    )
    return [similarity for _, similarity in values(similarity_df)]


def test_fingerprints_match_reference_for_typical_and_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + size, random_text(size, size**2)) for size in range(30)),
        (9, "ab" * 4000 + random_text(0, 9)),
    ]
    result_df = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    assert values(result_df) == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_similarity_decreases_with_edit_size(spark):
    text = random_text(0, 3000)
    other = random_text(1, 3000)
    half = len(text) // 2
    edits = [
        text,
        "inserted " + text,
        text[:-200],
        text[:half] + other[half:],
        text + other,
        other,
        text[:200],
    ]
    identical, shifted, truncated, half_replaced, doubled, unrelated, short_prefix = (
        compute_similarities(spark, [(text, edit) for edit in edits])
    )
    assert identical == 1 > shifted > 0.9 and 1 > truncated > 0.9
    assert (
        0.3 < half_replaced < 0.7
        and 0.3 < doubled < 0.7
        and unrelated < 0.2
        and short_prefix == 0
    )


def test_similarity_is_symmetric_and_defined_for_empty_texts(spark):
    short_text = random_text(0, 500)
    long_text = random_text(0, 1000)
    forward, backward, *empty_scores = compute_similarities(
        spark, [(short_text, long_text), (long_text, short_text), (None, ""), ("", "a")]
    )
    assert forward == backward > 0.3 and empty_scores == [1, 0]


def test_fingerprints_match_reference_for_repetitive_texts(spark):
    # Synthetic texts with a repeated line or a small vocabulary, each followed by an empty text.
    texts = [
        random_text(seed, 20 * seed)
        + f"\n{random_text(-seed, 1 + seed)}" * 90
        + random_text(99, seed)
        for seed in range(12)
    ]
    texts += [small_vocabulary_text(seed, 3000) for seed in range(12)]
    rows = list(enumerate(doc_text for text in texts for doc_text in (text, "")))
    result_df = fingerprint_documents(documents(spark, rows, partitions=1))
    assert values(result_df) == [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]


def test_similarity_is_robust_to_repeated_word_or_line_padding(spark):
    # Synthetic prose, padded with a random word or line.
    text = random_text(0, 400)
    lines = [f"\n{random_text(seed, 1 + seed % 8)}" for seed in range(1, 17)]
    assert (
        min(
            compute_similarities(
                spark,
                [
                    (text, text + line * repeats)
                    for line in lines
                    for repeats in (64, 2000)
                ],
            )
        )
        > 0.85
    )
    quarter = len(text) // 4
    assert (
        min(
            compute_similarities(
                spark,
                [
                    (text, text[:-quarter] + (line * quarter)[:quarter])
                    for line in lines
                ],
            )
        )
        > 0.6
    )


def test_repetitive_texts_are_similar_to_their_edits_but_not_each_other(spark):
    # Synthetic texts made of one repeated word or line, or of eight runs that each repeat one word.
    texts = [
        (f"{random_text(seed, 1 + seed % 8)}\n" * 2000)[:4000] for seed in range(24)
    ]
    texts += [
        "".join((f"{word} " * 200)[:500] for word in random_text(seed, 8).split())
        for seed in range(30, 38)
    ]
    assert (
        min(
            compute_similarities(
                spark,
                [(text, text[:3000] + random_text(99, 400)[:1000]) for text in texts],
            )
        )
        > 0.6
    )
    assert (
        min(
            compute_similarities(
                spark, [(text, random_text(99, 100) + text[5:]) for text in texts]
            )
        )
        > 0.7
    )
    assert max(compute_similarities(spark, pairwise(texts))) < 0.2


def test_small_vocabulary_texts_retain_enough_chunks_for_comparison(spark):
    pairs = [
        (small_vocabulary_text(seed, 6000), small_vocabulary_text(seed, 6000, order=1))
        for seed in range(12)
    ]
    assert (
        min(
            compute_similarities(
                spark, [(text, text[:-2000] + other[:2000]) for text, other in pairs]
            )
        )
        > 0.6
    )
    assert max(compute_similarities(spark, pairwise(text for text, _ in pairs))) < 0.2
