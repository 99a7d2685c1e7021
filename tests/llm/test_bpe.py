"""Tests for BPE encoding, decoding and token counting against the ``tokenizers`` library and a naive implementation."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outfall.llm import bpe, queries, token_counts
from outfall.llm.documents import read_table
from outfall.llm.segments import pre_tokens
from outfall.llm.vocabulary import Vocabulary
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    random_text,
)

TEXT_FRAGMENTS = [
    *"ab1!é²中🙂 \n\t\xa0　\x1c'",
    " ",
    "'",
    "s",
    "re",
    "ll",
    "the",
    "<|",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    max_size=40,
)


@settings(deadline=None)
@given(TEXTS)
def test_encoding_matches_library_and_round_trips(vocabulary, library_ids, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library_ids(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == texts


def test_pre_tokenization_matches_library_for_each_character(library):
    texts = [
        f"a{chr(code_point)}1"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    actual = pre_tokens(pa.array(texts))
    expected = [
        len(piece)
        for text in texts
        for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert (actual.byte_ends - actual.byte_starts).tolist() == expected


def test_encodes_mix_of_very_long_and_short_pre_tokens(vocabulary, library_ids):
    texts = [
        "a" * 9001,
        " " * 700,
        "=" * 333,
        random_text(1, 3000).replace(" ", ""),
        "語" * 500,
        random_text(2, 500),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_naive_bpe_for_random_merge_tables(seed):
    rng = random.Random(seed)
    tokens = {bytes([byte]): byte for byte in range(256)}
    merges = []
    pool = [b"a", b"b"]
    while len(merges) < 25:
        left, right = rng.choices(pool, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens[left + right] = len(tokens)
            merges.append((left, right))
            pool.append(left + right)

    def naive_encode(word):
        parts = [letter.encode() for letter in word]
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(zip(parts, parts[1:]))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [tokens[part] for part in parts]

    words = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 20)] * 10 + [200]
    ]
    assert Vocabulary(tokens, merges, {}).encode(pa.array(words)).to_pylist() == [
        naive_encode(word) for word in words
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, vocabulary, library
):
    id_lists = [[*range(120, 256)], [50256, 13, 99_999], []]
    df = spark.createDataFrame(
        [*enumerate(id_lists), (3, None), (4, [None, 13, -1])],
        "doc_id long, token_ids array<int>",
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in id_lists
    ]
    assert values(bpe.decode(df, vocabulary)) == [*enumerate([*expected, "", "."])]


def test_encodes_and_counts_edge_case_rows(spark, vocabulary, library_ids):
    docs = edge_case_documents(spark)
    assert values(bpe.encode(docs, vocabulary)) == sort_rows(
        (doc_id, library_ids(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(token_counts.count_tokens(docs, vocabulary)) == sort_rows(
        expected_counts
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, vocabulary, rows):
    docs = documents(spark, rows)
    assert values(bpe.decode(bpe.encode(docs, vocabulary), vocabulary)) == [
        (doc_id, "") for doc_id, _ in rows
    ]
    assert values(token_counts.count_tokens(docs, vocabulary)) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]


def test_named_queries_match_library(spark, small_dir, library_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = [
        (doc_id, text, library_ids(text))
        for doc_id, text in values(read_table(spark, small_dir), "doc_id", "text")
    ]
    assert values(queries.bpe_round_trip(spark, small_dir)) == [
        (doc_id, len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text))
        for doc_id, text, token_ids in rows
    ]
    assert values(queries.document_token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 512)
        for doc_id, text, token_ids in rows
    ]


def test_token_counts_are_correct_when_bucket_spans_arrow_batches(
    spark, vocabulary, library_ids
):
    session = spark.newSession()
    rows = [(seed, random_text(seed, 80, "abc")) for seed in range(30)]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    counts_df = token_counts.count_tokens(
        documents(session, rows), vocabulary, buckets_per_partition=1
    )
    assert values(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(library_ids(text))) for doc_id, text in rows
    ]
