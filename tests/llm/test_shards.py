"""Test that shards store every token once, are ordered by the shuffle key, and can be read starting at any slot."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from outfall.llm import bpe, queries, shards
from outfall.llm.documents import read_table
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, edge_case_documents

LAYOUT = shards.ShardLayout(
    vocabulary_size=1000, separator=999, sequence_length=16, shard_sequences=5
)
DOCUMENTS = [
    (doc_id, [(doc_id + offset) % 999 for offset in range(doc_id * 7 % 45)])
    for doc_id in range(40)
]


def make_tokenized_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(2)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_slots_are_a_permutation(count):
    assert sorted(shards.permute(np.arange(count), count, key=7)) == [*range(count)]


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    first, second = (shards.permute(np.arange(10_000), 10_000, key) for key in (1, -1))
    assert (first == second).mean() < 0.01
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.05
    assert abs(np.corrcoef(first, np.arange(10_000))[0, 1]) < 0.05
    assert shards.permute(np.array([5, 10**15]), 10**15 + 1, key=1).max() <= 10**15


def test_documents_can_be_reconstructed_from_shard_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    index_rows = shards.write_shards(
        make_tokenized_df(session, DOCUMENTS), str(tmp_path), LAYOUT
    ).collect()
    files = sorted((tmp_path / "tokens").iterdir())
    assert {path.stat().st_size for path in files[:-1]} == {5 * LAYOUT.stride}
    sequences = np.concatenate([np.fromfile(path, "<u2") for path in files]).reshape(
        -1, 16
    )
    assert sorted(row.slot for row in index_rows) == [*range(len(sequences))]

    segments = sorted(
        (doc_id, -min(start, 0), sequences[row.slot, max(start, 0) : end].tolist())
        for row in index_rows
        for doc_id, start, end in zip(
            row.doc_ids,
            row.doc_starts,
            [*row.doc_starts[1:], row.n_tokens],
            strict=True,
        )
    )
    assert [token for *_, segment in segments for token in segment] == [
        token for _, token_ids in DOCUMENTS for token in [*token_ids, 999]
    ]
    assert (
        values(shards.read_shards(spark, str(tmp_path), first_slot=13))
        == [*enumerate(sequences.tolist())][13:]
    )


def test_large_vocabulary_uses_four_bytes_per_token_id(spark, tmp_path):
    layout = replace(LAYOUT, vocabulary_size=200_000, sequence_length=4)
    shards.write_shards(
        make_tokenized_df(spark, [(1, [150_000]), (None, None)]).coalesce(1),
        str(tmp_path),
        layout,
    )
    assert values(shards.read_shards(spark, str(tmp_path))) == [
        (0, [150_000, 999, 999, 999])
    ]


def test_failed_write_cannot_be_read_or_overwritten(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        shards.write_shards(
            make_tokenized_df(spark, [(1, [1000])]), str(tmp_path), LAYOUT
        )
    with pytest.raises(FileNotFoundError):
        shards.read_shards(spark, str(tmp_path))
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        shards.write_shards(make_tokenized_df(spark, DOCUMENTS), str(tmp_path), LAYOUT)


def test_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, vocabulary, library_ids
):
    layout = shards.ShardLayout(vocabulary.size, 50256)
    edge_case_dir = str(tmp_path / "odd rows")
    empty_dir = str(tmp_path / "empty")
    encoded_df = bpe.encode(
        edge_case_documents(spark), vocabulary, keep=["doc_id", "shard", "number"]
    )
    index_df = shards.write_shards(encoded_df, edge_case_dir, layout)
    assert sum(values(index_df, "n_tokens")) == sum(
        len(library_ids(text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert shards.write_shards(
        make_tokenized_df(spark, []), empty_dir, layout
    ).isEmpty()
    assert shards.read_shards(spark, empty_dir).isEmpty()


def test_training_shards_query_covers_entire_corpus(spark, small_dir, library_ids):
    texts = values(read_table(spark, small_dir), "text")
    index_rows = queries.training_shards(spark, small_dir).collect()
    assert sum(row.n_tokens for row in index_rows) == sum(
        len(library_ids(text)) + 1 for text in texts
    )
    assert len({doc_id for row in index_rows for doc_id in row.doc_ids}) == len(texts)
