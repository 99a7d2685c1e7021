"""Tests for exact deduplication against reference SQL, including groups that span range partitions and Arrow batches."""

import duckdb
import pyarrow as pa
import pytest

from outfall.llm import exact_dedup, queries, queries_sql
from outfall.llm.documents import read_table
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    with_conflicting_columns,
)


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        return pa.table(
            connection.register(
                "documents", docs.select("doc_id", "text").toArrow()
            ).sql(queries_sql.EXACT_COPIES)
        )


def test_named_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.exact_copies(spark, small_dir),
        run_reference_sql(read_table(spark, small_dir)),
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a \t\r\n\v\fb", "a\nb", " a b", "a b ", "a\xa0b", "A b", "a  b"]
    result_df = exact_dedup.find_exact_duplicates(documents(spark, enumerate(texts)))
    assert [keep_id for _, keep_id in values(result_df, "doc_id", "keep_id")] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        0,
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_hot_key_forms_one_group_across_range_partitions(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    prefix = "texts that all begin with the same long line "
    docs = documents(
        session,
        [(doc_id, prefix + str(doc_id % 2 and doc_id % 37)) for doc_id in range(400)]
        + [(None, prefix + "0")],
    )
    assert_same_rows(exact_dedup.find_exact_duplicates(docs), run_reference_sql(docs))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(exact_dedup.find_exact_duplicates(docs), run_reference_sql(docs))


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(2, "")}
    )
