"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from outfall.llm import queries
from outfall.llm.documents import read_table
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


def test_each_stage_output_matches_its_operator_query(
    spark, small_dir, tmp_path, library_ids
):
    reference_queries = {
        "toxicity": lambda input_dir: queries.toxicity_scores(spark, input_dir).filter(
            "predicted = 0"
        ),
        "exact_dedup": lambda input_dir: queries.exact_copies(spark, input_dir).filter(
            "kept"
        ),
        "near_dedup": lambda input_dir: queries.near_copies(spark, input_dir).filter(
            "kept"
        ),
        "source_mix": lambda input_dir: queries.source_mix(spark, input_dir).selectExpr(
            "doc_id", "explode(shards)"
        ),
    }
    input_dir, original_rows = small_dir, values(read_table(spark, small_dir))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, read_table(spark, input_dir), small_dir).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        output_rows = values(read_table(spark, str(tmp_path / name)))
        assert [row[0] for row in output_rows] == values(
            reference_queries[name](input_dir), "doc_id"
        ) and set(output_rows) <= set(original_rows)
        input_dir = str(tmp_path / name)

    encoded_rows = values(
        corpus_pipeline.run(spark, small_dir), "doc_id", "token_ids", "lossless"
    )
    assert encoded_rows == [
        (doc_id, library_ids(text), True) for doc_id, text, *_ in output_rows
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, tmp_path, name, stage, rows
):
    pq.write_table(
        with_conflicting_columns(documents(spark, rows)).toArrow(),
        tmp_path / "documents.parquet",
    )
    docs = read_table(spark, str(tmp_path))
    stage(spark, docs, small_dir).write.parquet(str(tmp_path / "result"))
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.isEmpty() == (not rows)
    assert (
        values(result_df, "lossless") == [True] * len(rows)
        if name == "bpe"
        else result_df.dtypes == docs.dtypes
    )
