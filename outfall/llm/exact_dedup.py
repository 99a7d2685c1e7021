"""Sort-based exact deduplication. Sorting makes equal texts adjacent, and they are then compared in full.

Rows are sorted by normalized text prefix, digest, full text and ``doc_id``. The range partitioning key omits the
full text to keep the sampled range bounds small. It includes ``doc_id``, so a heavily duplicated text is spread over
several partitions instead of causing skew. The first and last runs of equal texts in each partition are then matched
against those of the other partitions, again on the full text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outfall.llm.documents import attach_rows, doc_id, row_key, sanitized_text
from outfall.operators.joins import lookup_join
from outfall.workspace import materialize

_RANGE_KEY_BYTES = 24
_RUN_SCHEMA = "doc_id long, row_key long, digest binary, run long, leads boolean, border_text binary"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # The pattern skips single spaces, which need no replacement. This saves most of the work.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal texts in a sorted partition. Only the first and last runs retain their text."""
    base_run_id = run_id = TaskContext.get().partitionId() << 40
    buffered_row = None
    for batch in filter(len, batches):
        texts = batch["text"]
        is_run_start = np.ones(len(batch), bool)
        is_run_start[0] = (
            buffered_row is None or texts[0] != buffered_row["border_text"][0]
        )
        is_run_start[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_interior = np.ones(len(batch), bool)
        is_interior[0], is_interior[-1] = run_id != base_run_id, False
        run_ids = run_id + np.cumsum(is_run_start)
        columns = [
            run_ids,
            is_run_start,
            texts.take(pa.array(np.arange(len(batch)), mask=is_interior)),
        ]
        output_batch = pa.record_batch(
            [*batch.columns[:3], *columns],
            [*batch.column_names[:3], "run", "leads", "border_text"],
        )
        if buffered_row is not None:
            yield (
                buffered_row
                if run_id == base_run_id + 1
                else buffered_row.set_column(5, "border_text", pa.nulls(1, texts.type))
            )
        yield output_batch[:-1]
        buffered_row = output_batch[-1:]
        run_id = run_ids[-1]
    if buffered_row is not None:
        yield buffered_row


def _group_duplicates(docs_df: DataFrame, row_key_col: Column) -> DataFrame:
    normalized_df = docs_df.select(
        doc_id(),
        row_key_col.alias("row_key"),
        normalize_whitespace(sanitized_text()).cast("binary").alias("text"),
    )
    keyed_df = normalized_df.withColumns(
        {
            "start": F.substring("text", 1, _RANGE_KEY_BYTES),
            "digest": F.unhex(F.sha2("text", 256)),
        }
    )
    doc_id_order = F.asc_nulls_last("doc_id")
    members_df = materialize(
        keyed_df.repartitionByRange("start", "digest", doc_id_order)
        .sortWithinPartitions("start", "digest", "text", doc_id_order, "row_key")
        .select("doc_id", "row_key", "digest", "text")
        .mapInArrow(_assign_run_ids, _RUN_SCHEMA)
    )
    boundary_df = members_df.filter(F.col("border_text").isNotNull())
    first_run_id = F.min("run").over(Window.partitionBy("border_text"))
    run_mapping_df = boundary_df.select(
        "run", first_run_id.alias("first_run")
    ).distinct()
    members_df = members_df.join(run_mapping_df, "run", "left").withColumn(
        "group", F.coalesce("first_run", "run")
    )
    groups_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members_df, groups_df, ["group"], "inner").select(
        "doc_id",
        "row_key",
        "keep_id",
        "group_size",
        (F.col("leads") & (F.col("run") == F.col("group"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` for each row.

    Texts are compared after collapsing whitespace, and null is treated as empty. Exactly one row per group is marked
    ``kept``: the one with the smallest ``doc_id``, even if that row is duplicated. Null ids sort last. Texts are
    compared in full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    return _group_duplicates(docs_df, F.lit(0).cast("long")).drop("row_key")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks ``kept``, with all columns and the original text."""
    kept_df = (
        _group_duplicates(docs_df, row_key(docs_df))
        .filter("kept")
        .select("doc_id", "row_key")
    )
    return attach_rows(kept_df, docs_df).select("row.*")
