"""DuckDB equivalents of the queries in :mod:`outfall.llm.queries` that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY normalized) AS keep_id,
       count(*) OVER (PARTITION BY normalized) AS group_size,
       row_number() OVER (PARTITION BY normalized ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normalized) AS text_sha256
FROM texts"""
