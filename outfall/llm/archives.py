"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC archives as DataFrames.

The conversion reads the ARC files twice. The first pass shuffles only digests, to find each payload's original. The
second streams every ARC file into one WARC file, so no payload is ever shuffled.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outfall.llm.archive_formats import (
    arc_records,
    digest,
    split_response,
    build_warc_record,
    warc_records,
)
from outfall.llm.arrays import SLICE_BYTES
from outfall.operators.joins import lookup_join
from outfall.sources.task_files import (
    create_output_folder,
    list_files,
    new_file,
    open_file,
)
from outfall.workspace import materialize

_CAPTURE_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, url string, date string, "
    "captured_at timestamp, content_type string, http_header string, payload_bytes long, payload_digest string, "
    "truncated boolean"
)
_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, url string, date string, refers_to string, "
    "http_header string, payload_bytes long, payload_digest string, intact boolean"
)
_REPORT_SCHEMA = (
    "archive string, records long, revisits long, truncated long, skipped_bytes long"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _scan_archives(
    archives: DataFrame,
    parse: Callable[[BinaryIO, str], Iterator[dict]],
    schema_ddl: str,
    with_payload: bool,
) -> DataFrame:
    """Stream each archive through ``parse``, emitting Arrow batches of bounded byte size."""
    schema = StructType.fromDDL(schema_ddl + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with open_file(archive["path"]) as stream:
                for row in parse(stream, archive["name"]):
                    rows.append(row)
                    if (
                        batch_bytes := batch_bytes + row["payload_bytes"] + 1024
                    ) >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives.mapInArrow(scan_partition, schema)


def _parse_arc_rows(stream: BinaryIO, archive: str) -> Iterator[dict]:
    for capture in arc_records(stream, archive):
        derived = {
            name: getattr(capture, name)
            for name in ("record_id", "record_type", "date", "payload_digest")
        }
        derived |= {
            "http_header": capture.http_header.decode("latin-1"),
            "payload_bytes": len(capture.payload),
        }
        yield vars(capture) | derived


def _parse_warc_rows(stream: BinaryIO, archive: str) -> Iterator[dict]:
    for fields, block in warc_records(stream, archive):
        is_http = fields.get("content-type", "").startswith("application/http")
        header, payload = split_response(block) if is_http else (b"", block)
        digests = {"warc-block-digest": digest(block)}
        if fields.get("warc-type") != "revisit":
            digests["warc-payload-digest"] = digest(payload)
        yield {
            "archive": archive,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "http_header": header.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": (fields | digests).get("warc-payload-digest"),
            "intact": all(
                fields[name] == digests[name]
                for name in digests
                if fields.get(name, "").startswith("sha256:")
            ),
            "payload": payload,
        }


def _list_arc_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder, "*.{arc,arc.gz}")


def read_arc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the plain or GZIP ARC files under a folder, one row per record, with its WARC record ID and type."""
    return _scan_archives(
        _list_arc_files(spark, folder), _parse_arc_rows, _CAPTURE_SCHEMA, with_payload
    )


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the plain or GZIP WARC files under a folder, one row per record.

    ``payload_digest`` is computed from the bytes read, except for revisits, which have no payload and keep their
    declared digest. ``intact`` is false if a declared SHA-256 digest does not match the computed one.
    """
    return _scan_archives(
        list_files(spark, folder, "*.{warc,warc.gz}"),
        _parse_warc_rows,
        _RECORD_SCHEMA,
        with_payload,
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to (null for other records)."""
    records = materialize(records)
    originals = records.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = records.where("refers_to IS NOT NULL").join(
        originals, "refers_to", "left"
    )
    return records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _find_revisits(
    captures: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    """Return the ``archive``, ``offset`` and ``original`` of each response with a duplicate payload."""
    eligible = captures.where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_bytes)
        & ~F.col("truncated")
    )
    sort_key = F.struct(
        precedence.isNull(),
        precedence.alias("precedence"),
        "archive",
        "offset",
        "record_id",
        "url",
        "date",
    )
    responses = materialize(
        eligible.select("payload_digest", sort_key.alias("capture"))
    )
    originals = responses.groupBy("payload_digest").agg(
        F.min("capture").alias("first"), F.count("*").alias("copies")
    )
    matched = lookup_join(
        responses, originals.where("copies > 1"), ["payload_digest"], "inner"
    )
    duplicates = matched.where("capture.record_id != first.record_id")
    return duplicates.select(
        "capture.archive",
        "capture.offset",
        F.struct("first.record_id", "first.url", "first.date").alias("original"),
    )


def _convert_file(plan: pa.Table, target: str, gzip_level: int) -> pa.Table:
    """Stream one ARC file into a WARC file. Compressed output has one GZIP member per record."""
    archive = plan["archive"][0].as_py()
    originals = dict(
        zip(plan["offset"].to_pylist(), plan["original"].to_pylist(), strict=True)
    )
    report = {
        "archive": archive,
        "records": 0,
        "revisits": 0,
        "truncated": 0,
        "skipped_bytes": 0,
    }
    warc_name = re.sub(r"\.arc(\.gz)?\Z", r".warc\1", archive)
    with open_file(plan["path"][0].as_py()) as source, new_file(
        f"{target}/{warc_name}"
    ) as sink:
        for capture in arc_records(source, archive):
            record = build_warc_record(capture, originals.get(capture.offset))
            sink.write(
                zlib.compress(record, gzip_level, _GZIP_WBITS)
                if warc_name.endswith(".gz")
                else record
            )
            report["records"] += 1
            report["revisits"] += capture.offset in originals
            report["truncated"] += capture.truncated
            report["skipped_bytes"] += capture.skipped
    return pa.Table.from_pylist([report])


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: str = "captured_at",
    min_revisit_bytes: int = 100,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert every ARC file under ``source`` to a WARC file in the new folder ``target``, preserving compression.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest
    ``precedence`` (a SQL expression over the columns of :func:`read_arc`) keeps its payload and the rest become
    revisit records. Nulls sort last, and ties are broken by archive and offset. Empty and very large payloads are
    converted normally, incomplete records are marked as truncated, and a source without archives produces no WARC
    files. An invalid ARC file or a corrupt GZIP stream raises an error.

    Returns the counts of ``records``, ``revisits``, ``truncated`` records and unparseable ``skipped_bytes`` per
    ``archive``. This report is written last, to ``_report`` in the target.
    """
    archives = _list_arc_files(spark, source).withColumnRenamed("name", "archive")
    target = create_output_folder(spark, target)
    revisits = _find_revisits(
        read_arc(spark, source, with_payload=False),
        F.expr(precedence),
        min_revisit_bytes,
    )
    # There are few rows but each file is expensive, so set the partition count to stop AQE coalescing to one task.
    plans = (
        archives.join(revisits, "archive", "left")
        .repartition(max(archives.count(), 1), "path")
        .groupBy("path")
    )
    report = plans.applyInArrow(
        lambda plan: _convert_file(plan, target, gzip_level), _REPORT_SCHEMA
    )
    report.write.parquet(f"{target}/_report")
    return spark.read.schema(_REPORT_SCHEMA).parquet(f"{target}/_report/*.parquet")
