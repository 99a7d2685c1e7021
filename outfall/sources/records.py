"""Read JSON and CSV record files by column name, and write them so that values round-trip losslessly."""

import uuid
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Supported formats, keyed by name and by media type.
FORMATS = {"json": "json", "application/json": "json", "csv": "csv", "text/csv": "csv"}

# RFC 4180 quoting. Null is an unquoted empty field, and an empty string is a quoted one.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads nullValue as null even when it is quoted, so use a random string that will not occur in the data.
# Unquoted empty fields are null regardless of nullValue.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": uuid.uuid4().hex,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def resolve_record_format(name: str) -> str:
    """Resolve a format name or media type to ``json`` or ``csv``. Raise ``ValueError`` if it is unsupported."""
    if name not in FORMATS:
        raise ValueError(
            f"Unsupported record format {name!r}; use one of {', '.join(FORMATS)}"
        )
    return FORMATS[name]


def read_records(
    spark: SparkSession,
    path: str,
    format_name: str,
    column_types: Mapping[str, str],
    schema: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, or JSON files containing an array of records or one record per line.

    Columns in ``column_types`` are cast to the given type, with invalid values becoming null. Others pass through.
    Passing ``schema`` avoids the extra scans for JSON schema inference, but each array or record must then be on a
    single line.
    """
    if resolve_record_format(format_name) == "csv":
        df = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    elif schema:
        df = spark.read.json(path, schema, mode="FAILFAST")
    else:
        df = _read_json(spark, path)
    return df.withColumns(
        {
            name: F.col(name).try_cast(column_types[name])
            for name in df.columns
            if name in column_types
        }
    )


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.json(path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    if _CORRUPT_RECORD_COLUMN in df.columns:
        # At least one line is not valid JSON on its own, so retry in multiline mode.
        df = spark.read.json(path, multiLine=True, mode="FAILFAST")
    return df


def write_records(df: DataFrame, path: str, format_name: str) -> None:
    """Write ``df`` to a new folder at ``path`` as CSV with a header or as JSON Lines."""
    if resolve_record_format(format_name) == "csv":
        df.write.options(**_CSV_OPTIONS).csv(path)
    else:
        df.write.json(path, ignoreNullFields=False)


def write_json_arrays(
    df: DataFrame, path: str, target_file_bytes: int = 64 << 20
) -> None:
    """Write ``df`` to a new folder at ``path``, with one JSON array of about ``target_file_bytes`` per file."""

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in chain(filter(len, batches), [None]):
            if batch is not None:
                chunks.append(
                    pc.binary_join(
                        pa.ListArray.from_arrays([0, len(batch)], batch.column(0)), ","
                    )[0].as_py()
                )
            if chunks and (batch is None or sum(map(len, chunks)) >= target_file_bytes):
                yield pa.record_batch({"value": [f"[{','.join(chunks)}]"]})
                chunks = []

    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    json_df.mapInArrow(build_json_arrays, "value string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
