"""Read folders of plain or GZIP CSV files whose column order varies by file.

Spark's CSV reader matches columns across files by position, so each file is parsed with Arrow inside a task.
"""

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.sources.columns import require_columns
from outfall.sources.schemas import to_ddl
from outfall.sources.task_files import list_files, open_file

SUFFIXES = (".csv", ".csv.gz")

# Arrow read block size, which is also the maximum line length.
_BLOCK_BYTES = 8 << 20


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``source_file`` name of each CSV file under a folder."""
    return list_files(spark, folder, f"*{{{','.join(SUFFIXES)}}}").withColumnRenamed(
        "name", "source_file"
    )


def read_csv_files(
    files_df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    source_name: str,
) -> DataFrame:
    """Read ``columns`` from the listed files as strings, adding each row's ``source_file``.

    Unquoted empty fields are null and quoted ones are empty strings. A missing ``required`` column raises an error
    naming the file and the column. Other missing columns are filled with null, and extra columns are ignored.
    """

    def parse_header(stream) -> list[str]:
        return next(csv.reader([stream.readline().decode("utf-8-sig")]))

    @F.arrow_udf("array<string>")
    def read_headers(paths: pa.Array) -> pa.Array:
        def read_file_header(path: str) -> list[str]:
            with open_file(path) as stream:
                return parse_header(stream)

        return pa.array(map(read_file_header, paths.to_pylist()), pa.list_(pa.string()))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
        convert_options = arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=columns,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        )
        for file in (file for batch in batches for file in batch.to_pylist()):
            with open_file(file["path"]) as stream:
                read_options = arrow_csv.ReadOptions(
                    use_threads=False,
                    block_size=_BLOCK_BYTES,
                    column_names=parse_header(stream),
                )
                if stream.peek(1):
                    for csv_batch in arrow_csv.open_csv(
                        stream, read_options, parse_options, convert_options
                    ):
                        yield csv_batch.append_column(
                            "source_file",
                            pa.repeat(file["source_file"], len(csv_batch)),
                        )

    any_missing = (F.size("header") > 0) & (
        F.size(F.array_except(F.lit(list(required)), "header")) > 0
    )
    for path, header in (
        files_df.select("path", read_headers("path").alias("header"))
        .filter(any_missing)
        .orderBy("path")
        .take(1)
    ):
        require_columns(header, required, f"{source_name} in {path}")
    return files_df.mapInArrow(
        parse_files, to_ddl(dict.fromkeys([*columns, "source_file"], "string"))
    )
