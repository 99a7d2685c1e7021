"""Executor-side file I/O for any filesystem supported by both Spark and PyArrow."""

import io
import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outfall.sources import files

# Pickle these functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 16


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return arrow_fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return arrow_fs.LocalFileSystem(), path


def open_file(path: str) -> io.BufferedReader:
    """Open a file as a buffered binary stream, decompressing it if its name ends in ``.gz``."""
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_stream(fs_path), _BUFFER_BYTES)


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes starting at ``offset``. Raise ``EOFError`` if the file is too short."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        if len(data := file.read_at(length, offset)) < length:
            raise EOFError(f"{path} ends before byte {offset + length}.")
    return data


def list_folder(path: str) -> list[arrow_fs.FileInfo]:
    """List a directory non-recursively, including hidden and empty files."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.get_file_info(arrow_fs.FileSelector(fs_path))


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write via a temporary file and rename, so a failed or retried task leaves no partial file at ``path``."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create a job's output directory and return the fully qualified path that tasks need.

    If the directory is not empty, raise ``FileExistsError`` and leave it unchanged.
    """
    if files.glob_exists(spark, f"{path}/*"):
        raise FileExistsError(f"{path} is not empty.")
    files.make_folder(spark, path)
    return files.qualified_path(spark, path)


def list_files(spark: SparkSession, root_dir: str, pattern: str) -> DataFrame:
    """Recursively list each matching file's ``path`` and ``name`` relative to ``root_dir``, partitioned by size."""
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(root_dir)
    )
    absolute_path = F.regexp_replace("path", r"\A[^:/]+:(?://[^/]*)?", "")
    root_length = len(files.absolute_path(spark, root_dir).rstrip("/"))
    return files_df.select(
        "path", F.substr(absolute_path, F.lit(root_length + 2)).alias("name")
    )
