"""Utilities for listing folders and managing small control files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_first_file(spark: SparkSession, path: str) -> str | None:
    """Return the first data file found, relative to ``path``, without listing every file.

    Return an empty string if ``path`` is itself a file, or None if there are no data files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    file_iter = fs.listFiles(hadoop_path, True)
    root_length = len(absolute_path(spark, path))
    while file_iter.hasNext():
        relative_path = file_iter.next().getPath().toUri().getPath()[root_length:]
        if "/_" not in relative_path and "/." not in relative_path:
            return relative_path
    return None


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves the same way in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source`` into ``target``, preserving relative paths. Idempotent; never overwrites."""
    fs, source_path = _get_fs_and_path(spark, source)

    def move_recursively(source_dir, target_dir) -> None:
        for status in fs.listStatus(source_dir):
            target_path = target_dir.suffix("/" + status.getPath().getName())
            if not fs.exists(target_path):
                if not fs.rename(status.getPath(), target_path):
                    raise OSError(f"Could not move {status.getPath()} to {target_path}")
            elif status.isDirectory():
                move_recursively(status.getPath(), target_path)

    move_recursively(source_path, _get_fs_and_path(spark, target)[1])


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it is missing or malformed (e.g. after an interrupted write)."""
    try:
        return json.loads(read_text(spark, path) or "")
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2))


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named staging folder under ``parent`` and yield its name.

    The folder is deleted on success and retained for recovery on failure.
    """
    name = uuid.uuid4().hex
    fs, staging_path = _get_fs_and_path(spark, f"{parent}/{name}")
    fs.mkdirs(staging_path)
    yield name
    fs.delete(staging_path, True)
