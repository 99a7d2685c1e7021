"""Versioned outputs that are fully rebuilt on each run, such as features, models and reports.

Each run writes the next ``version=<n>`` directory; earlier versions are immutable. A version is committed only once
its metadata file is fully written, so readers are unaffected by in-progress or failed runs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from outfall.sources import files
from outfall.sources.readers import NoInputError

_METADATA_FILE = "_version.json"


class Version(NamedTuple):
    """Directory and metadata of a committed version."""

    folder: str
    description: dict


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(version_dir.rpartition("=")[2])
        for version_dir in files.glob_paths(spark, f"{path}/version=*")
    ]


@contextmanager
def new_version(
    spark: SparkSession, path: str, description: dict | None = None
) -> Iterator[str]:
    """Yield the next version's directory. On success, commit it with the contents of ``description`` at block exit."""
    version_dir = (
        f"{path}/version={max(_list_version_numbers(spark, path), default=0) + 1}"
    )
    files.make_folder(spark, version_dir)
    yield version_dir
    files.write_json(spark, f"{version_dir}/{_METADATA_FILE}", description or {})


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version under ``path``, or ``None`` if there is none."""
    for number in sorted(_list_version_numbers(spark, path), reverse=True):
        version_dir = f"{path}/version={number}"
        description = files.read_json(spark, f"{version_dir}/{_METADATA_FILE}")
        if description is not None:
            return Version(version_dir, description)
    return None


def require_latest_version(
    spark: SparkSession, path: str, artifact_name: str
) -> Version:
    """Return the latest committed version under ``path``, or raise ``NoInputError`` naming the missing artifact."""
    if version := find_latest_version(spark, path):
        return version
    raise NoInputError(f"No {artifact_name} in {path}")
