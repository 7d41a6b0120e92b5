"""Versioned output directories, for replacing an output without overwriting it.

Each write goes to a new numbered directory and becomes visible only once its commit file exists::

    <folder>/v00000007/part-*.parquet
    <folder>/v00000007/_commit.json

Readers use the latest committed version. They never see a partial write, a failed run leaves the
previous version current, and no job deletes the output of an earlier run.
"""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

from atalaya import filesystem

_VERSION_DIGITS = 8
_COMMIT_FILE = "_commit.json"


def list_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the version names in a folder, committed or not, newest first."""
    return filesystem.list_names_descending(
        spark, f"{folder}/v{'[0-9]' * _VERSION_DIGITS}"
    )


def get_next_version(spark: SparkSession, folder: str) -> str:
    """Return the name of the next version."""
    latest_version = next(list_versions(spark, folder), "v0")
    return f"v{int(latest_version[1:]) + 1:0{_VERSION_DIGITS}d}"


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the latest committed version, or None if there is none."""
    for version in list_versions(spark, folder):
        if filesystem.is_file(spark, f"{folder}/{version}/{_COMMIT_FILE}"):
            return version
    return None


def commit_version(spark: SparkSession, path: str, **metadata) -> None:
    """Commit a fully written version, along with the metadata needed to read it."""
    filesystem.create_text_file(spark, f"{path}/{_COMMIT_FILE}", json.dumps(metadata))


def read_commit_metadata(spark: SparkSession, path: str) -> dict:
    """Read the metadata stored in a version's commit file."""
    return json.loads(filesystem.read_text(spark, f"{path}/{_COMMIT_FILE}"))


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path to write the next version to."""
    return f"{folder}/{get_next_version(spark, folder)}"


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    version = get_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been committed in {folder}")
    return f"{folder}/{version}"
