"""Helpers for marker files and paths on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _open(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, path = _open(spark, location)
    file_system.createNewFile(path)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. No-op if it already exists."""
    file_system, path = _open(spark, folder)
    if not file_system.exists(path) and file_system.mkdirs(path):
        file_system.deleteOnExit(path)


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory exists and is not empty."""
    file_system, path = _open(spark, folder)
    return file_system.exists(path) and file_system.listStatusIterator(path).hasNext()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a directory's sorted entry names, or a file's own name; empty if the path is missing."""
    file_system, path = _open(spark, location)
    return _sorted_names(
        file_system.listStatus(path) if file_system.exists(path) else None
    )


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of files that match a glob pattern relative to ``folder``."""
    escaped_folder = _GLOB_CHARACTER.sub(r"\\\g<0>", folder)
    file_system, path = _open(spark, f"{escaped_folder}/{pattern}")
    return _sorted_names(file_system.globStatus(path))


def _sorted_names(statuses) -> list[str]:
    return sorted(status.getPath().getName() for status in statuses or ())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without ``.`` or repeated slashes."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toString()
