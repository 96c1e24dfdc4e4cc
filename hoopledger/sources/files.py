"""File system operations not provided by Spark's readers and writers. They work on any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_and_file_count(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of ``folder``, including subdirectories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def read_text_or_empty(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so the catalog and writers resolve it to the same location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat ``path`` literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` to avoid collisions with other runs."""
    return f"{parent}/{prefix}_{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory under ``parent``. It is deleted on success and kept for recovery on failure."""
    temp_dir = unique_path(parent, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    yield temp_dir
    remove_scratch_folder(spark, temp_dir)


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this run. Never pass an externally supplied path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
