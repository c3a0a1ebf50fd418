"""Hadoop FileSystem utilities for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or [] if it does not exist."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _resolve_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path))
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def count_glob_matches(spark: SparkSession, path: str, pattern: str) -> int:
    """Count the entries at ``path`` that match a glob, including empty files that Spark skips."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def make_dirs(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a randomly named subfolder that Hadoop deletes when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary subfolder of ``parent`` and delete it when the context exits."""
    temp_dir = make_temp_dir(spark, parent, "temporary")
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_fs_and_path(spark, source)
    _, target_path = _resolve_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
