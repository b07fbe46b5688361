"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as the catalog records it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any entry in the directory matches a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, join_path(directory, pattern))
    return bool(file_system.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str, default: str | None = None) -> str:
    """Read a small text file. The file must exist unless ``default`` is given."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if default is not None and not file_system.exists(hadoop_path):
        return default
    with closing(file_system.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the Spark application exits."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
