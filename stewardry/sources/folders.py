"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a directory path."""
    return "/".join((str(folder).rstrip("/"), *parts))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def build_names_glob(names: Iterable[str]) -> str:
    """Build a glob pattern that matches any of the given names."""
    return "{" + ",".join(names) + "}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match the glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()
