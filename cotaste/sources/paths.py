"""Path utilities and validation for any Hadoop file system."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from itertools import combinations, product

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cotaste.errors import PathError


def join_path(path: str, *parts: str) -> str:
    """Append `parts` to `path`, which may be a URI."""
    return posixpath.join(path, *parts)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def validate_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise `PathError` if an input is missing, or if an output overlaps an input or another output.

    Outputs are fully overwritten, so an overlap would destroy data. Inputs may be glob patterns.
    """
    if not all([*inputs, *outputs]):
        raise PathError("every input and output needs a path")
    sources = [
        _normalize_path(spark, match)
        for path in inputs
        for match in _glob_paths(spark, path)
    ]
    targets = [_normalize_path(spark, path) for path in outputs]
    for target, other in [*product(targets, sources), *combinations(targets, 2)]:
        if target.startswith(other) or other.startswith(target):
            raise PathError(f"output {target} overlaps {other}")


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        raise PathError(f"input {pattern} does not exist")
    return [status.getPath().toString() for status in statuses]


def _normalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI for `path` with a trailing slash, resolving local symbolic links."""
    uri = resolve_hadoop_path(spark, path)[1].toUri()
    uri_path = uri.getPath()
    if uri.getScheme() == "file":
        uri_path = posixpath.realpath(uri_path)
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri_path.rstrip('/')}/"
