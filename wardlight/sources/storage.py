"""Small-file I/O and versioned output folders on any Hadoop-compatible file system.

Jobs never overwrite earlier output. Each run writes a new timestamped version inside the output folder
and marks it complete as its last step; readers use the latest complete version. A rerun therefore replaces
all of a job's outputs atomically, and a partial run is never visible to readers.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from wardlight.errors import MissingInputError

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{6})-\d{8}T\d{6}Z")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    if not exists(spark, path):
        raise MissingInputError(f"input not found: {path}")
    return path


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, raising if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, allow_pickle=False, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(read_bytes(spark, path)), allow_pickle=False))


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_bytes(spark, f"{folder}/{_COMPLETE_MARKER}", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETE_MARKER}")


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    candidates = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("v*Z")
    )
    names = (status.getPath().getName() for status in candidates)
    return sorted(name for name in names if _VERSION_NAME_PATTERN.fullmatch(name))


def list_complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of an output folder's complete versions, oldest first."""
    paths = (f"{folder}/{name}" for name in _list_version_names(spark, folder))
    return [path for path in paths if is_complete(spark, path)]


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest complete version of an output folder, or ``path`` itself if it is not versioned."""
    names = _list_version_names(spark, require_path(spark, path))
    if not names:
        return path
    for name in reversed(names):
        if is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    raise MissingInputError(f"no run has finished writing {path}")


@contextmanager
def publish(spark: SparkSession, folder: str, resume: bool = False) -> Iterator[str]:
    """Yield the path of a new version of ``folder`` and mark it complete if the block exits without error.

    With ``resume``, reuse the latest version instead if it is incomplete.
    """
    names = _list_version_names(spark, folder)
    if resume and names and not is_complete(spark, f"{folder}/{names[-1]}"):
        version_path = f"{folder}/{names[-1]}"
    else:
        version_number = (
            int(_VERSION_NAME_PATTERN.fullmatch(names[-1])[1]) + 1 if names else 1
        )
        version_path = (
            f"{folder}/v{version_number:06d}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
        )
    yield version_path
    mark_complete(spark, version_path)
