"""File utilities for any Hadoop-compatible file system that the cluster can access."""

from __future__ import annotations

import re
import time

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: object) -> str:
    """Append path components to a folder path."""
    return "/".join([str(folder).rstrip("/"), *map(str, parts)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the immediate subfolders that have a ``_SUCCESS`` marker."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(folder))
    fs, marker_glob = resolve_hadoop_path(
        spark, join_path(escaped_folder, "*", SUCCESS_MARKER)
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or []
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's immediate children, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def backdate_files(spark: SparkSession, folder: str, age_seconds: int) -> int:
    """Set the modification time of a folder's Parquet files to ``age_seconds`` ago and return the file count."""
    file_names = [
        name for name in list_folder(spark, folder) if name.endswith(".parquet")
    ]
    for name in file_names:
        fs, hadoop_path = resolve_hadoop_path(spark, join_path(folder, name))
        fs.setTimes(hadoop_path, int(1000 * (time.time() - age_seconds)), -1)
    return len(file_names)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a data file at or under the path is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count} files, {digest}"


def read_leading_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, or of one data file under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no table at {path}")
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        file_path = statuses.next().getPath()
        if not file_path.getName().startswith(("_", ".")):
            return _read(fs, file_path, num_bytes)
    raise FileNotFoundError(f"There are no data files in {path}")


def contains_path(spark: SparkSession, parent: str, child: str) -> bool:
    """Return whether ``child`` is the same path as ``parent`` or is nested under it."""
    parent_uri, child_uri = (
        join_path(fs.makeQualified(hadoop_path).toString(), "")
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, parent),
            resolve_hadoop_path(spark, child),
        )
    )
    return child_uri.startswith(parent_uri)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return _read(fs, hadoop_path, fs.getFileStatus(hadoop_path).getLen()).decode()


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read(fs, hadoop_path, num_bytes: int) -> bytes:
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()
