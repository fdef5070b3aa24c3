"""File system operations that DataFrame readers and writers do not cover.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

StoreError = Py4JJavaError


def join(folder: str, *names: object) -> str:
    return "/".join([folder.rstrip("/"), *map(str, names)])


def as_glob(path: str) -> str:
    """Return a glob that matches exactly ``path``. A file stream accepts a single file only as a glob."""
    folder, separator, name = re.sub(
        r"([*?\[\]{}\\])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{folder}{separator}{{{name}}}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_last_modified_time(spark: SparkSession, folder: str) -> float | None:
    """Return the latest modification time of a directory's entries, or None if it is empty or missing.

    The time is in epoch seconds, according to the file system's clock.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    try:
        return max(
            (
                status.getModificationTime() / 1000
                for status in fs.listStatus(hadoop_path)
            ),
            default=None,
        )
    except StoreError:
        if fs.exists(hadoop_path):
            raise
        return None


def extent(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's recursive file count and total size in bytes, or ``(0, 0)`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
    except StoreError as error:
        if (
            "FileNotFound" not in error.java_exception.getClass().getName()
            and fs.exists(hadoop_path)
        ):
            raise
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small new text file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, path)
    if not fs.rename(source_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"could not move {path} to {destination}")


def move_content(spark: SparkSession, folder: str, destination: str) -> None:
    """Move the non-hidden entries of ``folder`` into ``destination``, merging directories with the same name."""
    for name in list_names(spark, folder):
        if not name.startswith(("_", ".")):
            move_fn = move_content if exists(spark, join(destination, name)) else move
            move_fn(spark, join(folder, name), join(destination, name))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
