"""Helpers for small control files on any Hadoop file system configured in Spark."""

from __future__ import annotations

import logging
import os
from contextlib import closing
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# File systems where rename is atomic and fails if the destination exists.
ATOMIC_RENAME_SCHEMES = ("hdfs", "viewfs", "abfs", "abfss")
# Rename overwrites on some file systems, so serialize file creation across this process's threads.
_CREATE_LOCK = Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(path)


def read_text(spark: SparkSession, path: str) -> str:
    require_exists(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    target_uri = fs.makeQualified(hadoop_path).toUri()
    if target_uri.getScheme() == "file":
        # A local rename overwrites, whereas a hard link fails if another process created the file.
        try:
            os.link(fs.makeQualified(temp_path).toUri().getPath(), target_uri.getPath())
        finally:
            fs.delete(temp_path, False)
        return
    if target_uri.getScheme() not in ATOMIC_RENAME_SCHEMES:
        logger.warning(
            "%s: two applications that create this file at once can both succeed", path
        )
    with _CREATE_LOCK:
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
