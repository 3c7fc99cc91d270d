"""Helpers for small files, such as schemas and manifests, on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def file_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified path."""
    file_system, directory = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(directory)
    return file_system.makeQualified(directory).toString()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.exists(source):
        raise FileNotFoundError(f"there is no file {path}")
    with closing(file_system.open(source)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a file atomically via a staging file. Raise ``FileExistsError`` if it exists."""
    if file_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system, staging_file = _resolve_hadoop_path(spark, staging_path)
    with closing(file_system.create(staging_file, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)
    reveal(spark, staging_path, path)


def reveal(spark: SparkSession, staging_path: str, path: str) -> None:
    """Publish a staged file or directory by renaming it to its final path."""
    file_system, source = _resolve_hadoop_path(spark, staging_path)
    _, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"{path} already exists")
