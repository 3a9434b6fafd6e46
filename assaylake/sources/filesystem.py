"""Hadoop FileSystem helpers for operations that Spark's reader and writer do not provide."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`, which may be a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the direct children of `folder`, or an empty set if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def first_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first file or folder that matches a glob, or None."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[0].getPath().getName() if matches else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below `path`, or 0 if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def unique_path(prefix: str) -> str:
    """Return a unique path by appending a random UUID to `prefix`."""
    return f"{prefix}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder to `new_path`, which must not exist. Atomic on HDFS and local disks."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, new_hadoop_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the JVM exits. Raises if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@dataclass(frozen=True)
class StepJournal:
    """Tracks a job's completed steps as empty marker folders, so each is recorded atomically."""

    spark: SparkSession
    folder: str

    def add(self, step: object) -> None:
        """Mark a step as complete."""
        make_folder(self.spark, f"{self.folder}/{step}")

    def __contains__(self, step: object) -> bool:
        return exists(self.spark, f"{self.folder}/{step}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
