"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark creates this file in the output directory when a write commits.
SUCCESS_MARKER = "_SUCCESS"
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(base: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *segments])


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the success marker of a committed write."""
    return exists(spark, join_path(directory, SUCCESS_MARKER))


def glob_paths(spark: SparkSession, pattern: str) -> set[str]:
    """Return the full paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if statuses is None:
        return set()
    # Concatenate the paths in the JVM to avoid several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths)
    return set(path_seq.mkString("\n").splitlines())


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class ManagedDirectory:
    """A uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._spark = spark
        self.path = join_path(parent_dir, uuid.uuid4().hex)

    def remove(self) -> None:
        """Delete the success marker, then the directory, so a partial delete never looks committed."""
        for path in (join_path(self.path, SUCCESS_MARKER), self.path):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
