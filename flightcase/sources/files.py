"""File and path utilities for any file system available through the session's Hadoop config.

These helpers handle only metadata; row data is always read and written by executors.
"""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the text after the path in Hadoop's FileStatus.toString() output.
_FILE_STATUS_PATTERN = re.compile(r"; isDirectory=(?:true|false; length=(\d+))")


@dataclass(frozen=True, order=True)
class File:
    """File metadata: fully qualified path, encoded URI, and size in bytes."""

    path: str
    uri: str
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(jvm_path)
    )


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    jvm = spark._jvm
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return None
    matches = filesystem.listStatus(
        jvm_path, jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    scala_seq = jvm.scala.Predef.genericWrapArray(matches)
    statuses = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(scala_seq)
    return (
        jvm.java.util.Collections.max(statuses).getPath().getName() if matches else None
    )


def list_files(spark: SparkSession, path: str, recursive: bool = False) -> list[File]:
    """List a single file or all files in a folder, including hidden files, sorted by path."""
    filesystem, jvm_path = hadoop_path(spark, path)
    if not filesystem.exists(jvm_path):
        raise FileNotFoundError(f"There is no file or folder at {path}.")
    # Fetch statuses in bulk: one Py4J call per file would take minutes on a large delivery.
    statuses = filesystem.listStatus(jvm_path)
    children = java_array_to_strings(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    files = []
    for child, status in zip(
        children, java_array_to_strings(spark, statuses), strict=True
    ):
        size = _FILE_STATUS_PATTERN.match(status.partition(f"path={child}")[2])[1]
        if size is not None:
            files.append(File(child, _to_uri(spark, child), int(size)))
        elif recursive:
            files += list_files(spark, child, recursive)
    return sorted(files)


def java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, fetching all elements in one call."""
    return (
        spark._jvm.scala.Predef.genericWrapArray(array)
        .mkString("\0")
        .split("\0")[: len(array)]
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file atomically."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    filesystem, jvm_path = hadoop_path(spark, temp_path)
    with closing(filesystem.create(jvm_path)) as stream:
        stream.write(content.encode())
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to the target path. A file overwrites any existing target file."""
    filesystem, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if filesystem.exists(target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        context.rename(source_path, target_path, options)
        return
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_uri(spark: SparkSession, path: str) -> str:
    needs_encoding = re.search(r"[^A-Za-z0-9/:._=-]", path)
    return hadoop_path(spark, path)[1].toUri().toString() if needs_encoding else path
