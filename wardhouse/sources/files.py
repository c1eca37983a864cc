"""Helpers for directories and small control files on any Hadoop file system available to the session."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# By default, file streams ignore files over a week older than the newest, which could drop a late-arriving delivery.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def resolve(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = resolve(spark, uri)
    return fs.exists(path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = resolve(spark, uri)
    return fs.getContentSummary(path).getLength()


def list_partition_values(
    spark: SparkSession, table_dir: str, column: str
) -> list[str]:
    """List a table's partition values from its ``<column>=<value>`` directories."""
    fs, pattern = resolve(spark, join(table_dir, f"{column}=*"))
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(pattern)
    ]


def is_input(df: DataFrame, directory: str) -> bool:
    """Return whether any of the DataFrame's input files are under a directory."""
    fs, path = resolve(df.sparkSession, directory)
    prefix = fs.makeQualified(path).toUri().toString() + "/"
    # Concatenate on the JVM, since fetching a million paths one by one over Py4J would take minutes.
    input_paths = getattr(
        df.sparkSession._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(df._jdf.inputFiles())
    return prefix.replace(":///", ":/") in input_paths.replace(":///", ":/")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a working directory. Use only on directories that the caller created."""
    fs, path = resolve(spark, directory)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def make_folder(spark: SparkSession, uri: str) -> None:
    fs, path = resolve(spark, uri)
    fs.mkdirs(path)


def read_text(spark: SparkSession, uri: str) -> str:
    fs, path = resolve(spark, uri)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    write_bytes(spark, uri, text.encode())


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    fs, path = resolve(spark, uri)
    with closing(fs.create(path, True)) as stream:
        stream.write(content)
