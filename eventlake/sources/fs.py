"""Small file-system actions on lake folders, through Hadoop's FileSystem.

The same calls work on a local disk, HDFS or an object store, so jobs that move
or inspect folders behave alike on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder; the target's parent is created first."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (such as a checkpoint it started)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a log of file names."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_lines(spark: SparkSession, path: str, count: int) -> list[str]:
    """The first lines of a text file that may be long."""
    fs, p = _fs_and_path(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = [reader.readLine() for _ in range(count)]
        return [line for line in lines if line]
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; an error if there is one at ``path``."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def path_of(spark: SparkSession, path: str) -> str:
    """A path without its scheme and host, from the root of its file system."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def uri_of(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries in ``folder``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]
