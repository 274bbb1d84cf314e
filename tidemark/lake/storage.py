"""File-system steps of the lake writer: existence checks and atomic renames.

Uses the Hadoop ``FileSystem`` of the session, so the same code works on
HDFS and local disk.  A folder is published by renaming a staging folder in
one step, which needs a file system with atomic rename (HDFS, local disk).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as the catalog shows it."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def publish(spark: SparkSession, staging: str, final: str) -> bool:
    """Rename ``staging`` to ``final`` unless ``final`` exists; True when published."""
    fs, src = _fs_and_path(spark, staging)
    _, dst = _fs_and_path(spark, final)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")
    return True


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small UTF-8 text file."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (overwriting), e.g. a pointer to the current base."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
