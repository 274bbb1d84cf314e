"""Files that tasks write to and read from the cluster's shared folder.

A path is a URI of any store that Arrow knows (``file:``, ``hdfs:``, ``s3:``).
A task gives each file a name of its own, so an attempt that is lost or
repeated never touches the file of another; only files named by rows that
Spark committed are ever read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from tidemark.session import fresh_dir


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def new_file(folder: str, suffix: str) -> str:
    """An unused file name in ``folder``, which is made if missing."""
    store, path = _at(folder)
    store.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_write(uri: str):
    """A stream that writes a new file."""
    store, path = _at(uri)
    return store.open_output_stream(path, compression=None)


def open_read(uri: str):
    """A seekable file; reading it takes only the bytes asked for."""
    store, path = _at(uri)
    return store.open_input_file(path)


def local_path(uri: str) -> str | None:
    """The path to map into memory if the file lies on a mounted file system."""
    store, path = _at(uri)
    return path if isinstance(store, fs.LocalFileSystem) else None


#: Spark's setting to remove an execution's shuffle files once it ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder once and read from there.

    It cuts the lineage for loops, survives lost executors, and unlike a checkpoint it
    gives the next plan the true size of the table.  The shuffle files behind ``rows`` go
    once the table is complete, so a loop needs no more disk than its largest step.
    """
    spark = rows.sparkSession
    folder, before = fresh_dir(spark, name), spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        rows.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(rows.schema).parquet(folder)
