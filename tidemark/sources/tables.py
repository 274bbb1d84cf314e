"""Locating and reading the landed tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Replayable streaming read of one landed table.

    The file source records which files each micro-batch consumed in the
    query's checkpoint, so a restarted query neither skips nor repeats input.
    A table that is a folder of part files is watched for new ones; else the
    folder is watched for files named like the table.
    Options such as ``maxFilesPerTrigger`` pass through.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        folder = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(folder)
