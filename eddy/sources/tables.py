"""Loader for the Parquet tables a job reads, in batch or as a replayable file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table stored as ``<base>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream.

    The file source records the files it has read in the query checkpoint, so a restarted
    query continues where it stopped and never reads a file twice. The schema is taken from
    the batch table, since a stream must declare its schema up front.
    """
    base = base.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(table(spark, base, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        # A single-file table: stream the folder, restricted to that one file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
