"""File and literal sources: text lines, headerless CSV, JSON lines, Parquet, rows, ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row (column ``value``) per line of a file or folder, in batch or as a stream of
    new files."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV; every column is a string, named by position."""
    df = spark.read.option("header", "false").option("inferSchema", "false").csv(path)
    return df.toDF(*names)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred (one extra pass) unless declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Literal records, for small lookup inputs such as parameters."""
    return spark.createDataFrame(rows, schema)


def number_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """The half-open range [start, end) in a column ``id``, generated on the executors."""
    return spark.range(start, end)
