"""Network stream sources: Kafka topics and TCP sockets.

Kafka needs the Spark Kafka connector on the classpath. The offsets of a Kafka stream live
in the query checkpoint, so a checkpoint location is required to resume after a restart.
A socket source cannot be replayed and suits tests and demos only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, servers: str, topics: list[str], start: str = "latest",
               decode: Callable[[Column], Column] | None = None, **options: str) -> DataFrame:
    """Message values of ``topics`` with their partition, offset and broker time.

    ``start`` applies only when the checkpoint holds no offsets. ``decode`` turns the
    binary value into columns; by default the value is read as UTF-8 text.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    value = decode(F.col("value")) if decode else F.col("value").cast("string")
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), value.alias("value"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines (column ``value``) from a TCP socket."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
