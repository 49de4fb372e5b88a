"""Redeliveries dropped from a stream, with state that need not grow for ever."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def each_once(rows: DataFrame, keys: list[str], time: str, delay: str | None = None) -> DataFrame:
    """``rows`` without redelivered copies, which are equal in ``keys`` and in ``time``.

    A stream remembers every row, since a copy may come at any time. Where rows come no more than
    ``delay`` behind the newest ``time``, say so: older ones are then forgotten. Spark drops rows
    that come later still, first deliveries too, and counts them in the query's progress.
    """
    if delay is None or not rows.isStreaming:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(time, delay).dropDuplicates([*keys, time])


def each_reading_once(readings: DataFrame, delay: str | None = None) -> DataFrame:
    """Readings, told apart by ``seq``, with their time as ``ts_ms``."""
    timed = readings.withColumn("_event", F.timestamp_millis("ts_ms"))
    return each_once(timed, ["seq"], "_event", delay).drop("_event")
