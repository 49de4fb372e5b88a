"""Blocks of about equal row counts along an order, however unevenly it is filled."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def block_cuts(df: DataFrame, order: str | Column, rows: int = BLOCK_ROWS) -> list[float]:
    """Values of ``order`` that cut ``df`` into blocks of about ``rows`` rows; one number for each
    block comes to the driver. ``order`` is a whole number below 2**53 or a timestamp; equal
    values stay together."""
    value = _number(df, order)
    count = df.agg(F.count(value)).first()[0]
    blocks = math.ceil(count / rows)
    if blocks < 2:
        return []
    shares = [i / blocks for i in range(1, blocks)]
    cuts = df.agg(F.percentile_approx(value, shares, 100 * blocks)).first()[0]
    return sorted({float(x) for x in cuts})


def with_block(df: DataFrame, order: str | Column, cuts: list[float], name: str = "_blk") -> DataFrame:
    """Adds the number of each row's block; it never falls as ``order`` rises. Nulls come last."""
    df = df.withColumn("_at", _number(df, order).cast("double"))
    if not cuts:
        return df.withColumn(name, F.lit(0)).drop("_at")
    ends = [-math.inf, *cuts, math.inf]
    dealt = Bucketizer(splits=ends, inputCol="_at", outputCol=name, handleInvalid="keep").transform(df)
    return dealt.withColumn(name, F.coalesce(F.col(name), F.lit(len(ends))).cast("int")).drop("_at")


def _number(df: DataFrame, order: str | Column) -> Column:
    column = F.col(order) if isinstance(order, str) else order
    is_time = df.select(column.alias("x")).dtypes[0][1].startswith("timestamp")
    return F.unix_micros(column) if is_time else column
