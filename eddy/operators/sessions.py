"""Gap-based sessions per key in one block-wise pass.

Rows are cut into time blocks of about equal size. Inside a (key, block) window a row opens a session
when it comes more than ``gap`` after the previous row; only the first row of a block
needs to know the last time of the earlier blocks. A small per-(key, block) table
(first time, last time, sessions opened inside) gets those values with two prefix
windows, is joined back, and numbers every session. No task ever holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.blocks import block_cuts, with_block
from eddy.operators.running import keyed_blocks
from eddy.operators.sizing import tasks_for


def gap_sessions(df: DataFrame, keys: list[str], time: str, gap: int | float, block_rows: int,
                 aggs: list[Column], tiebreak: list[str] | None = None,
                 distinct_on: list[str] | None = None) -> DataFrame:
    """One row per session of each key: ``keys``, ``session_first`` and ``session_last``
    (the first and last ``time`` value) and ``aggs``. A row more than ``gap`` after the
    previous one (in ``time`` order) opens a session; one exactly ``gap`` later joins it."""
    order = [time, *(tiebreak or [])]
    dealt = with_block(df, time, block_cuts(df, time, block_rows))
    d, part = keyed_blocks(dealt, keys, F.col("_blk"))
    tasks = tasks_for(df)
    d = d.repartition(tasks, *part)
    if distinct_on:
        d = d.dropDuplicates([*part, *distinct_on])
    w = Window.partitionBy(*part).orderBy(*order)
    prev = F.lag(time).over(w)
    d = d.withColumn("_open", F.when(prev.isNotNull() & (F.col(time) - prev > gap), 1).otherwise(0))
    d = d.withColumn("_opened", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    blocks = d.groupBy(*part).agg(F.min(time).alias("_first"), F.max(time).alias("_last"),
                                  F.sum("_open").alias("_inside"))
    pw = Window.partitionBy(*part[:-1]).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior_last", F.max("_last").over(pw))
    blocks = blocks.withColumn("_opens_first", F.when(
        F.col("_prior_last").isNull() | (F.col("_first") - F.col("_prior_last") > gap), 1).otherwise(0))
    blocks = blocks.withColumn("_prior_sessions", F.coalesce(
        F.sum(F.col("_opens_first") + F.col("_inside")).over(pw), F.lit(0)))
    prior = blocks.select(*part, "_opens_first", "_prior_sessions")
    joined = d.join(prior.repartition(tasks, *part), part, "left")
    numbered = joined.withColumn(
        "_session", F.col("_prior_sessions") + F.col("_opens_first") + F.col("_opened"))
    return numbered.groupBy(*keys, "_session").agg(
        F.min(time).alias("session_first"), F.max(time).alias("session_last"), *aggs).drop("_session")
