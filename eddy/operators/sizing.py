"""Sizes that plans depend on: whether to broadcast a table, and over how many tasks to spread it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; beyond it the join shuffles
# (and adaptive execution may still broadcast it from runtime statistics).
BROADCAST_MAX_ROWS = 2_000_000

# So many rows a task sorts and holds in hash tables without needing much memory.
TASK_ROWS = 1 << 18


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its row count is proven to be at most ``max_rows``.

    The count runs one small job over ``df`` unless the caller already knows it. Use this
    for dimension-like inputs only; the fact side of a join is never broadcast.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def tasks_for(df: DataFrame) -> int:
    """Over how many partitions to spread ``df`` so that each has about ``TASK_ROWS`` rows, but at
    least one for each core. The session's own number does not grow with the data."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))
