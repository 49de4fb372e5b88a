"""Running (cumulative) aggregates in a fixed order, split into blocks for scale.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task,
so a key holding a third of the data would run on one core. Here rows are also cut into
blocks along the order (``block`` must never decrease as the order rises, e.g. ``seq div
2^20``):

1. each (key, block) computes its local running values with a window; a block bounds the
   rows of one window partition;
2. a per-(key, block) total table, far smaller than the input, gets exclusive prefix
   values over the earlier blocks of the key;
3. the prefix is joined back on (key, block) and combined with the local value.

Supported kinds are those that merge associatively: ``sum``, ``count`` (non-null values),
``rows`` (row count), ``min``, ``max`` and ``first`` (the value at the earliest row, null
kept). ``frame="exclusive"`` gives the value over the rows strictly before each row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.sizing import tasks_for

SEQ_BLOCK = 1 << 20


@dataclass(frozen=True)
class Agg:
    name: str
    kind: str
    value: Column | str | None = None


def seq_block(order_col: str, size: int = SEQ_BLOCK) -> Column:
    """Blocks of ``size`` consecutive values of an integer order column."""
    return F.floor(F.col(order_col) / F.lit(size))


_LOCAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def _local(kind: str, v: Column) -> Column:
    if kind == "rows":
        return F.count(F.lit(1))
    if kind == "first":
        return F.first(v, ignorenulls=False)
    return _LOCAL[kind](v)


def _combine(kind: str, local: Column, prior: Column, has_prior: Column) -> Column:
    if kind in ("count", "rows"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & prior.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0)))
    if kind == "min":
        return F.least(local, prior)
    if kind == "max":
        return F.greatest(local, prior)
    if kind == "first":
        return F.when(has_prior, prior).otherwise(local)
    raise ValueError(f"unsupported running aggregate: {kind}")


def keyed_blocks(df: DataFrame, keys: list[str], block: Column) -> tuple[DataFrame, list[str]]:
    """Add the block and, with keys, one struct of them: structs compare equal when their
    null fields match, so grouping and joining on it are null-safe plain equalities and
    keep the hash partitioning of the block shuffle."""
    d = df.withColumn("_blk", block)
    if not keys:
        return d, ["_blk"]
    return d.withColumn("_key", F.struct(*[F.col(k) for k in keys])), ["_key", "_blk"]


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
            block: Column, frame: str = "inclusive",
            distinct_on: list[str] | None = None) -> DataFrame:
    """Add one column per :class:`Agg` holding its running value in ``order`` per ``keys``.

    ``order`` must be unique within a key. ``distinct_on`` drops exact redeliveries
    (rows equal on those columns) inside the same shuffle that groups the blocks.
    """
    d, part = keyed_blocks(df, keys, block)
    for i, a in enumerate(aggs):
        d = d.withColumn(f"_v{i}", F.lit(1) if a.value is None
                         else (F.col(a.value) if isinstance(a.value, str) else a.value))
    unshuffled, tasks = d, tasks_for(df)
    d = d.repartition(tasks, *part)
    if distinct_on:
        d = d.dropDuplicates([*part, *distinct_on])
    # block totals: without redeliveries to drop, a map-side partial aggregate of the
    # input, whose shuffle carries one row per (key, block) per task; with them, the
    # deduplicated shuffle the windows use
    source = d if distinct_on else unshuffled
    upper = Window.currentRow if frame == "inclusive" else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    for i, a in enumerate(aggs):
        d = d.withColumn(f"_l{i}", _local(a.kind, F.col(f"_v{i}")).over(w))

    order_key = F.struct(*[F.col(c) for c in order])
    totals = source.groupBy(*part).agg(*[
        (F.min_by(F.col(f"_v{i}"), order_key) if a.kind == "first"
         else _local(a.kind, F.col(f"_v{i}"))).alias(f"_t{i}")
        for i, a in enumerate(aggs)])
    pw = Window.partitionBy(*part[:-1]).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"sum": F.sum, "count": F.sum, "rows": F.sum, "min": F.min, "max": F.max}
    prior = totals.select(
        *part,
        (F.count(F.lit(1)).over(pw) > 0).alias("_has_prior"),
        *[(F.first(f"_t{i}", ignorenulls=False).over(pw) if a.kind == "first"
           else merge[a.kind](f"_t{i}").over(pw)).alias(f"_p{i}")
          for i, a in enumerate(aggs)])
    joined = d.join(prior.repartition(tasks, *part), part, "left")
    return joined.select(
        *df.columns,
        *[_combine(a.kind, F.col(f"_l{i}"), F.col(f"_p{i}"),
                   F.coalesce(F.col("_has_prior"), F.lit(False))).alias(a.name)
          for i, a in enumerate(aggs)])


def running_sum(df, keys, value, order, block, name="running_sum", **kw):
    """Cumulative sum of ``value`` per key in ``order`` (nulls skipped; all-null is null)."""
    return running(df, keys, order, [Agg(name, "sum", value)], block, **kw)


def running_max(df, keys, value, order, block, name="running_max", **kw):
    """Cumulative maximum of ``value`` per key in ``order``."""
    return running(df, keys, order, [Agg(name, "max", value)], block, **kw)


def running_min(df, keys, value, order, block, name="running_min", **kw):
    """Cumulative minimum of ``value`` per key in ``order``."""
    return running(df, keys, order, [Agg(name, "min", value)], block, **kw)


def running_avg(df, keys, value, order, block, name="running_avg", **kw):
    """Cumulative mean of the non-null values of ``value`` per key in ``order``."""
    out = running(df, keys, order, [Agg("_rs", "sum", value), Agg("_rc", "count", value)],
                  block, **kw)
    return out.withColumn(name, F.col("_rs") / F.col("_rc")).drop("_rs", "_rc")


def row_number_in_order(df, keys, order, block, name="row_no", **kw):
    """1-based position of each row in ``order`` within its key, computed block-wise."""
    return running(df, keys, order, [Agg(name, "rows")], block, **kw)


def count_windows(df: DataFrame, keys: list[str], order: list[str], size: int, block: Column,
                  aggs: list[Column], distinct_on: list[str] | None = None) -> DataFrame:
    """Consecutive groups of ``size`` rows per key in ``order``; an incomplete tail is dropped.

    The result has ``keys``, ``window_no`` (from 1), the first and last ``order[0]`` value
    and ``aggs`` evaluated over each full window.
    """
    numbered = row_number_in_order(df, keys, order, block, name="_rn", distinct_on=distinct_on)
    windowed = numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / size) + 1)
    o = order[0]
    out = windowed.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("_size"), F.min(o).alias(f"first_{o}"),
        F.max(o).alias(f"last_{o}"), *aggs)
    return out.where(F.col("_size") == size).drop("_size").withColumn(
        "window_no", F.col("window_no").cast("bigint"))


def running_concat(df: DataFrame, keys: list[str], value: str, order: list[str], block: Column,
                   sep: str = ",", name: str = "running_concat") -> DataFrame:
    """The values of each key so far joined by ``sep`` in ``order``, repeats kept.

    The output of a key grows with its history (quadratic in total), so use it for short
    histories; the final string alone is a grouped ``array_join`` over sorted values.
    Each (key, block) joins its own part; earlier blocks contribute their whole parts.
    """
    d, part = keyed_blocks(df, keys, block)
    tasks = tasks_for(df)
    d = d.repartition(tasks, *part)
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.array_join(F.collect_list(F.col(value)).over(w), sep))
    order_key = F.struct(*[F.col(c) for c in order])
    totals = d.groupBy(*part).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order_key.alias("o"), F.col(value).alias("v")))),
        lambda s: s["v"]), sep).alias("_whole"))
    pw = Window.partitionBy(*part[:-1]).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*part, F.array_join(F.collect_list("_whole").over(pw), sep).alias("_prior"),
                          F.count(F.lit(1)).over(pw).alias("_np"))
    joined = d.join(prior.repartition(tasks, *part), part, "left")
    return joined.select(*df.columns, F.when(F.coalesce("_np", F.lit(0)) > 0,
                                             F.concat_ws(sep, "_prior", "_local"))
                         .otherwise(F.col("_local")).alias(name))
