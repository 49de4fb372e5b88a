"""Range joins: points matched to inclusive [lo, hi] ranges.

Spark plans an inequality join as a nested loop (facts x ranges). Here each range is cut
into bins, the point's bin becomes an equi-join key, and the exact ``lo <= point <= hi``
test runs on the few candidates of that bin. Inner joins use one bin width for each size of
range that occurs, so a range has at most two bins however much the sizes differ, and a point
is looked up once per width. Left joins, which must keep one row per point, use the mean range
width for all. No candidate is ever dropped.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.blocks import block_cuts, with_block
from eddy.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small

_BIN, _SIZE = "_range_bin", "_range_size"
_NODES = "array<struct<level: int, node: int>>"


@dataclass(frozen=True)
class RangeStats:
    ranges: int
    bin_width: int
    sizes: tuple[int, ...] = ()


def _whole(value: str | Column) -> Column:
    return F.floor(value).cast("bigint")


def _size(lo: str, hi: str) -> Column:
    """An even number of bits that the offsets within a range fit in."""
    bits = F.length(F.bin(_whole(hi) - _whole(lo)))
    return bits + bits % 2


def _sized_join(points: DataFrame, ranges: DataFrame, point: Column, lo: str, hi: str,
                sizes: tuple[int, ...], small: bool) -> DataFrame:
    """The inner range join with one bin width per size of range."""
    first, last = (F.call_function("shiftright", _whole(x), F.col(_SIZE)) for x in (lo, hi))
    binned = ranges.withColumn(_SIZE, _size(lo, hi)).withColumn(
        _BIN, F.explode(F.sequence(first, last)))
    places = F.array(*(F.struct(F.lit(n).alias("size"), F.shiftright(_whole(point), n).alias("bin"))
                       for n in sizes or (0,)))
    keyed = points.withColumn("_range_place", F.explode(places))
    place = keyed["_range_place"]
    return keyed.join(F.broadcast(binned) if small else binned,
                      (place["size"] == binned[_SIZE]) & (place["bin"] == binned[_BIN])
                      & point.between(binned[lo], binned[hi])).drop("_range_place", _SIZE, _BIN)


def range_stats(ranges: DataFrame, lo: str, hi: str) -> RangeStats:
    """Row count and bin width of the valid ranges (one small aggregate job)."""
    row = ranges.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((F.col(hi) - F.col(lo) + 1).cast("double")).alias("w"),
                     F.collect_set(_size(lo, hi)).alias("sizes")).first()
    n = int(row["n"] or 0)
    width = max(1, int(math.ceil((row["w"] or 0.0) / n))) if n else 1
    return RangeStats(n, width, tuple(sorted(row["sizes"])))


def valid_ranges(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """Ranges that can hold a point: both bounds present and lo <= hi."""
    return ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))


def _binned(ranges: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    return ranges.withColumn(
        _BIN, F.explode(F.sequence(F.floor(F.col(lo) / width), F.floor(F.col(hi) / width))))


def range_join(points: DataFrame, ranges: DataFrame, point: str | Column, lo: str, hi: str,
               how: str = "inner", method: str = "binned",
               broadcast_max_rows: int = BROADCAST_MAX_ROWS,
               stats: RangeStats | None = None) -> DataFrame:
    """Join every point to every range with ``lo <= point <= hi``.

    ``how`` is "inner" (a point inside two ranges gives two rows, a point inside none
    vanishes) or "left" (an unmatched point keeps one row with null range columns).
    ``method`` "plain" keeps Spark's nested-loop plan, for comparison. The range side is
    broadcast only when its binned row count is proven small; otherwise both sides
    shuffle on the bin and adaptive skew handling splits a hot bin.
    """
    point_col = F.col(point) if isinstance(point, str) else point
    ranges = valid_ranges(ranges, lo, hi)
    if method == "plain":
        return points.join(broadcast_if_small(ranges, broadcast_max_rows),
                           point_col.between(F.col(lo), F.col(hi)), how)
    stats = stats or range_stats(ranges, lo, hi)
    if how == "inner":
        return _sized_join(points, ranges, point_col, lo, hi, stats.sizes,
                           2 * stats.ranges <= broadcast_max_rows)
    binned = _binned(ranges, lo, hi, stats.bin_width)
    # each range spans at most width_i / bin + 2 bins; the sum is at most 3 * ranges
    if 3 * stats.ranges <= broadcast_max_rows:
        binned = F.broadcast(binned)
    keyed = points.withColumn(_BIN, F.floor(point_col / stats.bin_width))
    cond = (keyed[_BIN] == binned[_BIN]) & point_col.between(binned[lo], binned[hi])
    return keyed.join(binned, cond, how).drop(keyed[_BIN]).drop(binned[_BIN])


def _inner_nodes(first: Column, last: Column, levels: int) -> Column:
    """The blocks from ``first`` to ``last`` as few nodes of a binary tree over all blocks."""
    def step(acc: Column, level: Column) -> Column:
        a, b = acc["a"], acc["b"]
        own = F.when(a <= b, F.array_distinct(F.filter(F.array(
            F.when(a % 2 == 1, F.struct(level.alias("level"), a.alias("node"))),
            F.when(b % 2 == 0, F.struct(level.alias("level"), b.alias("node")))),
            lambda x: x.isNotNull()))).otherwise(F.array().cast(_NODES))
        return F.struct(F.shiftright(a + a % 2, 1).alias("a"), F.shiftright(b - 1 + b % 2, 1).alias("b"),
                        F.concat(acc["nodes"], own).alias("nodes"))

    start = F.struct(first.cast("int").alias("a"), last.cast("int").alias("b"),
                     F.array().cast(_NODES).alias("nodes"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), start, step, lambda acc: acc["nodes"])


def _sweep(rows: pa.Table) -> pa.Table:
    """Cuts the ranges of one block into stretches that keep the range of least priority."""
    rows = rows.sort_by([("_lo", "ascending"), ("_rank", "ascending")])
    lows, highs, ranks = (rows.column(c).to_pylist() for c in ("_lo", "_hi", "_rank"))
    bounds = sorted({*lows, *(h + 1 for h in highs)})
    open_ranges, new, found = [], 0, []
    for start, end in zip(bounds, bounds[1:]):
        while new < len(lows) and lows[new] == start:
            heapq.heappush(open_ranges, (ranks[new], new))
            new += 1
        while open_ranges and highs[open_ranges[0][1]] < start:
            heapq.heappop(open_ranges)
        if open_ranges:
            best = open_ranges[0][1]
            if found and found[-1][2] == best and found[-1][1] == start - 1:
                found[-1][1] = end - 1
            else:
                found.append([start, end - 1, best])
    firsts, lasts, best = zip(*found)
    kept = rows.take(pa.array(best)).drop_columns(["_block", "_lo", "_hi", "_rank"])
    return kept.add_column(0, "_seg_lo", pa.array(firsts, pa.int64())).add_column(
        1, "_seg_hi", pa.array(lasts, pa.int64()))


def first_match_segments(ranges: DataFrame, lo: str, hi: str, priority: str, payload: list[str],
                         block_rows: int = 50_000) -> DataFrame:
    """Cut overlapping ranges of whole numbers into disjoint segments that keep the range with the
    lowest ``priority`` (a number, never null): ``_seg_lo``, ``_seg_hi``, ``priority`` and
    ``payload``.

    The numbers are cut into blocks where equally many ranges begin, and each block is swept on
    its own. A range takes part in its first and last block. For the blocks between, only the
    best of all ranges that cover a block counts; it is found on a binary tree of blocks, where
    even the widest range has few nodes.
    """
    ranges = valid_ranges(ranges, lo, hi).select(
        _whole(lo).alias("_lo"), _whole(hi).alias("_hi"), F.col(priority).alias("_rank"), priority, *payload)
    cuts = block_cuts(ranges, "_lo", block_rows)
    edges = [int(c) for c in cuts]  # a block holds the numbers from its edge on
    dealt = with_block(with_block(ranges, "_lo", cuts, "_first"), "_hi", cuts, "_last")
    names = ["_lo", "_hi", "_rank", priority, *payload]

    def within(rows: DataFrame, block: Column) -> DataFrame:
        """``rows`` in ``block``, cut to its edges."""
        start, end = F.get(F.array(*map(F.lit, edges)), block - 1), F.get(F.array(*map(F.lit, edges)), block)
        low = F.greatest("_lo", start.cast("long")) if edges else F.col("_lo")
        high = F.least("_hi", end.cast("long") - 1) if edges else F.col("_hi")
        return rows.select(block.alias("_block"), low.alias("_lo"), high.alias("_hi"), *names[2:])

    parts = within(dealt.withColumn("_b", F.explode(F.array_distinct(F.array("_first", "_last")))), F.col("_b"))
    if len(cuts) > 1:
        levels = len(cuts).bit_length()
        best = F.min_by(F.struct(*names), F.col("_rank")).alias("_r")
        nodes = (dealt.where("_last - _first > 1")
                 .withColumn("_n", F.explode(_inner_nodes(F.col("_first") + 1, F.col("_last") - 1, levels)))
                 .groupBy("_n.level", "_n.node").agg(best))
        blocks = ranges.sparkSession.range(len(cuts) + 1).select(
            F.col("id").cast("int").alias("_b"), F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
        over = (blocks.withColumn("node", F.call_function("shiftright", "_b", "level"))
                .join(nodes, ["level", "node"]).groupBy("_b").agg(F.min_by("_r", "_r._rank").alias("_r")))
        parts = parts.unionByName(within(over.select("_b", "_r.*"), F.col("_b")))
    kinds = dict(ranges.dtypes)
    schema = "_seg_lo long, _seg_hi long, " + ", ".join(f"`{c}` {kinds[c]}" for c in names[3:])
    return parts.groupBy("_block").applyInArrow(_sweep, schema)


def range_lookup(points: DataFrame, ranges: DataFrame, point: str | Column, lo: str, hi: str,
                 priority: str, payload: list[str], on_miss: str = "null",
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach to each point the payload of the first matching range by ``priority``.

    Unlike :func:`range_join` a point yields exactly one row, and repeated points survive
    without a row id because overlaps are resolved on the range side. ``on_miss`` is
    "null" (keep the point with null payload), "drop", or "error" (fail the job).
    """
    segments = first_match_segments(ranges, lo, hi, priority, payload)
    how = "inner" if on_miss == "drop" else "left"
    out = range_join(points, segments, point, "_seg_lo", "_seg_hi", how=how,
                     broadcast_max_rows=broadcast_max_rows)
    out = out.withColumn("_matched", F.col("_seg_lo").isNotNull()).drop("_seg_lo", "_seg_hi")
    if on_miss == "error":
        out = out.where(F.coalesce(
            F.when(~F.col("_matched"), F.raise_error(F.lit("no range holds the point")))
            .otherwise(F.lit(True)).cast("boolean"), F.lit(True)))
    return out
