"""Shards of nearly equal bytes whose documents are alike, by a k-d tree over metadata.

Each node of the tree is split along its widest dimension, where its bytes are halved. The
halving point is found exactly, digit by digit: aggregates give the bytes under each value of
the next digits, so no node's rows are ever sorted or gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty
from eddy.sources.tables import table

# A position has 20 bits of the dimension's value and 43 that tell equal values apart.
_VALUE_BITS, _DIGIT_BITS, _DIGITS = 20, 21, 3
SLOT_ROWS = 100_000


def category(name: str) -> Column:
    """A dimension for names: equal names lie together, in no particular order."""
    return F.coalesce(F.pmod(F.xxhash64(name), F.lit(1 << _VALUE_BITS)), F.lit(0)).cast("double")


def _positions(rows: DataFrame, count: int) -> DataFrame:
    """Scales the dimensions ``m0``, ``m1``... to whole numbers of 20 bits."""
    ends = rows.agg(*(f(f"m{i}") for i in range(count) for f in (F.min, F.max))).first()
    top = (1 << _VALUE_BITS) - 1
    scaled = []
    for i in range(count):
        low, high = ends[2 * i], ends[2 * i + 1]
        flat = low is None or not high > low
        part = F.lit(0.0) if flat else (F.col(f"m{i}") - low) / (high - low) * top
        scaled.append(F.coalesce(part, F.lit(0.0)).cast("long"))
    return rows.select("id", "size", "text_crc32", F.array(*scaled).alias("at"),
                       F.shiftrightunsigned(F.xxhash64("id", "text_crc32"), 21).alias("tie"),
                       F.lit(0).alias("shard"))


def _split(rows: DataFrame, leaves: dict[int, int]) -> tuple[DataFrame, dict[int, int]]:
    """One level of the tree. ``leaves`` tells how many shards each open node still becomes;
    nodes are named by their first shard."""
    spark = rows.sparkSession
    count = len(rows.first()["at"])
    widths = [F.max(F.col("at")[i]) - F.min(F.col("at")[i]) for i in range(count)]
    stats = rows.groupBy("shard").agg(F.sum("size").alias("bytes"), F.array(*widths).alias("w"))
    plan = []
    for r in stats.collect():  # a row per shard at most
        if leaves.get(r["shard"], 1) > 1:
            n = leaves[r["shard"]]
            plan.append((r["shard"], r["w"].index(max(r["w"])), r["bytes"] * (n // 2) / n, 0))
    leaves = {s: n if s in {p[0] for p in plan} else 1 for s, n in leaves.items()}
    if not plan:
        return rows, leaves
    kind = "shard int, axis int, goal double, prefix long"
    for digit in reversed(range(_DIGITS)):
        cuts = spark.createDataFrame(plan, kind)
        key = (F.shiftleft(F.col("at")[F.col("axis")], 43) + F.col("tie"))
        placed = rows.join(F.broadcast(cuts), "shard").withColumn("key", key)
        own = placed.where(F.shiftright("key", _DIGIT_BITS * (digit + 1)) == F.col("prefix"))
        sums = (own.groupBy("shard", "goal", F.shiftright("key", _DIGIT_BITS * digit).alias("part"))
                .agg(F.sum("size").alias("bytes")))
        before = F.sum("bytes").over(Window.partitionBy("shard").orderBy("part")) - F.col("bytes")
        # The part in which the goal lies; of the last digit, the one that ends nearest to it.
        reach = F.col("before") + (F.col("bytes") / 2 if digit == 0 else F.lit(0))
        found = (sums.withColumn("before", before).where(reach <= F.col("goal"))
                 .groupBy("shard").agg(F.max(F.struct("part", "before")).alias("cut")).collect())
        cut = {r["shard"]: r["cut"] for r in found}
        plan = [(s, axis, goal - cut[s]["before"], cut[s]["part"]) if s in cut
                else (s, axis, goal, (prefix << _DIGIT_BITS) - (digit == 0))
                for s, axis, goal, prefix in plan]
    cuts = spark.createDataFrame(plan, kind).withColumn(
        "half", F.element_at(F.create_map(*(F.lit(x) for s, *_ in plan
                                            for x in (s, leaves[s] // 2))), F.col("shard")))
    key = F.shiftleft(F.col("at")[F.col("axis")], 43) + F.col("tie")
    moved = rows.join(F.broadcast(cuts), "shard", "left").select(
        "id", "size", "text_crc32", "at", "tie",
        F.when(key > F.col("prefix"), F.col("shard") + F.col("half"))
        .otherwise(F.col("shard")).cast("int").alias("shard"))
    for s, *_ in plan:
        n = leaves.pop(s)
        leaves |= {s: n // 2, s + n // 2: n - n // 2}
    return staged(moved, "shard-level"), leaves


def _slots(rows: DataFrame, shards: int) -> DataFrame:
    """Numbers each shard's rows from 0 without gaps, in parts that are numbered apart."""
    parts = max(1, math.ceil(rows.count() / shards / SLOT_ROWS))
    rows = rows.withColumn("part", F.pmod("tie", F.lit(parts)))
    sizes = rows.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "id"))
    return (rows.withColumn("number", number)
            .join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"])
            .withColumn("slot", F.col("before") + F.col("number") - 1))


def kd_tree_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int | None = None,
                   target_bytes: int | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` per row of ``docs``.

    Give the number of shards, or the bytes a shard should have. ``size`` is the text's bytes
    plus one; shards differ by about the size of a document. ``dimensions`` are numeric
    columns or ``category(...)`` of names. Null texts are empty; equal rows go to the same
    shard, each with a slot of its own; nulls and NaN in a dimension count as its least value.
    An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        *(F.nanvl(c.cast("double"), F.lit(None).cast("double")).alias(f"m{i}")
          for i, c in enumerate(dimensions.values())))
    rows = staged(_positions(staged(rows, "shard-metadata"), len(dimensions)), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0]
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    leaves = {0: shards}
    while total and max(leaves.values()) > 1:
        rows, leaves = _split(rows, leaves)
    return _slots(rows, shards).select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                                       "slot")


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes the documents as Parquet, one folder per shard; ids must tell rows apart."""
    (docs.join(placed.select(id_col, "shard"), id_col).repartition("shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """All documents in shards of nearly equal bytes, alike in source, language and length."""
    docs = table(spark, base, "documents")
    placed = kd_tree_shards(docs, {"source": category("source"), "lang": category("lang"),
                                   "length": F.log2(F.octet_length("text") + F.lit(1))}, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
