"""Near-duplicates by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks. Two fingerprints within ``max_bits`` bits agree on all but
``max_bits`` blocks, so they meet under some choice of the agreeing blocks. Small meetings
are compared pair by pair. In crowded ones, where a group of near copies would make all its
pairs, fingerprints are linked through the values halfway between them instead, which finds
the same components in time linear in the crowd.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty
from eddy.llm.components import connected_components
from eddy.sources.tables import table

SEED = 42
_VOTE_ROWS = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: each bit is the majority over its word shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - shingle + 1].tolist()
    hashes = np.fromiter((digest(joined[i:j], SEED)
                          for i, j in zip(starts, ends[shingle - 1:].tolist())),
                         np.dtype("<u8"), len(starts))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _VOTE_ROWS):
        part = hashes[at:at + _VOTE_ROWS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint is a signed 64-bit number."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def compute(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    return rows.mapInArrow(compute, f"id {dict(rows.dtypes)['id']}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _close_pairs(nodes: DataFrame, max_bits: int, blocks: int, crowd: int) -> DataFrame:
    """Edges that connect all ``(fingerprint, node)`` rows within ``max_bits`` bits."""
    edge = [64 * i // blocks for i in range(blocks + 1)]
    part_masks = [sum(((1 << edge[i + 1]) - (1 << edge[i])) for i in chosen)
                  for chosen in combinations(range(blocks), blocks - max_bits)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("part"),
                                        F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))
                                        .alias("key")) for i, m in enumerate(part_masks))))
    keyed = nodes.select(keys.alias("k"), "fingerprint", "node").select("k.*", "fingerprint", "node")
    meetings = keyed.groupBy("part", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = staged(keyed.join(meetings, ["part", "key"]), "fingerprint-blocks")

    few = met.where(F.col("size") <= crowd)
    left, right = few.alias("a"), few.alias("b")
    pairs = left.join(right, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
                      & (F.col("a.node") < F.col("b.node"))
                      & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
                         <= max_bits)).select("a.node", F.col("b.node").alias("other"))

    def halfway(mask: int) -> Column:
        free = [i for i in range(64) if not mask >> i & 1]
        flips = [sum(1 << i for i in bits) for r in range(max_bits // 2 + 1)
                 for bits in combinations(free, r)]
        return F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(_signed(f))) for f in flips))

    between = F.coalesce(*(F.when(F.col("part") == i, halfway(m))
                           for i, m in enumerate(part_masks)))
    # At most as many fingerprints as there are flips lie this near to one value.
    near = (met.where(F.col("size") > crowd).select("node", F.explode(between).alias("value"))
            .groupBy("value").agg(F.collect_set("node").alias("near")).where(F.size("near") > 1))
    through = near.select(F.array_min("near").alias("node"), F.explode("near").alias("other"))
    return pairs.union(through.where("node <> other")).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, max_bits: int = 2, blocks: int = 4,
                   crowd: int = 64) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id that a chain of fingerprints within ``max_bits`` bits
    (an even number, below ``blocks``) reaches. A null or empty text has fingerprint zero and
    is linked like any other. Rows that repeat an id share its component; a row with a null
    id takes the component of its fingerprint, null if no row with an id has one. Other
    columns are ignored.
    """
    if max_bits % 2 or max_bits >= blocks:
        raise ValueError("max_bits must be even and below the number of blocks")
    prints = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # Equal fingerprints are one node, named by their smallest id.
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    edges = _close_pairs(nodes.where("node is not null"), max_bits, blocks, crowd)
    groups = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def document_simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    groups = simhash_groups(table(spark, base, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
