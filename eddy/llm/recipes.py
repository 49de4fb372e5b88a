"""Exact duplicates by content-defined chunks.

A text is cut where its own bytes say so, and every chunk is known by a digest. Once the bytes
behind each digest have been compared, a digest stands for one content only, and two texts are
equal exactly when their ordered lists of digests are. So each distinct chunk moves once, to be
verified; grouping and joining move the short lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty
from eddy.sources.tables import table

CHUNK_BYTES = 8192
_SLICE = 1 << 22
_WINDOW = 16
_HELD = 1 << 25
_BYTE_HASHES = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def _breaks(data: bytes, average: int) -> np.ndarray:
    """Ends of the 16-byte windows whose rolling hash falls below ``1 / average``."""
    found = []
    for start in range(0, len(data), _SLICE):
        lead = min(start, _WINDOW - 1)
        h = _BYTE_HASHES[np.frombuffer(data, np.uint8, min(_SLICE, len(data) - start) + lead,
                                       start - lead)]
        for shift in (1, 2, 4, 8):  # each step doubles the window
            h[shift:] += h[:-shift] << np.uint32(shift)
        found.append(np.flatnonzero(h[lead:] < (1 << 32) // average) + start + 1)
    return np.concatenate(found)


def chunk_ends(data: bytes, average: int = CHUNK_BYTES) -> list[int]:
    """Where the chunks of ``data`` end; none is longer than four times the average."""
    least, most, size = average // 4, average * 4, len(data)
    ends, start = [], 0
    breaks = _breaks(data, average) if size > least else None
    while size - start > least:
        at = int(np.searchsorted(breaks, start + least))
        start = min(int(breaks[at]) if at < len(breaks) else size, start + most, size)
        ends.append(start)
    return ends if start == size and ends else [*ends, size]


def _chunks(text: bytes, average: int) -> Iterator[memoryview]:
    start, view = 0, memoryview(text)
    for end in chunk_ends(text, average):
        yield view[start:end]
        start = end


def _normalised(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py().lower()  # of bytes, only A-Z change


def _recipes(rows: DataFrame, digest: Callable[[memoryview], bytes], average: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            lists, hashes = [], []
            for text in _normalised(batch):
                lists.append(b"".join(map(digest, _chunks(text, average))))
                hashes.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lists, pa.binary()), pa.array(hashes, pa.string())],
                ["id", "recipe", "text_sha256"])

    kind = dict(rows.dtypes)["id"]
    return (rows.mapInArrow(cut, f"id {kind}, recipe binary, text_sha256 string")
            .withColumn("row", F.monotonically_increasing_id()))


def _clashes(rows: DataFrame, digest: Callable[[memoryview], bytes], average: int) -> DataFrame:
    """Digests that stand for more than one content."""
    def cut(batches):
        known, held = {}, 0
        for batch in batches:
            fresh, size = [], 0
            for text in _normalised(batch):
                for chunk in _chunks(text, average):
                    name = digest(chunk)
                    if known.get(name) == chunk:
                        continue
                    if held > _HELD:
                        known, held = {}, 0
                    known[name] = content = bytes(chunk)
                    held += len(content) + 200
                    size += len(content)
                    fresh.append((name, content))
                    if size > _SLICE:
                        yield _pairs(fresh)
                        fresh, size = [], 0
            if fresh:
                yield _pairs(fresh)

    return (rows.select("text").mapInArrow(cut, "digest binary, chunk binary").groupBy("digest")
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high"))


def _pairs(chunks: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*chunks)],
                                      ["digest", "chunk"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     average: int = CHUNK_BYTES,
                     digest: Callable[[memoryview, int], bytes] = xxhash.xxh3_128_digest
                     ) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; a null text is empty. Of
    each group the row with the largest id stays; of rows that share that id, exactly one. Rows
    without an id stay only where the whole group has none, and ``keep_id`` is null then. Other
    columns are ignored and an empty table gives no rows. ``digest(chunk, seed)`` names a
    chunk; should two contents get one name, all chunks are named anew with the next seed.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    for seed in count():
        def name(chunk, seed=seed):
            return digest(chunk, seed)
        if _clashes(rows, name, average).isEmpty():
            break
    recipes = staged(_recipes(rows, name, average), "recipes")
    groups = staged(recipes.groupBy("recipe").agg(F.max(F.struct("id", "row")).alias("keep"),
                                                  F.count("*").alias("group_size")), "texts")
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(table(spark, base, "documents"))
