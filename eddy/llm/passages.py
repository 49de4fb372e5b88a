"""Removal of passages that an earlier document already has.

A repeated window is found in two steps. Anchors, shorter windows that start only at the
positions of a difference cover, tell which stretches of a text occur elsewhere at all: two
equal windows, wherever they start, have an anchor in common. Only windows around shared
anchors are then compared in full. Both steps work on blocks of documents: a block sends each
distinct key once, sorted and packed by bucket, and gets one bit per key back, so a passage in
a third of all documents costs one key per block and never a pair of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import in_blocks, pack, unpack
from eddy.sources.tables import table

BLOCK_BYTES = 12 << 20
# Difference covers by period: every difference modulo the period is one of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
_FACTOR = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_LAST = np.iinfo(np.int64).max


class _Numbers(dict):
    def __missing__(self, word):
        self[word] = number = len(self)
        return number


class _Block:
    """The words of a block's texts as hashes, in order of the ids."""

    def __init__(self, batch: pa.Table, window: int):
        batch = batch.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = batch.column("id")
        # A missing id counts as later than all others.
        self.order = self.ids.fill_null(_LAST).to_numpy()
        self.texts = batch.column("text").cast(pa.binary()).to_pylist()
        self.window = window
        self.period = max(p for p in COVERS if 2 * p <= window + 1)
        numbers, words = _Numbers(), []
        for text in self.texts:
            found = text.split()
            words.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
        self.sizes = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.sizes) - self.sizes
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, numbers)) or bytes(16), np.uint64)
        number = np.concatenate(words)
        self.hashes = [digests[0::2][number], digests[1::2][number]]
        self.doc = np.repeat(np.arange(len(words)), self.sizes)
        self.offset = np.arange(len(number)) - self.starts[self.doc]

    def keys(self, half: int, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each position on."""
        words, factor = self.hashes[half], _FACTOR[half]
        count = max(0, len(words) - size + 1)
        key = np.zeros(count, np.uint64)
        for k in range(size):
            key = key * factor + words[k:k + count]
        key ^= key >> np.uint64(29)
        return key * factor

    def whole(self, size: int) -> np.ndarray:
        """Positions from which ``size`` words lie in one text."""
        return np.flatnonzero(self.offset + size <= self.sizes[self.doc])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        size = self.window - self.period + 1
        at = self.whole(size)
        at = at[np.isin(self.offset[at] % self.period, COVERS[self.period])]
        return at, self.keys(0, size)[at]

    def windows(self, at: np.ndarray) -> np.ndarray:
        """96 bits per window, as a record of two numbers."""
        key = np.empty(len(at), [("high", np.uint64), ("low", np.uint32)])
        key["high"] = self.keys(0, self.window)[at]
        key["low"] = self.keys(1, self.window)[at] >> np.uint64(32)
        return key


def _runs(high: np.ndarray, low: np.ndarray | None = None) -> np.ndarray:
    """Where a new key starts in sorted keys."""
    new = np.ones(len(high), bool)
    new[1:] = high[1:] != high[:-1]
    if low is not None:
        new[1:] |= low[1:] != low[:-1]
    return new


def _by_bucket(high: np.ndarray, buckets: int):
    """Slices of sorted keys; a bucket is a range of keys, so slices keep the order."""
    bucket = (high >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), slice(edges[b], edges[b + 1])


def _bits(answers: pa.Table) -> np.ndarray:
    """The answered bits of a block in order of its keys."""
    answers = answers.sort_by("bucket")
    parts = [np.unpackbits(unpack(bits.as_py(), np.uint8), count=n.as_py())
             for bits, n in zip(answers.column("bits"), answers.column("n"))]
    return np.concatenate([np.empty(0, np.uint8), *parts]).astype(bool)


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id",
                             text_col: str = "text",
                             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id, n_words, n_removed, kept`` per row of ``docs``.

    Words lie between ASCII white space. A word goes if a window of ``window`` words covers
    it whose words also occur, in this order, in a document with a smaller id; ``kept`` is
    the rest, joined by single blanks. All windows are judged on the texts as they came in.
    The id is an integer. Rows that repeat an id do not count as earlier than each other; a
    null id is later than all others. Null and empty texts have no words.
    """
    rows, blocks = in_blocks(docs, id_col, text_col, block_bytes)
    rows = rows.withColumn("id", F.col("id").cast("long"))

    def ask_anchors(batch: pa.Table) -> pa.Table:
        block = _Block(batch, window)
        at, keys = block.anchors()
        order = np.lexsort([at, keys])
        keys, doc = keys[order], block.doc[at[order]]
        new = _runs(keys)
        first = np.flatnonzero(new)
        # Known here already: the anchor is in several of the block's texts.
        several = np.maximum.reduceat(doc, first) != doc[first] if len(first) else new
        out = {"bucket": [], "block": [], "n": [], "keys": [], "several": []}
        keys = keys[first]
        for b, part in _by_bucket(keys, blocks):
            # 40 bits beside the bucket: a rare false match only costs a comparison.
            short = (keys[part] >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :5]
            out["bucket"].append(b)
            out["block"].append(batch.column("block")[0].as_py())
            out["n"].append(len(short))
            out["keys"].append(pack(np.ascontiguousarray(short.T).ravel()))
            out["several"].append(pack(np.packbits(several[part])))
        return pa.table(out, pa.schema([("bucket", pa.int32()), ("block", pa.int32()),
                                        ("n", pa.int32()), ("keys", pa.binary()),
                                        ("several", pa.binary())]))

    def answer_anchors(batch: pa.Table) -> pa.Table:
        keys, known, sizes = [], [], batch.column("n").to_pylist()
        for packed, several, n in zip(batch.column("keys"), batch.column("several"), sizes):
            wide = np.zeros((n, 8), np.uint8)
            wide[:, :5] = unpack(packed.as_py(), np.uint8).reshape(5, n).T
            keys.append(wide.view(np.uint64).ravel())
            known.append(np.unpackbits(unpack(several.as_py(), np.uint8), count=n))
        keys, known = np.concatenate(keys), np.concatenate(known)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        shared = (counts > 1) | (np.bincount(which, known) > 0)
        bits = np.split(shared[which], np.cumsum(sizes)[:-1])
        return pa.table({"block": batch.column("block"), "bucket": batch.column("bucket"),
                         "n": batch.column("n"),
                         "bits": pa.array([pack(np.packbits(b)) for b in bits], pa.binary())})

    def candidates(block: _Block, shared: np.ndarray) -> np.ndarray:
        """Windows that hold a shared anchor."""
        at, keys = block.anchors()
        _, which = np.unique(keys, return_inverse=True)
        near = np.zeros(len(block.doc) + 1, np.int64)
        near[at[shared[which]] + 1] = 1
        near = np.cumsum(near)
        whole = block.whole(window)
        return whole[near[whole + block.period] > near[whole]]

    def ask_windows(batch: pa.Table, answers: pa.Table) -> pa.Table:
        kind = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("n", pa.int32()),
                          ("high", pa.binary()), ("low", pa.binary()), ("owner", pa.binary()),
                          ("memo", pa.binary())])
        if not len(batch):
            return kind.empty_table()
        block = _Block(batch, window)
        at = candidates(block, _bits(answers))
        keys = block.windows(at)
        order = np.lexsort([at, keys["low"], keys["high"]])
        keys, at = keys[order], at[order]
        first = np.flatnonzero(_runs(keys["high"], keys["low"]))
        # The block's smallest id speaks for its other texts with the same window.
        owner, keys = block.order[block.doc[at[first]]], keys[first]
        chosen = np.zeros(len(block.doc), bool)
        chosen[at] = True
        memo = pack(np.packbits(chosen))
        out = {name: [] for name in kind.names}
        for b, part in _by_bucket(keys["high"], blocks):
            out["bucket"].append(b)
            out["block"].append(batch.column("block")[0].as_py())
            out["n"].append(len(keys[part]))
            out["high"].append(pack(np.ascontiguousarray(keys["high"][part])))
            out["low"].append(pack(np.ascontiguousarray(keys["low"][part])))
            out["owner"].append(pack(owner[part]))
            out["memo"].append(memo)  # which windows were asked about, to read the answer by
            memo = None
        return pa.table(out, kind)

    def answer_windows(batch: pa.Table) -> pa.Table:
        read = lambda name, dtype: np.concatenate(
            [unpack(x.as_py(), dtype) for x in batch.column(name)])
        high, low = read("high", np.uint64), read("low", np.uint32)
        owner, sizes = read("owner", np.int64), batch.column("n").to_pylist()
        order = np.lexsort([owner, low, high])
        new = _runs(high[order], low[order])
        least = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        earlier = np.empty(len(owner), bool)
        earlier[order] = least < owner[order]
        bits = np.split(earlier, np.cumsum(sizes)[:-1])
        return pa.table({"block": batch.column("block"), "bucket": batch.column("bucket"),
                         "n": batch.column("n"),
                         "bits": pa.array([pack(np.packbits(b)) for b in bits], pa.binary()),
                         "memo": batch.column("memo")})

    result = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept", pa.string())])

    def finish(batch: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(batch):
            return result.empty_table()
        block = _Block(batch, window)
        gone = np.zeros(len(block.doc) + 1, np.int64)
        if len(answers):
            memo = next(m for m in answers.column("memo").to_pylist() if m is not None)
            at = np.flatnonzero(np.unpackbits(unpack(memo, np.uint8), count=len(block.doc)))
            keys = block.windows(at)
            order = np.lexsort([at, keys["low"], keys["high"]])
            new = _runs(keys["high"][order], keys["low"][order])
            which = np.cumsum(new) - 1
            own = block.order[block.doc[at[order]]]
            repeated = _bits(answers)[which] | (own[np.flatnonzero(new)][which] < own)
            np.add.at(gone, at[order][repeated], 1)
            np.add.at(gone, at[order][repeated] + window, -1)
        gone = np.cumsum(gone[:-1]) > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[block.starts + block.sizes] - removed[block.starts]
        kept = []
        for text, start, size, n in zip(block.texts, block.starts, block.sizes, removed):
            words = text.split()
            if n:
                words = [words[i] for i in np.flatnonzero(~gone[start:start + size])]
            kept.append(b" ".join(words))
        return pa.table([block.ids, pa.array(block.sizes), pa.array(removed),
                         pa.array(kept, pa.binary()).cast(pa.string())], schema=result)

    by_block = rows.groupBy("block")
    anchors = by_block.applyInArrow(
        ask_anchors, "bucket int, block int, n int, keys binary, several binary")
    anchors = anchors.groupBy("bucket").applyInArrow(
        answer_anchors, "block int, bucket int, n int, bits binary")
    windows = by_block.cogroup(anchors.groupBy("block")).applyInArrow(
        ask_windows, "bucket int, block int, n int, high binary, low binary, owner binary, "
                     "memo binary")
    windows = windows.groupBy("bucket").applyInArrow(
        answer_windows, "block int, bucket int, n int, bits binary, memo binary")
    done = by_block.cogroup(windows.groupBy("block")).applyInArrow(
        finish, "id long, n_words long, n_removed long, kept string")
    return done.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document has, how many an earlier one has too, and the digest of
    the rest."""
    kept = remove_repeated_passages(table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
