"""Removal of benchmark passages from training texts, found through FM-indexes.

Each task gathers its documents into shards and indexes a shard's words: a suffix array gives
the Burrows-Wheeler transform, a wavelet matrix its ranks. All benchmark windows then walk
backwards through the index at once; what is left of their ranges is located by stepping to
the next sampled suffix. A window's words are all benchmark words, so a shard only needs the
stretches of a text made of such words, and they hold every occurrence. No text is shuffled.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty
from eddy.sources.tables import table

# A-Z becomes a-z; ASCII characters that belong to no word become blanks.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
              else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
SHARD_WORDS = 1 << 18
SHARD_BYTES = 16 << 20
SAMPLE_EVERY = 8
# Benchmark text that one search broadcasts; a larger benchmark is searched slice by slice.
SLICE_BYTES = 32 << 20

RESULT = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<start: int, end: int>>, clean string")


class WordIndex:
    """An FM-index over runs of word numbers (from 1)."""

    def __init__(self, runs: list[np.ndarray], symbols: int):
        sizes = np.array([len(r) + 1 for r in runs])
        self.run_starts = np.cumsum(sizes) - sizes
        text = np.zeros(sizes.sum(), np.int64)
        for at, run in zip(self.run_starts, runs):
            text[at:at + len(run)] = run
        size = len(text)
        # Prefix doubling; each run's end sorts as a mark of its own, below every word.
        rank = text + len(runs)
        rank[self.run_starts + sizes - 1] = np.arange(len(runs))
        step = 1
        while True:
            later = np.zeros(size, np.int64)
            later[:-step] = rank[step:] + 1
            key = rank * (later.max() + 1) + later
            suffixes = np.argsort(key, kind="stable")
            key = key[suffixes]
            rank = np.empty(size, np.int64)
            rank[suffixes] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            if rank[suffixes[-1]] == size - 1 or step * 2 >= size:
                break
            step *= 2
        self.size = size
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        # Walks stop at samples; a run's first word is always one, so none leaves its run.
        sampled = suffixes % SAMPLE_EVERY == 0
        sampled |= np.isin(suffixes, self.run_starts)
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = suffixes[sampled]
        self.levels = []
        column = text[suffixes - 1]
        for bit in reversed(range(symbols.bit_length())):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), size - ones.sum()))
            column = np.concatenate([column[ones == 0], column[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a row of the transform."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def step_back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that is one word longer."""
        at, symbol = row, np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = ones[at + 1] - ones[at] == 1
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.before[symbol] + self.rank(symbol, row)

    def find(self, words: np.ndarray, starts: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all occurrences of the windows of ``length`` words that begin at
        ``starts``, and which window each is."""
        which = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for column in reversed(range(length)):
            symbol = words[starts[which] + column].astype(np.int64)
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        counts = high - low
        row = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        position, walked = np.zeros(len(row), np.int64), np.arange(len(row))
        steps = 0
        while len(walked):
            there = self.sampled[row]
            position[walked[there]] = self.samples[self.sample_at[row[there]]] + steps
            walked, row = walked[~there], self.step_back(row[~there])
            steps += 1
        return position, np.repeat(which, counts)


class _Numbers(dict):
    def __missing__(self, word):
        return 0


def _same_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each window, equal only for equal windows. Windows are named by the
    names of two shorter ones, which takes a few integers a word at any length."""
    names, size = words.astype(np.int64), 1
    while size < length:
        step = min(size, length - size)
        names[:-step] = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(names, return_inverse=True)[1]
        size += step
    return names[starts]


class Phrases:
    """The benchmark's windows, as places in one array of word numbers, and the items that
    each window is from."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        numbers, words, sizes = {}, array("i"), []
        for _, text in items:
            before = len(words)
            words.extend(numbers.setdefault(w, len(numbers) + 1)
                         for w in text.encode().translate(_FOLD).split())
            sizes.append(len(words) - before)
        self.numbers = _Numbers(numbers)
        self.names, item = np.unique(np.array([i for i, _ in items], object), return_inverse=True) \
            if items else (np.empty(0, object), np.empty(0, np.int64))
        self.words, sizes = np.frombuffer(words, np.int32), np.array(sizes, np.int64)
        first = np.cumsum(sizes) - sizes
        self.by_size = {}
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            of = np.flatnonzero(np.minimum(sizes, window) == length)
            count = sizes[of] - length + 1
            starts = np.arange(count.sum()) + np.repeat(first[of] - (np.cumsum(count) - count), count)
            _, place, same = np.unique(_same_windows(self.words, starts, length),
                                       return_index=True, return_inverse=True)
            owner = np.unique(same * len(self.names) + np.repeat(item[of], count))
            ends = np.searchsorted(owner, np.arange(len(place) + 1) * len(self.names))
            self.by_size[length] = (starts[place].astype(np.int32), ends.astype(np.int32),
                                    (owner % len(self.names)).astype(np.int32))
        self.shortest = min(self.by_size, default=0)

    def search(self, runs: list[np.ndarray]):
        """``(run, offset, size, items)`` of every occurrence in the runs."""
        index = WordIndex(runs, len(self.numbers))
        for size, (starts, ends, owners) in self.by_size.items():
            position, which = index.find(self.words, starts, size)
            run = np.searchsorted(index.run_starts, position, "right") - 1
            for r, offset, w in zip(run.tolist(), (position - index.run_starts[run]).tolist(),
                                    which.tolist()):
                yield r, offset, size, self.names[owners[ends[w]:ends[w + 1]]]


def _search_batches(batches, phrases: Phrases):
    """Adds RESULT to each row; rows wait until their shard is full and searched."""
    waiting, runs, owners, words, size = [], [], [], 0, 0

    def flush():
        hits = {}
        if runs:
            for run, offset, length, items in phrases.search(runs):
                row, start = owners[run]
                covered, found = hits.setdefault(row, (set(), set()))
                covered.update(range(start + offset, start + offset + length))
                found.update(items)
        at = 0
        for batch, counts in waiting:
            texts = batch.column("text")
            rows = []
            for i, n in enumerate(counts):
                covered, found = hits.get(at + i, ((), ()))
                spans, clean = _cut(texts[i].as_py(), covered) if covered else ([], None)
                rows.append({"n_words": n, "n_hit": len(covered), "items": sorted(found),
                             "spans": spans, "clean": clean})
            at += len(counts)
            result = pa.array(rows, _RESULT_TYPE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *result.flatten()], ["row", *(f.name for f in _RESULT_TYPE)])

    for batch in batches:
        first = sum(len(c) for _, c in waiting)
        counts = []
        for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            found = text.translate(_FOLD).split()
            counts.append(len(found))
            if not phrases.shortest or len(found) < phrases.shortest:
                continue
            number = np.fromiter(map(phrases.numbers.__getitem__, found), np.int64, len(found))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], number > 0, [0]]))).reshape(-1, 2)
            for a, b in edges[edges[:, 1] - edges[:, 0] >= phrases.shortest].tolist():
                runs.append(number[a:b])
                owners.append((first + i, a))
                words += b - a
        waiting.append((batch, counts))
        size += batch.nbytes
        if words >= SHARD_WORDS or size >= SHARD_BYTES:
            yield from flush()
            waiting, runs, owners, words, size = [], [], [], 0, 0
    yield from flush()


_RESULT_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("clean", pa.string())])


def _cut(text: str, covered) -> tuple[list[dict], str]:
    """The covered words as merged spans of code points, and the text without them."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
    spans, kept, at, points = [], [], 0, 0
    for w in sorted(covered):
        if spans and w == last + 1:
            spans[-1][1] = words[w][1]
        else:
            spans.append([*words[w]])
        last = w
    out = []
    for a, b in spans:
        kept.append(data[at:a].decode())
        points += len(kept[-1])
        end = points + len(data[a:b].decode())
        out.append({"start": points, "end": end})
        at, points = b, end
    return out, "".join(kept) + data[at:].decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = 10) -> DataFrame:
    """For each document: ``row`` (a struct of its ``keep`` columns, by default all), the
    number of words and of words inside a benchmark window, the ``items`` found, the merged
    ``spans`` to remove (code points, end exclusive) and ``clean``, the text without them
    (null if nothing is to be removed).

    Words are runs of ASCII letters and digits and all non-ASCII characters, A-Z in lower
    case. An item shorter than ``window`` words is one window. Null and empty texts have no
    words; an item without an id is reported as an empty one; repeated rows each return a
    row. If the benchmark is larger than one broadcast may be, its slices are searched one
    after another and joined by a stored number of each row.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             text_or_empty(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // SLICE_BYTES) or 1
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row"),
                       text_or_empty(text_col).alias("text"))

    def search(rows: DataFrame, part: DataFrame) -> DataFrame:
        kind = rows.schema["row"].dataType.simpleString()
        phrases = docs.sparkSession.sparkContext.broadcast(
            Phrases([tuple(r) for r in part.collect()], window))
        return rows.mapInArrow(lambda batches: _search_batches(batches, phrases.value),
                               f"row {kind}, {RESULT}")

    if slices == 1:
        return search(rows, items)
    rows = staged(rows.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")
    numbers = rows.select(F.col("row_key").alias("row"), "text")
    part = F.pmod(F.xxhash64("item", "text"), F.lit(slices))
    found = None
    for i in range(slices):
        one = search(numbers, items.where(part == i)).drop("clean", "n_hit")
        found = one if found is None else found.union(one)
    return _merge_slices(found.withColumnRenamed("row", "row_key"), rows)


def _words_within(text: str, spans: list[dict]) -> list[int]:
    """Numbers of the words that begin inside a span. Spans are ordered by start."""
    data = text.encode()
    points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32) - 1
    starts = points[[m.start() for m in _WORD.finditer(data.translate(_FOLD))]]
    ends = np.maximum.accumulate([s["end"] for s in spans])
    last = np.searchsorted([s["start"] for s in spans], starts, "right") - 1
    return np.flatnonzero((last >= 0) & (starts < ends[last])).tolist()


def _merge_slices(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Joins the spans and items that several searches found in the same row."""
    merged = found.groupBy("row_key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))

    def finish(batches):
        for batch in batches:
            out = []
            for text, r in zip(batch.column("text").to_pylist(),
                               batch.select(["n_words", "items", "spans"]).to_pylist()):
                covered = _words_within(text, r["spans"]) if r["spans"] else ()
                spans, clean = _cut(text, covered) if covered else ([], None)
                out.append({**r, "n_hit": len(covered), "spans": spans, "clean": clean})
            result = pa.array(out, _RESULT_TYPE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *result.flatten()], ["row", *(f.name for f in _RESULT_TYPE)])

    kind = rows.schema["row"].dataType.simpleString()
    return merged.join(rows, "row_key").mapInArrow(finish, f"row {kind}, {RESULT}")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = decontaminate(table(spark, base, "documents"), table(spark, base, "benchmark"),
                          keep=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
