"""Phrases whose words keep company: sequences of two to four words that are frequent for how
often their parts occur.

Texts become streams of word numbers, ranked by frequency over the whole corpus. Pairs of
neighbours are then counted by address: the square of pairs is cut into tiles, busy tiles are
counted in dense arrays and the thin rest as sorted coordinates. The frequent pairs of a stream are ranked
in turn and paired with the next word or pair, which gives phrases of three and four words. No
frequent phrase has a rare part, so nothing frequent is lost on the way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.common import pack, staged, text_or_empty, unpack
from eddy.sources.tables import table

STREAM_WORDS = 2 << 20
TILE = 1024
_SLICE = 1 << 20
_END = b"\xff"  # ends a piece of text; no UTF-8 text has this byte
_PLAIN = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b
               for b in range(256))
_CONTEXT = 3
_LOW = (1 << 32) - 1


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Stream:
    """Words of one language in reading order. The first ``lead`` of them belong to the stream
    before, and are here only to complete phrases."""

    def __init__(self, lead: list[bytes]):
        self.numbers = _Numbers({_END: 0})
        self.parts = [np.array([self.numbers[w] for w in lead], np.int32)]
        self.lead = self.size = len(lead)

    def add(self, words: list[bytes]) -> None:
        numbers = self.numbers
        self.size += len(words)
        self.parts.append(np.array([numbers[w] for w in words], np.int32))

    def last_words(self) -> list[bytes]:
        names, end = list(self.numbers), np.concatenate(self.parts[-4:])[-_CONTEXT:]
        return [names[i] for i in end.tolist()]

    def row(self, lang: str) -> pa.RecordBatch:
        words = np.concatenate(self.parts)
        counts = np.bincount(words[self.lead:], minlength=len(self.numbers))[1:]
        names = pa.array(list(self.numbers)[1:], pa.binary()).cast(pa.string())
        lists = [pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), values)
                 for values in (names, pa.array(counts, pa.int64()))]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang], pa.string()), pa.array([self.lead], pa.int32()),
             pa.array([int(counts.sum())], pa.int64()), pa.array([pack(words)], pa.binary()), *lists],
            ["lang", "lead", "size", "stream", "words", "counts"])


def _split(text: bytes):
    """The words and piece ends of a text, a bounded part at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].translate(_PLAIN).replace(_END, b" \xff ").split()
        start = end
    yield [_END]


def _streams(docs: DataFrame, size: int) -> DataFrame:
    kind = "lang string, lead int, size long, stream binary, words array<string>, counts array<long>"

    def read(batches):
        open_streams, held = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.large_binary())):
                lang = lang.as_py()
                for words in _split(text.as_py()):
                    if lang not in open_streams:
                        open_streams[lang] = _Stream([])
                    open_streams[lang].add(words)
                    held += len(words)
                    if held >= size:  # the longest goes; a text in it goes on in a new one
                        name = max(open_streams, key=lambda k: open_streams[k].size)
                        full = open_streams.pop(name)
                        yield full.row(name)
                        held -= full.size
                        if name == lang:
                            open_streams[lang] = _Stream(full.last_words())
                            held += open_streams[lang].size
        for lang in list(open_streams):
            yield open_streams.pop(lang).row(lang)

    rows = docs.mapInArrow(read, kind)
    return staged(rows.withColumn("id", F.monotonically_increasing_id()), "word-streams")


def _frequent(rows: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Those ``rows`` whose keys have a total ``n`` of at least ``least``, with that total as
    ``f``. A stream has a row per key, so no key has many more rows than there are streams."""
    total = F.sum("n").over(Window.partitionBy(*keys))
    return staged(rows.withColumn("f", total).where(F.col("f") >= least).drop("n"), "frequent")


def _ranked(totals: DataFrame, keys: list[str]) -> DataFrame:
    """``totals`` with a ``rank`` from 0 by falling ``f``."""
    order = [F.desc("f"), F.xxhash64(*keys), *keys]
    ordered = staged(totals.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("place", 33)  # the partition is in the upper bits, the row below them
    sizes = ordered.groupBy(part.alias("part")).count()
    before = (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return staged(ordered.withColumn("part", part)
                  .join(F.broadcast(sizes.select("part", before)), "part")  # a row per partition
                  .select(*keys, "f", rank.alias("rank")), "ranked")


def count_pairs(first: np.ndarray, second: np.ndarray, tile: int = TILE):
    """The distinct pairs among ``(first[i], second[i])`` and how often each occurs."""
    if not len(first):
        return first, second, first
    across = int(second.max()) // tile + 1
    tiles = first // tile * across + second // tile
    names, sizes = np.unique(tiles, return_counts=True)
    busy = names[sizes >= tile * tile // 16]
    found = []
    for name in busy.tolist():
        own = tiles == name
        counts = np.bincount(first[own] % tile * tile + second[own] % tile)
        cells = np.flatnonzero(counts)
        found.append((name // across * tile + cells // tile, name % across * tile + cells % tile,
                      counts[cells]))
    thin = ~np.isin(tiles, busy)
    width = int(second.max()) + 1
    keys, counts = np.unique(first[thin] * width + second[thin], return_counts=True)
    found.append((keys // width, keys % width, counts))
    return tuple(np.concatenate(c) for c in zip(*found))


def _numbered(streams: DataFrame, ranks: DataFrame) -> DataFrame:
    """Streams of frequency ranks, -1 for rare words and the ends of pieces. Ranks have 31 bits,
    enough for two billion frequent words."""
    def translate(batches):
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                words = unpack(batch.column("stream")[row].as_py(), np.int32)
                known = batch.column("ranks")[row].values
                rank_of = np.full(int(words.max(initial=0)) + 1, -1, np.int32)
                if known is not None:
                    known = known.to_numpy()
                    rank_of[(known >> 32) + 1] = known & _LOW
                out.append(pack(rank_of[words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lead"), pa.array(out, pa.binary())],
                ["id", "lead", "stream"])

    rank = F.when(F.col("rank") < F.lit(1 << 31), F.col("rank")).otherwise(
        F.raise_error(F.lit("more frequent words than ranks")))
    own = ranks.groupBy("id").agg(F.collect_list(  # a number of two halves takes a quarter of a struct
        F.shiftleft(F.col("number").cast("long"), 32) + rank).alias("ranks"))
    return staged(streams.select("id", "lead", "stream").join(own, "id", "left")
                  .mapInArrow(translate, "id long, lead int, stream binary"), "ranked-streams")


def _neighbours(words: np.ndarray) -> np.ndarray:
    """Every pair of frequent neighbours as one number, by the place of its first word; -1 where
    one of them is rare or a piece ends."""
    first, second = words[:-1].astype(np.int64), words[1:]
    return np.where((first >= 0) & (second >= 0), first << 32 | second, -1)


def _pairs(streams: DataFrame) -> DataFrame:
    """``id, pair, n``: every pair of frequent neighbours of a stream."""
    def count(batches):
        for batch in batches:
            for name, lead, data in zip(*(batch.column(c).to_pylist() for c in ("id", "lead", "stream"))):
                pairs = _neighbours(unpack(data, np.int32))
                # Those before the lead's end were counted already, but phrases here need them.
                old, new = pairs[:max(lead - 1, 0)], pairs[max(lead - 1, 0):]
                new, old = new[new >= 0], old[old >= 0]
                first, second, n = count_pairs(new >> 32, new & _LOW)
                keys = np.append(first << 32 | second, old)
                n = np.append(n, np.zeros(len(old), np.int64))
                yield from _batches(pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), name)), pa.array(keys), pa.array(n)],
                    ["id", "pair", "n"]))

    return streams.mapInArrow(count, "id long, pair long, n long")


def _batches(batch: pa.RecordBatch, rows: int = 1 << 17):
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _longer(streams: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """``start, end, f``: frequent phrases of three words, a pair and a word, and of four, two
    pairs. A single word at the end is written as ``-1 - word``."""
    def count(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words = unpack(batch.column("stream")[row].as_py(), np.int32)
                lead, known = batch.column("lead")[row].as_py(), batch.column("pairs")[row].values
                own, here = np.sort(known.to_numpy()), _neighbours(words)
                at = np.minimum(np.searchsorted(own, here), len(own) - 1).astype(np.int32)
                at[own[at] != here] = -1
                order = np.argsort(-np.bincount(at + 1, minlength=len(own) + 1)[1:], kind="stable")
                rank_of = np.full(len(own) + 1, -1)  # its last place is for -1
                rank_of[order] = np.arange(len(own))
                own, pair = own[order], rank_of[at]  # ranked by frequency in this stream
                del here, at
                # A phrase of n words at a place has pairs at that place and the n - 2 after it.
                for n, last in ((3, words[2:]), (4, pair[2:])):
                    places = np.arange(max(lead - n + 1, 0), max(len(words) - n + 1, 0))
                    for step in range(n - 1):
                        places = places[pair[places + step] >= 0]
                    a, b, times = count_pairs(pair[places], last[places].astype(np.int64))
                    yield from _batches(pa.RecordBatch.from_arrays(
                        [pa.array(own[a]), pa.array(own[b] if n == 4 else -1 - b), pa.array(times)],
                        ["start", "end", "n"]))

    own = pairs.groupBy("id").agg(F.collect_list("pair").alias("pairs"))
    return (streams.join(own, "id").mapInArrow(count, "start long, end long, n long")
            .groupBy("start", "end").agg(F.sum("n").alias("f")).where(F.col("f") >= least))


def _joined(*words: str) -> Column:
    return F.concat_ws(" ", *words).alias("phrase")


def _scored(phrases: DataFrame, single: DataFrame) -> DataFrame:
    """``a, l, r, score`` of every phrase at the cut that scores lowest."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), words.alias("w"), F.explode(
        F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    known = single.union(phrases.select("lang", "phrase", "f"))
    for name, part in (("l", "slice(w, 1, k)"), ("r", "slice(w, k + 1, size(w))")):
        cuts = cuts.withColumn(f"{name}_part", F.concat_ws(" ", F.expr(part))).join(
            known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name)),
            ["lang", f"{name}_part"])
    score = F.expr("CAST(2000000 AS DECIMAL(18,0)) * a div (CAST(l AS DECIMAL(20,0)) + r)")
    return (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r"))
                                                   .alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30,
                 covered: int = 80, top: int = 2000, stream_words: int = STREAM_WORDS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``top`` phrases of each language.

    A-Z are lower-cased. Words end at spaces and tabs, and no phrase goes across ``.,;:!?`` or a
    line end. A phrase of two to four words with ``a >= least`` occurrences scores
    ``2000000 * a / (l + r)``, rounded down, where ``l`` and ``r`` are the occurrences of its two
    parts at the cut that gives the lowest score (of ties, the first). It is left out if a
    longer frequent phrase contains it and has at least ``covered`` percent of its occurrences.
    Ranks go by score, ``a`` and then the phrase. ``n`` counts the language's words.

    Null texts are empty and a null language is ``und``; repeated rows count each time; texts of
    any length are read in parts. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       text_or_empty(text_col).alias("text"))
    streams = _streams(docs, stream_words)
    words = streams.select("id", "lang", F.posexplode(F.arrays_zip("words", "counts"))
                           .alias("number", "w")).select(
        "id", "lang", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    own = _frequent(words, ["lang", "word"], least)
    vocabulary = _ranked(own.groupBy("lang", "word").agg(F.max("f").alias("f")), ["lang", "word"])
    numbered = _numbered(streams, own.join(vocabulary.drop("f"), ["lang", "word"]))
    pairs = _frequent(_pairs(numbered), ["pair"], least)
    longer = staged(_longer(numbered, pairs, least), "longer-phrases")

    def word(name: str, *others: str) -> DataFrame:
        return vocabulary.select(F.col("rank").alias(name), F.col("word").alias(f"{name}_text"), *others)

    two = (pairs.groupBy("pair").agg(F.max("f").alias("f"))
           .withColumn("first", F.shiftright("pair", 32))
           .withColumn("second", F.col("pair").bitwiseAND(F.lit(_LOW)))
           .join(word("first", "lang"), "first").join(word("second"), "second"))
    two = staged(two.select("lang", "pair", _joined("first_text", "second_text"), "f"), "pair-phrases")
    starts = longer.join(two.select("lang", F.col("pair").alias("start"),
                                    F.col("phrase").alias("start_text")), "start")
    three = starts.where("end < 0").withColumn("last", -1 - F.col("end")).join(word("last"), "last")
    four = starts.where("end >= 0").join(two.select(F.col("pair").alias("end"),
                                                    F.col("phrase").alias("last_text")), "end")
    phrases = staged(two.select("lang", "phrase", "f").union(
        three.unionByName(four, allowMissingColumns=True)
        .select("lang", _joined("start_text", "last_text"), "f")), "phrases")

    parts = F.split("phrase", " ")
    inner = F.array(*(F.concat_ws(" ", F.slice(parts, F.lit(at), F.size(parts) - 1)) for at in (1, 2)))
    around = (phrases.where(F.size(parts) > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    scored = (_scored(phrases, vocabulary.select("lang", F.col("word").alias("phrase"), "f"))
              .join(around, ["lang", "phrase"], "left")
              .where(f"around IS NULL OR around * 100BD < a * {covered}BD"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = streams.groupBy("lang").agg(F.sum("size").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language that keep together best."""
    return collocations(table(spark, base, "documents"))
