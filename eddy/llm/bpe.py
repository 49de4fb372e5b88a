"""Byte-pair encoding and decoding through a table of distinct words.

Each block of documents asks for the ids of its distinct words; the requests meet by word, so
every distinct word of the corpus is encoded once; the answers go back to the blocks, where
each text takes its ids by word position.
Decoding joins the ids to the vocabulary's pieces. What moves between tasks is each text
once and a block's distinct words, never one row per word occurrence.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import in_blocks, pack, tokenizer_file, unpack
from eddy.sources.tables import table

BLOCK_BYTES = 16 << 20
PART_WORDS = 1 << 18
ENCODED_TOGETHER = 1 << 13


class ByteLevelBpe:
    """A byte-level BPE vocabulary file of the ``tokenizers`` library.

    The object travels to the tasks as the file's text; each task builds what it needs once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            self.json = f.read()
        tok = Tokenizer.from_str(self.json)
        if tok.normalizer is not None or "ByteLevel" not in str(tok.pre_tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = [t.content.encode() for t in tok.get_added_tokens_decoder().values()]
        self.kinds = pack(_character_kinds(tok))

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("json", "special", "kinds")}

    @functools.cached_property
    def tokenizer(self):
        """The library's tokenizer without padding and truncation. It runs on one thread, as
        Spark fills the cores; its own threads would keep memory from task to task."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tok = Tokenizer.from_str(self.json)
        tok.no_padding()
        tok.no_truncation()
        return tok

    @functools.cached_property
    def kind_of(self) -> np.ndarray:
        return unpack(self.kinds, np.uint8)

    @functools.cached_property
    def pieces(self) -> pa.Array:
        """The bytes of every id, in order of the ids."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        vocabulary = self.tokenizer.get_vocab()
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            known = all(c in byte for c in piece)
            pieces[i] = bytes(byte[c] for c in piece) if known else piece.encode()
        return pa.array(pieces, pa.large_binary())

    def encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word, as lists. The library's results take far more memory than
        the ids, so words are encoded a part at a time."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for at in range(0, len(words), ENCODED_TOGETHER):
            found = self.tokenizer.encode_batch_fast(words[at:at + ENCODED_TOGETHER],
                                                     add_special_tokens=False)
            parts.append(pa.array([e.ids for e in found], pa.list_(pa.int32())))
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)


OTHER, LETTER, NUMBER, SPACE = range(4)


def _character_kinds(tok) -> np.ndarray:
    """Whether the library splits each code point as a letter, a number, white space or else.

    Python's character table says it for the characters it knows. The library is asked about
    control characters and those that Python's Unicode version lacks: after a letter, a
    letter continues the word; after a number, a number does.
    """
    category = [unicodedata.category(chr(c)) for c in range(0x110000)]
    kinds = np.array([{"L": LETTER, "N": NUMBER, "Z": SPACE}.get(c[0], OTHER)
                      for c in category], np.uint8)
    points = [c for c, kind in enumerate(category[:0x40000]) if kind in ("Cc", "Cn")]
    for before, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        probe = "".join(f"{before}{chr(c)}\n" for c in points)
        starts = np.zeros(len(probe), bool)
        starts[[a for _, (a, _) in tok.pre_tokenizer.pre_tokenize_str(probe)]] = True
        joined = ~starts[1::3]
        if kind == OTHER:
            rest = np.array(points)[~joined]
            kinds[rest[kinds[rest] == OTHER]] = SPACE
        else:
            kinds[np.array(points)[joined]] = kind
    return kinds


def _word_starts(text: bytes, segments: np.ndarray, kind_of: np.ndarray) -> np.ndarray:
    """Byte offsets at which the words of a text start. ``segments`` are the offsets where
    a new text (or the text after an added token) begins.

    A word is a run of letters, of numbers or of other characters, with one blank before it;
    ``'s 't 're 've 'm 'll 'd`` are words; the rest of the white space is, too.
    """
    raw = np.frombuffer(text, np.uint8)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    char = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    kind = kind_of[char]
    size = len(char)
    first = np.zeros(size + 3, bool)
    first[np.searchsorted(at, segments)] = True
    first[size:] = True
    space = kind == SPACE
    start = first[:size].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a word stands apart; a blank joins the word.
    inner = ~first[1:size]
    start[:-1] |= space[:-1] & ~space[1:] & inner
    start[1:] &= ~(inner & ~space[1:] & (char[:-1] == 32))
    quote = np.flatnonzero(start & (char == 39))
    quote = quote[~first[quote + 1]]
    if len(quote):
        one = char[quote + 1]
        two = np.where(first[quote + 2], 0, char[np.minimum(quote + 2, size - 1)])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[after[after < size]] = True
    return at[start]


# Texts are cut into words in pieces of about this size, which keeps the working arrays small.
SPLIT_BYTES = 1 << 20


def word_codes(texts, bpe: ByteLevelBpe) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Sorted distinct words of a column of texts, the position of each word occurrence
    among them, and where each text's occurrences start (one entry more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(data or b"")
    added = re.compile(b"|".join(re.escape(s) for s in sorted(bpe.special, key=len, reverse=True))
                       or rb"(?!)")
    starts = []
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SPLIT_BYTES, "right")) - 1)
        part = bytes(data[offsets[lo]:offsets[hi]])
        if part:
            segments = offsets[lo:hi + 1] - offsets[lo]
            tokens = np.array([m.span() for m in added.finditer(part)], np.int64).reshape(-1, 2)
            segments = np.concatenate([segments, tokens.ravel()])
            found = _word_starts(part, segments[segments < len(part)], bpe.kind_of)
            for a, b in tokens:  # an added token is one word
                found = found[(found <= a) | (found >= b)]
            starts.append(found + offsets[lo])
        lo = hi
    starts = np.concatenate([*starts, offsets[-1:]])
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts),
                                             pa.py_buffer(data))
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return (coded.dictionary.take(order), rank[coded.indices.to_numpy()],
            np.searchsorted(starts, offsets))


def _buckets(words: pa.Array, buckets: int) -> np.ndarray:
    return (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
            % np.uint64(buckets)).astype(np.int64)


def encode_documents(docs: DataFrame, bpe: ByteLevelBpe, id_col: str = "doc_id",
                     text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its id, ``ids`` (the token ids of the whole text) and
    ``decoded`` (the text those ids stand for, invalid bytes replaced).

    A null or empty text has no ids and decodes to the empty text. Repeated rows and rows
    with a null id are encoded like any other; other columns are ignored.
    """
    rows, blocks = in_blocks(docs, id_col, text_col, block_bytes)

    def ask(batch: pa.Table) -> pa.Table:
        distinct, _, _ = word_codes(batch.column("text"), bpe)
        bucket = _buckets(distinct, blocks)
        out = {"bucket": [], "block": [], "lengths": [], "letters": []}
        for b in np.unique(bucket):
            own = distinct.take(pa.array(np.flatnonzero(bucket == b))).cast(pa.large_binary()).cast(pa.binary())
            out["bucket"].append(int(b))
            out["block"].append(batch.column("block")[0].as_py())
            out["lengths"].append(pack(pc.binary_length(own).to_numpy()))
            out["letters"].append(pack(b"".join(own.to_pylist())))
        return pa.table(out, schema=pa.schema([("bucket", pa.int32()), ("block", pa.int32()),
                                               ("lengths", pa.binary()), ("letters", pa.binary())]))

    def answer(batch: pa.Table) -> pa.Table:
        asked = []
        for lengths, letters in zip(batch.column("lengths"), batch.column("letters")):
            ends = np.concatenate([[0], np.cumsum(unpack(lengths.as_py(), np.int32))])
            data = pa.py_buffer(unpack(letters.as_py(), np.uint8))
            asked.append(pa.StringArray.from_buffers(len(ends) - 1,
                                                     pa.py_buffer(ends.astype(np.int32)), data))
        coded = pa.chunked_array(asked).combine_chunks().dictionary_encode()
        lists = bpe.encode_words(coded.dictionary.to_pylist())
        out = {"block": batch.column("block"), "bucket": batch.column("bucket"),
               "sizes": [], "ids": []}
        at = 0
        for words_asked in asked:
            own = lists.take(coded.indices[at:at + len(words_asked)])
            at += len(words_asked)
            out["sizes"].append(pack(pc.list_value_length(own).to_numpy()))
            out["ids"].append(pack(own.flatten().to_numpy()))
        return pa.table(out, schema=pa.schema([("block", pa.int32()), ("bucket", pa.int32()),
                                               ("sizes", pa.binary()), ("ids", pa.binary())]))

    id_type = pa.field("id", _arrow_type(rows, "id"))
    result = pa.schema([id_type, ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def finish(batch: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(batch):
            return result.empty_table()
        distinct, codes, starts = word_codes(batch.column("text"), bpe)
        # Answers come in the order of the bucket's words; lay them out bucket by bucket.
        order = np.argsort(_buckets(distinct, blocks), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        answers = answers.sort_by("bucket")
        sizes = np.concatenate([np.empty(0, np.int32),
                                *(unpack(x.as_py(), np.int32) for x in answers.column("sizes"))])
        ids = np.concatenate([np.empty(0, np.int32),
                              *(unpack(x.as_py(), np.int32) for x in answers.column("ids"))])
        table_ids = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids))
        # Texts are put together a part at a time, as ids and pieces take several times their size.
        done, first = [], 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + PART_WORDS)))
            last = min(last, len(batch))
            at = place[codes[starts[first]:starts[last]]]
            joined = table_ids.take(pa.array(at)).flatten()
            tokens = np.concatenate([[0], np.cumsum(sizes[at], dtype=np.int64)])
            tokens = tokens[starts[first:last + 1] - starts[first]]
            pieces = bpe.pieces.take(joined)
            ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
            text = memoryview(pieces.buffers()[2] or b"")
            cut = ends[tokens] if len(pieces) else np.zeros(len(tokens), np.int64)
            decoded = [str(text[a:b], "utf-8", "replace") for a, b in zip(cut[:-1], cut[1:])]
            done.append(pa.table([batch.column("id")[first:last],
                                  pa.ListArray.from_arrays(pa.array(tokens, pa.int32()), joined),
                                  pa.array(decoded, pa.string())], schema=result))
            first = last
        return pa.concat_tables(done)

    asked = rows.groupBy("block").applyInArrow(
        ask, "bucket int, block int, lengths binary, letters binary")
    answers = asked.groupBy("bucket").applyInArrow(
        answer, "block int, bucket int, sizes binary, ids binary")
    kind = dict(rows.dtypes)["id"]
    done = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, f"id {kind}, ids array<int>, decoded string")
    return done.withColumnRenamed("id", id_col)


def _arrow_type(rows: DataFrame, name: str):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(rows.schema[name].dataType)


def document_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encodes and decodes every document; returns the token count and the digests of the
    ids and of the decoded text."""
    bpe = ByteLevelBpe(tokenizer_file("byte_bpe_50k.json"))
    done = encode_documents(table(spark, base, "documents"), bpe)
    return done.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
