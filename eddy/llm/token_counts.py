"""Token counts with a digest cache.

The digest of a text and the digest of the tokenizer name a count. Counts that the cache
holds are joined; of the others, each distinct text is encoded once and its count appended,
so a later run over a corpus that has grown encodes only what is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.bpe import ByteLevelBpe, word_codes
from eddy.llm.common import text_or_empty, tokenizer_file
from eddy.session import scratch_path
from eddy.sources.tables import table

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"
# Words whose counts one task remembers between batches.
REMEMBERED_WORDS = 1_000_000


def _count_by_word(rows: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Counts for byte-level vocabularies: words never merge across their edges, so a text's
    count is the sum over its words, and each distinct word is encoded once per task."""
    def count(batches):
        known = {}
        for batch in batches:
            distinct, codes, starts = word_codes(batch.column("text"), bpe)
            words = distinct.to_pylist()
            new = [w for w in words if w not in known]
            sizes = dict(zip(new, pc.list_value_length(bpe.encode_words(new)).to_pylist()))
            per_word = np.array([known[w] if w in known else sizes[w] for w in words], np.int64)
            if len(known) + len(sizes) > REMEMBERED_WORDS:
                known = {}
            known.update(sizes)
            total = np.concatenate([[0], np.cumsum(per_word[codes])])[starts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array(np.diff(total), pa.int64())],
                ["text_digest", "n_tokens"])

    return rows.mapInArrow(count, "text_digest binary, n_tokens long")


def _count_by_text(rows: DataFrame, path: str) -> DataFrame:
    """Counts for any other vocabulary file: the library encodes each whole text."""
    with open(path, "rb") as f:
        data = f.read()
    pieces = path.endswith(".model")

    def count(batches):
        if pieces:
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=data)
            sizes = lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        else:
            from tokenizers import Tokenizer
            tok = Tokenizer.from_str(data.decode())
            tok.no_padding()
            tok.no_truncation()
            sizes = lambda texts: [len(x) for x in tok.encode_batch_fast(
                texts, add_special_tokens=False)]
        for batch in batches:
            n = sizes(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array(n, pa.int64())],
                ["text_digest", "n_tokens"])

    return rows.mapInArrow(count, "text_digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text",
                 normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """``id, n_bytes, n_tokens`` per row of ``docs``, from the Parquet cache at ``cache``.

    ``tokenizer`` is a vocabulary file (``.json`` or ``.model``). ``normalise`` may map texts
    that the tokenizer is known to treat alike to one form; without it only equal texts share
    a count. A null text counts as empty. Repeated rows and null ids each return their row.
    One run at a time may write a cache; a run that fails appends nothing.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = text_or_empty(text_col)
    content = normalise(text) if normalise else text
    digest = F.unhex(F.sha2(content, 256)).alias("text_digest")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    held = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).where(
        F.col("tokenizer_digest") == version).select("text_digest", "n_tokens")

    # Copies of a text collapse within each task before anything is shuffled.
    misses = (docs.select(digest, content.alias("text")).dropDuplicates(["text_digest"])
              .join(held(), "text_digest", "left_anti"))
    try:
        new = _count_by_word(misses, ByteLevelBpe(tokenizer))
    except (ValueError, UnicodeDecodeError):
        new = _count_by_text(misses, tokenizer)
    new.select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens") \
        .write.mode("append").parquet(cache)

    keyed = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), digest)
    return keyed.join(held(), "text_digest", "left").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          f"{scratch_path(spark, 'token-counts')}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
