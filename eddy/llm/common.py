"""Steps that the corpus operators share: staged tables, text blocks, packed columns."""

from __future__ import annotations

import math
import os

import numpy as np
import zstandard

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.session import scratch_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage:
    a lost executor then costs a reread instead of a recomputation."""
    path = f"{scratch_path(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def in_blocks(docs: DataFrame, id_col: str, text_col: str,
              block_bytes: int) -> tuple[DataFrame, int]:
    """``(block, id, text)`` rows with texts dealt evenly over blocks of about
    ``block_bytes`` each, and the number of blocks. Null texts become empty."""
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int")
    return rows.select(block.alias("block"), "id", "text"), blocks


def pack(values) -> bytes:
    """A numpy array or a buffer as compressed bytes, for shuffling many small values as one."""
    return zstandard.ZstdCompressor(level=3).compress(memoryview(values).cast("B")
                                                      if len(values) else b"")


def unpack(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=dtype)
