"""A streaming source that follows growing text files and delivers every complete line
exactly once, also across restarts.

The offset is ``{file path: byte position}``, stored in the query checkpoint. A new offset
ends each file at its last newline, so a half-written last line waits for the next batch.
Byte ranges become input partitions read in parallel on the executors; a large range is
cut into chunks, and a chunk starts at the first line beginning inside it, as Hadoop line
readers do, so a line crossing a chunk edge is read once. Only the last few bytes of each
file are read on the Spark driver, to find that newline. A file that shrinks fails the
query rather than silently re-reading it. Paths go through pyarrow's file systems (local
paths, ``hdfs://``, ``s3://`` and others it supports), so the files can sit on any shared
storage the executors reach.
"""

from __future__ import annotations

import fnmatch

import pyarrow.fs as pafs

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("file", StringType()), StructField("offset", LongType()),
                     StructField("line", StringType())])
CHUNK_BYTES = 64 << 20
_TAIL_PROBE = 1 << 16


class ByteRange(InputPartition):
    def __init__(self, path: str, range_start: int, start: int, end: int, range_end: int):
        self.path, self.range_start, self.start, self.end = path, range_start, start, end
        self.range_end = range_end


def _complete_length(fs, path: str, size: int) -> int:
    """Bytes up to and including the last newline of the first ``size`` bytes."""
    with fs.open_input_file(path) as f:
        pos = size
        while pos > 0:
            lo = max(0, pos - _TAIL_PROBE)
            f.seek(lo)
            block = f.read(pos - lo)
            i = block.rfind(b"\n")
            if i >= 0:
                return lo + i + 1
            pos = lo
    return 0


_READ = 1 << 20


def _after_newline(f, pos: int, limit: int) -> int:
    """The offset just after the first newline at or after ``pos`` (``limit`` if none)."""
    f.seek(pos)
    while pos < limit:
        block = f.read(min(_READ, limit - pos))
        if not block:
            break
        i = block.find(b"\n")
        if i >= 0:
            return pos + i + 1
        pos += len(block)
    return limit


def _lines(f, pos: int, stop: int, limit: int):
    """(offset, bytes) of every line starting in [pos, stop); lines may run up to ``limit``,
    which always sits just after a newline."""
    f.seek(pos)
    buf, at = b"", 0
    while pos < stop:
        i = buf.find(b"\n", at)
        if i < 0:
            block = f.read(min(_READ, limit - pos - (len(buf) - at)))
            if not block:
                break
            buf, at = buf[at:] + block, 0
            continue
        yield pos, buf[at:i]
        pos += i + 1 - at
        at = i + 1


class TailReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.pattern = options.get("pattern", "*")
        self.chunk = int(options.get("chunkBytes", CHUNK_BYTES))

    def _files(self):
        root_uri = self.root.rstrip("/")
        fs, root = pafs.FileSystem.from_uri(root_uri)
        # scheme and host of the root URI, so offset keys stay full URIs
        base = root_uri[: len(root_uri) - len(root.rstrip("/"))] if root_uri.endswith(
            root.rstrip("/")) else ""
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        found = [i for i in infos if i.type == pafs.FileType.File
                 and fnmatch.fnmatch(i.base_name, self.pattern)
                 and not i.base_name.startswith((".", "_"))]
        return fs, base, sorted(found, key=lambda i: i.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        fs, base, files = self._files()
        return {base + i.path: _complete_length(fs, i.path, i.size) for i in files}

    def partitions(self, start: dict, end: dict):
        parts = []
        for path, stop in sorted(end.items()):
            begin = int(start.get(path, 0))
            if stop < begin:
                raise RuntimeError(f"file shrank below its committed offset: {path}")
            for cs in range(begin, stop, self.chunk):
                parts.append(ByteRange(path, begin, cs, min(cs + self.chunk, stop), stop))
        return parts

    def read(self, part: ByteRange):
        fs, path = pafs.FileSystem.from_uri(part.path)
        with fs.open_input_file(path) as f:
            pos = part.start
            if pos != part.range_start:
                # the line holding byte pos-1 belongs to the previous chunk
                pos = _after_newline(f, pos - 1, part.range_end)
            for offset, raw in _lines(f, pos, min(part.end, part.range_end), part.range_end):
                yield (part.path, offset, raw.decode("utf-8", errors="replace"))

    def commit(self, end: dict) -> None:
        pass


class TailFiles(DataSource):
    """``spark.readStream.format("tail_files").option("path", folder)``, with optional
    ``pattern`` (file-name glob) and ``chunkBytes``. Rows: file, offset, line."""

    @classmethod
    def name(cls) -> str:
        return "tail_files"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return TailReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(TailFiles)


def tail_files(spark, folder: str, pattern: str = "*", chunk_bytes: int = CHUNK_BYTES):
    """The stream of complete lines of the files below ``folder``."""
    register(spark)
    return (spark.readStream.format("tail_files").option("path", folder)
            .option("pattern", pattern).option("chunkBytes", str(chunk_bytes)).load())


def line_numbers(lines, block_bytes: int = CHUNK_BYTES):
    """Add ``line_no`` (from 0) to delivered lines from their byte offsets, block-wise."""
    from pyspark.sql import functions as F

    from eddy.operators.running import Agg, running
    out = running(lines, ["file"], ["offset"], [Agg("_n", "rows")],
                  F.floor(F.col("offset") / F.lit(block_bytes)))
    return out.withColumn("line_no", F.col("_n") - 1).drop("_n")
