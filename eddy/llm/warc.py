"""WARC archives: writing pages with revisit records, and reading archives in parallel.

A task that starts in the middle of an archive cannot trust what looks like a record there:
a page may quote one. So every task notes the record starts it sees in its byte range and
where each record would end. Following these successors from the start of the file, with
doubled steps, leaves one certain entry per range, and reading goes on from there.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode

import pyarrow as pa
import pyarrow.fs as pafs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty
from eddy.operators.sizing import broadcast_if_small
from eddy.session import scratch_path
from eddy.sources.tables import table

RANGE_BYTES = 8 << 20
BATCH_BYTES = 8 << 20
# Repeated payloads that may be broadcast: their digests and ids take about 100 bytes each.
BROADCAST_ROWS = 100_000
_END = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_PAGE = "urn:page:"


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a text in base 32, as WARC headers give it."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(text), 1 + 5 * i, 5), 16, 32), 4, "0")
                        for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Writes one record per row as uncompressed WARC files below ``path``.

    Of rows with equal payloads, the one with the smallest id is a response with the payload,
    the others are revisits that refer to it. A null payload is empty, a null URL is left
    out. Rows that repeat an id are written alike. Rows without an id refer to the smallest
    id of their payload if there is one, and are responses otherwise.
    """
    payload = text_or_empty(payload_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), sha1_base32(payload).alias("digest"))
    repeated = staged(rows.groupBy("digest").agg(F.min("id").alias("original"),
                                                 F.count("*").alias("n"))
                      .where("n > 1 and original is not null").drop("n"), "repeated-payloads")
    rows = rows.join(broadcast_if_small(repeated, BROADCAST_ROWS), "digest", "left")

    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    page = lambda name: F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col(name).cast("string"),
                                                                F.lit("")), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("payload").cast("string")),
                    F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", page("original")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest")))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"),
        F.col("block"))
    rows.withColumn("block", block).select(record).write.text(path, lineSep="\r\n\r\n")


def _open(path: str):
    fs, name = pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return fs.open_input_file(name)


def _header(file, at: int, size: int) -> tuple[dict[bytes, bytes], int] | None:
    """The fields of a record header (names in lower case) and where its block starts.

    A header may have any length, as URLs do. Quoted text that only starts like one is read
    no further than its first line that is no field."""
    step = 1 << 12
    while True:
        data = file.read_at(min(step, size - at), at)
        end = data.find(_END)
        if end >= 0:
            break
        lines = data.split(b"\r\n")[1:-1]
        if step >= size - at or not all(b":" in x or x[:1] in b" \t" for x in lines):
            return None
        step *= 8
    fields = dict((name.strip().lower(), value.strip()) for name, _, value in
                  (x.partition(b":") for x in data[:end].split(b"\r\n")[1:]))
    if not _MAGIC.match(data) or not fields.get(b"content-length", b"").isdigit():
        return None
    return fields, at + end + len(_END)


def _ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    return files.select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes))).alias("start"))


def _tasks(ranges: DataFrame) -> int:
    """One task per range: rows this short would otherwise be put into one task."""
    return max(1, ranges.count())


def _successors(range_bytes: int):
    """Rows ``(path, at, next)``: each record start seen in a range, and the first successor
    that lies beyond the range."""
    def find(batches):
        for batch in batches:
            for r in batch.to_pylist():
                out = []
                end = min(r["start"] + range_bytes, r["length"])
                with _open(r["path"]) as file:
                    data = file.read_at(min(end + 16, r["length"]) - r["start"], r["start"])
                    beyond = {}
                    for m in reversed(list(_MAGIC.finditer(data))):
                        at = r["start"] + m.start()
                        head = _header(file, at, r["length"]) if at < end else None
                        if head:
                            after = head[1] + int(head[0][b"content-length"]) + len(_END)
                            # A successor in this range that is no record ends a false chain.
                            beyond[at] = after if after >= end else beyond.get(after)
                            if beyond[at] is not None:
                                out.append((r["path"], at, beyond[at]))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("path", "at", "next"), x)) for x in out],
                    pa.schema([("path", pa.string()), ("at", pa.int64()), ("next", pa.int64())]))
    return find


def _entries(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """``(path, at)``: for each range, the first record that starts in it."""
    seen = staged(ranges.repartition(_tasks(ranges), "path", "start").mapInArrow(
        _successors(range_bytes), "path string, at long, next long"), "archive-records")
    longest = ranges.groupBy("path").count().agg(F.max("count")).first()[0] or 0
    entry = seen.select("path", F.col("next").alias("at")).distinct()
    jump = seen.join(entry, ["path", "at"], "left_semi").union(seen.where("at = 0"))
    reached = ranges.select("path", F.lit(0).cast("long").alias("at")).distinct()
    steps = 1
    while steps < longest:  # each round doubles how far a jump goes
        jump = staged(jump.distinct(), "archive-jumps")
        reached = staged(reached.union(reached.join(jump, ["path", "at"]).select("path", "next"))
                         .distinct(), "archive-entries")
        far = jump.select("path", F.col("at").alias("from"), F.col("next").alias("at"))
        jump = far.join(jump, ["path", "at"]).select("path", F.col("from").alias("at"), "next")
        steps *= 2
    return reached


RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                    ("url", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())])


def _record(file, fields: dict, at: int) -> dict:
    text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    block = file.read_at(int(fields[b"content-length"]), at)
    http = b"application/http" in fields.get(b"content-type", b"")
    head, _, payload = block.partition(_END) if http else (b"", b"", block)
    kind, size = text(b"warc-type"), len(payload)
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":  # the payload is in the record it refers to
        length = re.search(rb"(?im)^content-length: *(\d+)", head)
        size = int(length[1]) if length else None
        digest, payload = (text(b"warc-payload-digest") or "").removeprefix("sha1:") or None, None
    return {"record_id": text(b"warc-record-id"), "record_type": kind,
            "url": text(b"warc-target-uri"), "refers_to": text(b"warc-refers-to"),
            "payload_digest": digest, "payload_bytes": size, "payload": payload}


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all uncompressed WARC files below ``path``, with the fields of
    ``RECORD``. Text inside a payload is never taken for a record. What follows a record with
    a damaged length is not reached; empty files have no records."""
    ranges = _ranges(spark, path, range_bytes)
    sizes = ranges.select("path", "length").distinct()
    entries = _entries(ranges, range_bytes).join(sizes, "path").where("at < length")

    def read(batches):
        for batch in batches:
            for r in batch.to_pylist():
                out, held, at = [], 0, r["at"]
                end = min((at // range_bytes + 1) * range_bytes, r["length"])
                with _open(r["path"]) as file:
                    while at < end and (head := _header(file, at, r["length"])):
                        out.append(_record(file, *head))
                        size = int(head[0][b"content-length"])
                        at, held = head[1] + size + len(_END), held + size
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(out, RECORD)
                            out, held = [], 0
                yield pa.RecordBatch.from_pylist(out, RECORD)

    return entries.repartition(_tasks(ranges), "path", "at").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page to WARC files and reads the records back."""
    path = f"{scratch_path(spark, 'archives')}/warc"
    write_archives(table(spark, base, "pages"), path)
    page = lambda name: F.regexp_extract(name, f"{_PAGE}(.+)>", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"))
