"""Archives and shards: round trips and laws."""

import hashlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from eddy.llm import shards, warc


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archived_pages_come_back_once(spark, tmp, range_bytes):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["<p>é</p>", None, "", quoted * 30, "x" * 5000, "<p>é</p>", quoted, "a\r\n\r\nb", "<p>é</p>"]
    rows = [(i, f"http://h/{i}\r\n x" if i % 2 else None, h, 1) for i, h in enumerate(html * 12)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(df.coalesce(2), f"{tmp}/w{range_bytes}")
    got = warc.read_archives(spark, f"{tmp}/w{range_bytes}", range_bytes).collect()
    assert len(got) == len(rows)
    first = {}
    for i, _, h, _ in rows:
        first.setdefault(h or "", i)
    page = lambda urn: urn and int(urn[len("<urn:page:"):-1])
    for r in got:
        i = page(r.record_id)
        data = (rows[i][2] or "").encode()
        original = first[rows[i][2] or ""]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == b32encode(hashlib.sha1(data).digest()).decode()
        assert r.record_type == ("response" if original == i else "revisit")
        assert page(r.refers_to) == (None if original == i else original)
        assert r.payload == (data if original == i else None)


def test_no_pages_make_no_records(spark, tmp):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp}/w")
    assert warc.read_archives(spark, f"{tmp}/w").count() == 0


@pytest.mark.parametrize("count", [1, 5, 16])
def test_shards_have_nearly_equal_bytes_and_gapless_slots(spark, sf001, count):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("size", F.lit(1))
    docs = docs.union(docs.limit(1).withColumn("text", F.lit(None))
                      .withColumn("doc_id", F.lit(None).cast("long")))
    got = shards.kd_tree_shards(docs, {"source": shards.category("source"), "n": F.col("n_chars")},
                                count).toPandas()
    assert len(got) == docs.count() and sorted(set(got["shard"])) == list(range(count))
    size = got.groupby("shard")["size"].sum()
    assert size.max() - size.min() <= 2 * got["size"].max()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_of_equal_and_of_no_rows(spark):
    df = spark.createDataFrame([(1, "abc")] * 20, "doc_id long, text string")
    place = lambda x: shards.kd_tree_shards(x, {"n": F.length("text")}, target_bytes=20)
    got = place(df).toPandas()
    assert len(got) == 20 and got["shard"].nunique() == 1 and sorted(got["slot"]) == list(range(20))
    assert place(df.limit(0)).count() == 0


def test_pages_with_very_long_urls_and_without_ids_come_back(spark, tmp):
    urls = ["http://h/a", "data:text/plain," + "x" * 5_000_000, "http://h/b", "http://h/c"]
    rows = [(i or None, u, f"page {i}") for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(df, f"{tmp}/w")
    for range_bytes in (1 << 20, 1 << 23):
        got = warc.read_archives(spark, f"{tmp}/w", range_bytes).collect()
        assert sorted((r.url, r.payload.decode()) for r in got) == sorted(r[1:] for r in rows)
    df.write.parquet(f"{tmp}/pages.parquet")
    got = warc.archived_pages(spark, tmp).collect()
    assert {r.page_id for r in got} == {None, 1, 2, 3} and len(got) == 4
