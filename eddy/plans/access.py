"""Web access log jobs: visits by city or province from numeric IPv4 addresses, parsing with
a quarantine, URL query parameters, and the top paths of each city.

Log lines are ``yyyyMMddHHmmss|address|method|url|status|bytes|agent``. Addresses are
matched to the rules of ``ip_ranges`` (inclusive ``seg_start``..``seg_end``) by the binned
range join of :mod:`eddy.operators.ranges`; the rules table is a lookup table and is
broadcast after its size is checked, so the log is never shuffled for the join. The log can also
be archived by day, with a manifest to verify the archive by.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy import reports
from eddy.functions.text import (field, fields, ipv4_number, is_digits, unsigned_up_to,
                                 url_decode_lenient, url_encode_strict, utc_time)
from eddy.functions.udfs import register_scalar
from eddy.operators.ranges import first_match_segments, range_join, range_lookup
from eddy.session import scratch_path, use_utc
from eddy.sinks.parts import WritePart, write_parts
from eddy.sources.tables import table

RULE_COLUMNS = ["rule_no", "seg_start", "seg_end", "province", "city"]


def split_log(log: DataFrame) -> DataFrame:
    """Add ``_f`` (the '|' fields, nothing trimmed) and ``_n`` (their count)."""
    parts = fields(F.col("line"), "|")
    return log.withColumn("_f", parts).withColumn("_n", F.size(parts))


def with_address(log: DataFrame) -> DataFrame:
    """Add ``address``: field 2 as a number when the line has at least two fields."""
    split = split_log(log)
    return split.withColumn("address", F.when(F.col("_n") >= 2, ipv4_number(field(F.col("_f"), 2))))


def visits_by_city_of(log: DataFrame, rules: DataFrame, method: str = "binned",
                      report_as: str = "visits_by_city") -> DataFrame:
    """One visit per (valid line, rule holding its address); counts per city, ranked."""
    lines = with_address(log.select("line"))
    lines = reports.observe(lines, report_as,
                            invalid_lines=F.count(F.when(F.col("address").isNull(), 1)))
    valid = lines.where(F.col("address").isNotNull()).select("address")
    hits = range_join(valid, rules.select("seg_start", "seg_end", "city"), "address",
                      "seg_start", "seg_end", method=method)
    return (hits.groupBy("city").agg(F.count(F.lit(1)).alias("visit_cnt"))
            .orderBy(F.desc("visit_cnt"), F.asc_nulls_last("city")))


def visits_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Visits per city, every overlapping rule counted; invalid lines are reported."""
    return visits_by_city_of(table(spark, base, "access_log"), table(spark, base, "ip_ranges"))


def visits_by_city_plain(spark: SparkSession, base: str) -> DataFrame:
    """The same counts through Spark's nested-loop range join, for timing comparisons."""
    return visits_by_city_of(table(spark, base, "access_log"), table(spark, base, "ip_ranges"),
                             method="plain", report_as="visits_by_city_plain")


def visits_by_city_first_match_of(log: DataFrame, rules: DataFrame) -> DataFrame:
    """One visit per valid line, for the matching rule with the smallest rule number."""
    lines = with_address(log.select("line")).select("address")
    found = range_lookup(lines, rules, "address", "seg_start", "seg_end", priority="rule_no",
                         payload=["city"], on_miss="null")
    found = reports.observe(
        found, "visits_by_city_first_match",
        invalid_lines=F.count(F.when(F.col("address").isNull(), 1)),
        unmatched_lines=F.count(F.when(F.col("address").isNotNull() & ~F.col("_matched"), 1)))
    return (found.where(F.col("_matched")).groupBy("city")
            .agg(F.count(F.lit(1)).alias("visit_cnt"))
            .orderBy(F.desc("visit_cnt"), F.asc_nulls_last("city")))


def visits_by_city_first_match(spark: SparkSession, base: str) -> DataFrame:
    """Visits per city where each address takes the first rule of the rules file."""
    return visits_by_city_first_match_of(table(spark, base, "access_log"),
                                         table(spark, base, "ip_ranges"))


def parse_access_log(log: DataFrame) -> DataFrame:
    """Typed columns of every line plus ``reason`` (null for a valid line).

    Valid: exactly 7 fields; field 1 a real UTC time in 14 digits; field 2 an address up
    to 4294967295; status and bytes only digits. Nothing is trimmed.
    """
    s = split_log(log)
    f = F.col("_f")
    ts = utc_time(field(f, 1), "yyyyMMddHHmmss", digits=14)
    address = ipv4_number(field(f, 2))
    status = unsigned_up_to(field(f, 5), 2147483647).cast("int")
    size = unsigned_up_to(field(f, 6), 9223372036854775807)
    reason = (F.when(F.col("_n") != 7, "field_count")
              .when(ts.isNull(), "bad_time")
              .when(address.isNull(), "bad_address")
              .when(~is_digits(field(f, 5)) | status.isNull(), "bad_status")
              .when(~is_digits(field(f, 6)) | size.isNull(), "bad_bytes"))
    return s.select("log_id", "line", ts.alias("ts"), address.alias("address"),
                    field(f, 3).alias("method"), field(f, 4).alias("url"),
                    status.alias("status"), size.alias("bytes"), field(f, 7).alias("agent"),
                    reason.alias("reason"))


LOG_COLUMNS = ["log_id", "ts", "address", "method", "url", "status", "bytes", "agent"]


def access_log_parse_quarantine(spark: SparkSession, base: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Valid log lines as typed rows; invalid lines go to a Parquet quarantine table.

    The quarantine holds ``log_id``, the raw ``line`` and a ``reason``. Together with
    the returned rows it holds every log_id exactly once.
    """
    use_utc(spark)
    parsed = parse_access_log(table(spark, base, "access_log"))
    path = quarantine_path or scratch_path(spark, "access_log_quarantine")
    (parsed.where(F.col("reason").isNotNull()).select("log_id", "line", "reason")
     .write.mode("overwrite").parquet(path))
    return parsed.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def _query_pieces(url: F.Column) -> F.Column:
    """Non-empty '&' pieces of the query: after the first '?', up to the next '#'."""
    after = F.substring(url, F.instr(url, "?") + 1, F.length(url))
    query = F.substring_index(after, "#", 1)
    return F.filter(F.split(query, "&", -1), lambda p: p != "")


def _seven_field_urls(log: DataFrame) -> DataFrame:
    s = split_log(log.select("log_id", "line"))
    return (s.where(F.col("_n") == 7)
            .select("log_id", field(F.col("_f"), 4).alias("_url"))
            .where(F.instr("_url", "?") > 0))


def url_query_params(spark: SparkSession, base: str) -> DataFrame:
    """One row per query parameter of each logged URL, name and value decoded."""
    urls = _seven_field_urls(table(spark, base, "access_log"))
    pieces = urls.select("log_id", F.posexplode(_query_pieces(F.col("_url"))).alias("i", "raw"))
    has_value = F.instr("raw", "=") > 0
    return pieces.select(
        "log_id",
        (F.col("i") + 1).cast("int").alias("param_no"),
        url_decode_lenient(F.substring_index("raw", "=", 1)).alias("name"),
        F.when(has_value, url_decode_lenient(
            F.substring("raw", F.instr("raw", "=") + 1, F.length("raw"))))
        .alias("value"),
        "raw")


def url_query_reencode(spark: SparkSession, base: str) -> DataFrame:
    """Each logged query string in one canonical form: decoded, then strictly re-encoded."""
    urls = _seven_field_urls(table(spark, base, "access_log"))

    def canonical(piece):
        eq = F.instr(piece, "=")
        name = url_encode_strict(url_decode_lenient(F.substring_index(piece, "=", 1)))
        value = url_encode_strict(url_decode_lenient(F.substring(piece, eq + 1, F.length(piece))))
        return F.when(eq > 0, F.concat(name, F.lit("="), value)).otherwise(name)

    return urls.select("log_id", F.array_join(F.transform(_query_pieces(F.col("_url")), canonical),
                                              "&").alias("query"))


def visits_by_province_daily(spark: SparkSession, base: str) -> DataFrame:
    """Visits per UTC day and province, every rule holding the address counted."""
    use_utc(spark)
    s = split_log(table(spark, base, "access_log").select("line"))
    f = F.col("_f")
    lines = s.where(F.col("_n") >= 2).select(
        utc_time(field(f, 1), "yyyyMMddHHmmss", digits=14).alias("ts"),
        ipv4_number(field(f, 2)).alias("address"))
    lines = lines.where(F.col("ts").isNotNull() & F.col("address").isNotNull())
    hits = range_join(lines.select(F.to_date("ts").alias("day"), "address"),
                      table(spark, base, "ip_ranges").select("seg_start", "seg_end", "province"),
                      "address", "seg_start", "seg_end")
    return hits.groupBy("day", "province").agg(F.count(F.lit(1)).alias("visit_cnt"))


def top_paths_per_city(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` most visited URL paths of every city, ranked from 1."""
    s = split_log(table(spark, base, "access_log").select("line"))
    f = F.col("_f")
    lines = (s.where(F.col("_n") == 7)
             .select(ipv4_number(field(f, 2)).alias("address"),
                     F.regexp_extract(field(f, 4), "^[^?#]*", 0).alias("path"))
             .where(F.col("address").isNotNull()))
    hits = range_join(lines, table(spark, base, "ip_ranges").select("seg_start", "seg_end", "city"),
                      "address", "seg_start", "seg_end")
    counts = hits.groupBy("city", "path").agg(F.count(F.lit(1)).alias("visit_cnt"))
    # a rank filter over a window lets Spark keep only the top rows per city before the
    # shuffle (window group limit), so a city with many paths stays cheap
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("visit_cnt"), F.asc("path"))))
    return ranked.where(F.col("rank") <= top).select(
        "city", F.col("rank").cast("int").alias("rank"), "path", "visit_cnt")


def ip_rules_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For every address rule, how many addresses it has, how many of them no rule before it takes,
    and the visits from those."""
    rules = table(spark, base, "ip_ranges")
    stretches = first_match_segments(rules, "seg_start", "seg_end", "rule_no", [])
    decided = stretches.groupBy("rule_no").agg(F.sum(F.expr("_seg_hi - _seg_lo + 1")).alias("decided"))
    lines = with_address(table(spark, base, "access_log").select("line"))
    visits = (range_join(lines.where("address IS NOT NULL").groupBy("address").agg(F.count("*").alias("n")),
                         stretches, "address", "_seg_lo", "_seg_hi")
              .groupBy("rule_no").agg(F.sum("n").alias("visits")))
    size = F.greatest(F.col("seg_end") - F.col("seg_start") + 1, F.lit(0))
    return (rules.join(decided, "rule_no", "left").join(visits, "rule_no", "left")
            .select("rule_no", "province", "city", size.alias("addresses"),
                    F.coalesce("decided", F.lit(0)).alias("decided"),
                    F.coalesce("visits", F.lit(0)).alias("visits")))


# Stretches of addresses that one lookup function holds; more are looked up by a join.
LOOKUP_STRETCHES = 2_000_000

CITY_OF_ADDRESS = "SELECT city_of_address(address) AS city, visits, errors, bytes FROM {by_address}"
CITY_ACCESS_REPORT = """
SELECT city, sum(visits) AS visits, count(*) AS addresses, sum(errors) AS errors,
  sum(bytes) AS bytes_sent
FROM {located} GROUP BY city"""


def city_stretches(rules: DataFrame) -> DataFrame:
    """``first``, ``last`` and ``city`` of disjoint stretches of addresses: the first rule that
    holds an address gives its city."""
    return first_match_segments(rules, "seg_start", "seg_end", "rule_no", ["city"]).select(
        F.col("_seg_lo").alias("first"), F.col("_seg_hi").alias("last"), "city")


def register_city_lookup(spark: SparkSession, stretches: DataFrame, name: str = "city_of_address"):
    """Makes ``name(address)`` callable from SQL: the city of the stretch that holds the address,
    or null. The stretches travel to the executors once, so their number must be known to be
    small."""
    found = stretches.toPandas().sort_values("first")
    codes, cities = pd.factorize(found["city"])  # a missing city has code -1
    held = spark.sparkContext.broadcast((
        found["first"].to_numpy("int64"), found["last"].to_numpy("int64"), codes.astype("int32"),
        np.array([*cities, None], object)))

    def city(address: pd.Series) -> pd.Series:
        first, last, codes, cities = held.value
        if not len(first):
            return pd.Series([None] * len(address), dtype=object)
        at = np.searchsorted(first, address, "right") - 1
        inside = (at >= 0) & (address.to_numpy() <= last[at])
        return pd.Series(cities[np.where(inside, codes[at], -1)], dtype=object)

    return register_scalar(spark, name, city, "string")


def city_access_report(spark: SparkSession, base: str) -> DataFrame:
    """Visits, addresses, failed requests and bytes per city. Lines are summed up by address
    first, so the lookup runs once for each. Up to LOOKUP_STRETCHES, it is a function that SQL
    calls."""
    lines = with_address(table(spark, base, "access_log").select("line"))
    status, size = field(F.col("_f"), 5), field(F.col("_f"), 6)
    valid = lines.where((F.col("_n") == 7) & F.col("address").isNotNull()
                        & is_digits(status) & is_digits(size))
    by_address = valid.groupBy("address").agg(
        F.count("*").alias("visits"),
        F.count_if(status.cast("decimal(38,0)") >= 400).alias("errors"),
        F.sum(size.cast("bigint")).alias("bytes"))
    stretches = city_stretches(table(spark, base, "ip_ranges")).persist()
    if stretches.count() <= LOOKUP_STRETCHES:
        register_city_lookup(spark, stretches)
        stretches.unpersist()
        located = spark.sql(CITY_OF_ADDRESS, by_address=by_address)
    else:
        located = range_join(by_address, stretches, "address", "first", "last", how="left")
    return spark.sql(CITY_ACCESS_REPORT, located=located)


# Reference statements of the same rules in DuckDB SQL over tables registered under their
# own names; the tests compare the jobs above with them.
VISITS_BY_CITY_SQL = """
WITH parts AS (SELECT string_split(line, '|') AS f FROM access_log),
valid AS (
  SELECT CAST(f[2] AS BIGINT) AS address FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
    AND TRY_CAST(f[2] AS HUGEINT) <= 4294967295)
SELECT r.city, CAST(COUNT(*) AS BIGINT) AS visit_cnt
FROM valid v JOIN ip_ranges r ON v.address BETWEEN r.seg_start AND r.seg_end
GROUP BY r.city ORDER BY visit_cnt DESC, r.city ASC NULLS LAST
"""

VISITS_BY_CITY_FIRST_MATCH_SQL = """
WITH parts AS (SELECT log_id, string_split(line, '|') AS f FROM access_log),
valid AS (
  SELECT log_id, CAST(f[2] AS BIGINT) AS address FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
    AND TRY_CAST(f[2] AS HUGEINT) <= 4294967295),
firsts AS (
  SELECT v.log_id, min(r.rule_no) AS rule_no
  FROM valid v JOIN ip_ranges r ON v.address BETWEEN r.seg_start AND r.seg_end
  GROUP BY v.log_id)
SELECT r.city, CAST(COUNT(*) AS BIGINT) AS visit_cnt FROM firsts f JOIN ip_ranges r ON f.rule_no = r.rule_no
GROUP BY r.city ORDER BY visit_cnt DESC, r.city ASC NULLS LAST
"""

VISITS_BY_PROVINCE_DAILY_SQL = """
WITH parts AS (SELECT string_split(line, '|') AS f FROM access_log),
valid AS (
  SELECT CAST(try_strptime(f[1], '%Y%m%d%H%M%S') AS DATE) AS day, CAST(f[2] AS BIGINT) AS address
  FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{14}')
    AND try_strptime(f[1], '%Y%m%d%H%M%S') IS NOT NULL
    AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS HUGEINT) <= 4294967295)
SELECT v.day, r.province, CAST(COUNT(*) AS BIGINT) AS visit_cnt
FROM valid v JOIN ip_ranges r ON v.address BETWEEN r.seg_start AND r.seg_end
GROUP BY v.day, r.province
"""

TOP_PATHS_PER_CITY_SQL = """
WITH parts AS (SELECT string_split(line, '|') AS f FROM access_log),
valid AS (
  SELECT CAST(f[2] AS BIGINT) AS address, regexp_extract(f[4], '^[^?#]*') AS path
  FROM parts
  WHERE len(f) = 7 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS HUGEINT) <= 4294967295),
counts AS (
  SELECT r.city, v.path, CAST(COUNT(*) AS BIGINT) AS visit_cnt
  FROM valid v JOIN ip_ranges r ON v.address BETWEEN r.seg_start AND r.seg_end
  GROUP BY r.city, v.path),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY visit_cnt DESC, path) AS INTEGER) AS rank
  FROM counts)
SELECT city, rank, path, visit_cnt FROM ranked WHERE rank <= 10
"""

CITY_ACCESS_REPORT_SQL = r"""
WITH l AS (SELECT string_split(line, '|') AS f FROM access_log),
v AS (SELECT CAST(f[2] AS HUGEINT) AS address, CAST(f[5] AS HUGEINT) AS status,
        CAST(f[6] AS BIGINT) AS size FROM l
      WHERE len(f) = 7 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[5], '[0-9]+')
        AND regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[2] AS HUGEINT) <= 4294967295),
a AS (SELECT DISTINCT address FROM v),
c AS (SELECT address, min_by(struct_pack(city := city), rule_no).city AS city
      FROM a JOIN ip_ranges ON address BETWEEN seg_start AND seg_end GROUP BY address)
SELECT city, count(*) AS visits, count(DISTINCT address) AS addresses,
  count(*) FILTER (status >= 400) AS errors, CAST(sum(size) AS BIGINT) AS bytes_sent
FROM v LEFT JOIN c USING (address) GROUP BY city"""


def write_days(index: int, batches: Iterator[pa.RecordBatch], create: Callable[[str], BinaryIO]) -> None:
    """Writes rows sorted by ``day`` as one Parquet file for each day of a partition."""
    open_day, writer = None, None
    for batch in batches:
        for day in pc.unique(batch.column("day")):
            own = batch.filter(pc.equal(batch.column("day"), day) if day.is_valid
                               else pc.is_null(batch.column("day"))).drop_columns("day")
            if writer is None or day != open_day:
                if writer:
                    writer.close()
                    out.close()
                out = create(f"day={day.as_py() or 'unknown'}/part-{index:05}.parquet")
                open_day, writer = day, pq.ParquetWriter(out, own.schema)
            writer.write_batch(own)
    if writer:
        writer.close()
        out.close()


def log_day(line: str = "line") -> Column:
    """The UTC date of a log line, null where it does not start with a time."""
    return F.to_date(utc_time(F.substring_index(line, "|", 1), "yyyyMMddHHmmss", digits=14))


def log_manifest(log: DataFrame) -> DataFrame:
    """What an archive of ``log`` must hold for each day, whatever the order of its lines."""
    return log.groupBy(log_day().alias("day")).agg(
        F.count("*").alias("lines"), F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"), F.sum(F.octet_length("line").cast("long")).alias("bytes"),
        F.sum(F.crc32("line")).alias("checksum"))


def archive_log(log: DataFrame, path: str, write_part: WritePart = write_days) -> DataFrame:
    """Archives ``log`` in ``path`` and its manifest beside it, and checks what was written against
    the manifest. The archive holds all lines or, if anything fails, none."""
    spark = log.sparkSession
    days = log.select("log_id", "line", log_day().cast("string").alias("day"))
    write_parts(days.sortWithinPartitions("day"), path, write_part)
    log_manifest(log).write.parquet(f"{path}-manifest")
    manifest = spark.read.parquet(f"{path}-manifest")
    found = log_manifest(spark.read.schema("log_id long, line string").parquet(path))
    if not manifest.exceptAll(found).isEmpty() or not found.exceptAll(manifest).isEmpty():
        raise ValueError(f"the archive in {path} differs from its manifest")
    return manifest


def access_log_archive(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of the whole access log after it was archived by day and read back."""
    use_utc(spark)
    return archive_log(table(spark, base, "access_log"), f"{scratch_path(spark, 'access_log')}/archive")

