"""Activity event jobs: parse and quarantine messages, enrich them with the activity name
and a city, count events per (city, activity, event type), per hour and per day slice,
running counts and per-user trails.

A message is ``uid,aid,event_time,event_type,longitude,latitude`` with nothing trimmed;
one (kafka_partition, kafka_offset) is one message and redeliveries are dropped. Aids are
skewed (one holds about 14%), so counts rely on map-side partial aggregation and ordered
scans on the block-wise operator.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy import reports
from eddy.functions.text import decimal_text, field, fields, int_text
from eddy.operators.enrich import lookup
from eddy.operators.blocks import BLOCK_ROWS, block_cuts, with_block
from eddy.operators.running import Agg, running
from eddy.session import scratch_path, use_utc
from eddy.sources.tables import table
from eddy.streaming.once import each_once

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
EVENT = ["uid", "aid", "event_time", "event_type", "longitude", "latitude"]


def longitude_city(longitude: Column) -> Column:
    """The default location rule: 北京市 from longitude 100 east, else 深圳市."""
    return F.when(longitude >= 100, F.lit("北京市")).otherwise(F.lit("深圳市"))


def parse_messages(msgs: DataFrame) -> DataFrame:
    """Distinct messages with their typed fields and ``reason`` (null when valid).

    A stream reads the fields first, so only those that a job uses are shuffled to find copies. In
    a table an aggregate drops the copies, and it needs less memory for the text than for many fields.
    """
    if msgs.isStreaming:
        return each_once(read_fields(msgs), MESSAGE_KEY, "kafka_ts")
    return read_fields(each_once(msgs, MESSAGE_KEY, "kafka_ts"))


def read_fields(m: DataFrame) -> DataFrame:
    """Every message row with its typed fields and ``reason`` (null when valid).

    Reasons in order: 'empty', 'too_few_fields' (under 6), 'empty_id' (uid or aid
    empty), 'bad_number' (event_type not an int, longitude or latitude not decimal).
    """
    parts = fields(F.col("value"), ",")
    n = F.size(parts)
    uid, aid = field(parts, 1), field(parts, 2)
    etype = int_text(field(parts, 4))
    lon, lat = decimal_text(field(parts, 5)), decimal_text(field(parts, 6))
    reason = (F.when(F.col("value").isNull() | (F.col("value") == ""), "empty")
              .when(n < 6, "too_few_fields")
              .when((uid == "") | (aid == ""), "empty_id")
              .when(etype.isNull() | lon.isNull() | lat.isNull(), "bad_number"))
    return m.select(*MESSAGE_KEY, "kafka_ts", "value", uid.alias("uid"), aid.alias("aid"),
                    field(parts, 3).alias("event_time"), etype.alias("event_type"),
                    lon.alias("longitude"), lat.alias("latitude"), reason.alias("reason"))


def valid_events(msgs: DataFrame, city: Callable[[Column], Column] = longitude_city) -> DataFrame:
    parsed = parse_messages(msgs)
    return (parsed.where(F.col("reason").isNull()).drop("reason")
            .withColumn("city", city(F.col("longitude"))))


def _msgs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "activity_msgs")


def activity_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot be parsed, each with the first failing reason."""
    p = parse_messages(_msgs(spark, base))
    return p.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")


def enrich_events(msgs: DataFrame, activities: DataFrame,
                  city: Callable[[Column], Column] = longitude_city,
                  quarantine_path: str | None = None) -> DataFrame:
    """Valid events with ``activity_name`` (or 'NotFound') and ``city``.

    Invalid messages are written with their reason to ``quarantine_path`` when given.
    """
    parsed = parse_messages(msgs)
    if quarantine_path:
        (parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    valid = parsed.where(F.col("reason").isNull())
    named = lookup(valid, activities, "aid", "name", "activity_name")
    return named.select(*MESSAGE_KEY, *EVENT, "activity_name",
                        city(F.col("longitude")).alias("city"))


def activity_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Parsed events with the activity name and the city; invalid ones quarantined."""
    return enrich_events(_msgs(spark, base), table(spark, base, "activities"),
                         quarantine_path=scratch_path(spark, "activity_quarantine"))


def longitude_resolver(longitude: float) -> str:
    """The default location rule as a Python resolver (one call per key)."""
    return "北京市" if longitude >= 100 else "深圳市"


def activity_enrich_resolver(spark: SparkSession, base: str,
                             resolver: Callable[[float], str] = longitude_resolver,
                             concurrency: int = 100, timeout_s: float = 3.0) -> DataFrame:
    """Enrichment whose city comes from a resolver called on the executors.

    The resolver stands for a remote location service: each Arrow batch calls it once
    per distinct longitude with ``concurrency`` calls in flight; a failing or slow call
    gives the city ''. Only the distinct longitudes cross into Python.
    """
    from eddy.operators.enrich import resolve
    parsed = parse_messages(_msgs(spark, base))
    valid = parsed.where(F.col("reason").isNull())
    named = lookup(valid, table(spark, base, "activities"), "aid", "name", "activity_name")
    located = resolve(named, ["longitude"], resolver, "city", fallback="",
                      concurrency=concurrency, timeout_s=timeout_s)
    return located.select(*MESSAGE_KEY, *EVENT, "activity_name", "city")


def count_events(events: DataFrame) -> DataFrame:
    """Events per (city, aid, event_type); partial aggregation absorbs hot activities."""
    return events.groupBy("city", "aid", "event_type").agg(F.count(F.lit(1)).alias("cnt"))


def activity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the counts kept current by the upsert and hash jobs."""
    return count_events(valid_events(_msgs(spark, base)))


def _in_arrival_blocks(msgs: DataFrame, rows: int) -> DataFrame:
    """Valid events with the block of arrival times, ``_arrival``, that they belong to. However busy
    a time or a key is, a block has about ``rows`` messages."""
    return with_block(valid_events(msgs), "kafka_ts", block_cuts(msgs, "kafka_ts", rows), "_arrival")


def activity_running_count(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every valid event, the running count of its (city, aid, event_type) in arrival
    order, with the uid and event time of the key's first event."""
    ev = _in_arrival_blocks(_msgs(spark, base), block_rows)
    keys = ["city", "aid", "event_type"]
    out = running(ev, keys, ARRIVAL,
                  [Agg("cnt", "rows"),
                   Agg("_first", "first", F.struct("uid", "event_time"))],
                  F.col("_arrival"))
    return out.select(*MESSAGE_KEY, *keys, F.col("_first.uid").alias("first_uid"),
                      F.col("_first.event_time").alias("first_event_time"), "cnt")


def user_activity_trail(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per user, the aids of their valid events in arrival order joined by ',' and the
    event count.

    Each (uid, time block) sorts and joins its own part; a user's parts are then joined in
    block order, so no task sorts a whole heavy user's events.
    """
    ev = _in_arrival_blocks(_msgs(spark, base), block_rows).withColumnRenamed("_arrival", "_blk")
    parts = ev.groupBy("uid", "_blk").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*ARRIVAL, "aid"))),
                                 lambda s: s["aid"]), ",").alias("_part"),
        F.count(F.lit(1)).alias("_n"))
    return parts.groupBy("uid").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "_part"))),
                                 lambda s: s["_part"]), ",").alias("trail"),
        F.sum("_n").alias("n"))


def activity_daily_slices(spark: SparkSession, base: str, start: str = "2024-05-06",
                          days: int = 3, event_types: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Events per day slice and event type over a fixed grid; empty slices give 0."""
    use_utc(spark)
    ev = valid_events(_msgs(spark, base))
    day = F.try_to_date(F.substring("event_time", 1, 10), "yyyy-MM-dd")
    first = F.lit(start).cast("date")
    # only days and types of the grid are counted, so the counts are bounded by the grid
    # (days x event types) and safe to broadcast
    counts = (ev.select(day.alias("day"), "event_type")
              .where(F.col("day").between(first, F.date_add(first, days - 1))
                     & F.col("event_type").isin(*event_types))
              .groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("events")))
    grid = (spark.range(days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("day"),
        F.explode(F.array(*[F.lit(t) for t in event_types])).alias("event_type")))
    joined = grid.join(F.broadcast(counts), ["day", "event_type"], "left")
    return joined.select(
        "day", F.col("event_type").cast("int").alias("event_type"),
        F.col("day").cast("timestamp").alias("slice_start"),
        F.date_add("day", 1).cast("timestamp").alias("slice_end"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def event_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, also with 'T' in place of the space; else null."""
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))


def activity_hourly_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Events per one-hour event-time window, city and event type."""
    use_utc(spark)
    ev = valid_events(_msgs(spark, base)).withColumn("_t", event_timestamp(F.col("event_time")))
    ev = reports.observe(ev, "activity_hourly_by_city",
                         unreadable_time=F.count(F.when(F.col("_t").isNull(), 1)))
    w = F.window(F.col("_t"), "1 hour")
    return (ev.where(F.col("_t").isNotNull())
            .groupBy(w.alias("w"), "city", "event_type").agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "city", "event_type", "events"))


# Reference statements in DuckDB SQL; ``_VALID`` states the message rules once.
_VALID = r"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM activity_msgs),
p AS (SELECT *, string_split(value, ',') AS f FROM m),
c AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, f,
    CASE WHEN value IS NULL OR value = '' THEN 'empty'
         WHEN len(f) < 6 THEN 'too_few_fields'
         WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
         WHEN NOT regexp_full_match(f[4], '-?[0-9]+') OR TRY_CAST(f[4] AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
           OR NOT regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           OR NOT regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_number'
    END AS reason
  FROM p),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, f[1] AS uid, f[2] AS aid, f[3] AS event_time,
    CAST(f[4] AS INTEGER) AS event_type, CAST(f[5] AS DOUBLE) AS longitude, CAST(f[6] AS DOUBLE) AS latitude,
    CASE WHEN CAST(f[5] AS DOUBLE) >= 100 THEN '北京市' ELSE '深圳市' END AS city
  FROM c WHERE reason IS NULL)
"""

ACTIVITY_BAD_MESSAGES_SQL = _VALID + """
SELECT kafka_partition, kafka_offset, value, reason FROM c WHERE reason IS NOT NULL"""

ACTIVITY_ENRICH_SQL = _VALID + """,
d AS (SELECT aid, min(name) AS name FROM activities GROUP BY aid)
SELECT v.kafka_partition, v.kafka_offset, v.uid, v.aid, v.event_time, v.event_type, v.longitude,
  v.latitude, CASE WHEN d.aid IS NULL THEN 'NotFound' ELSE d.name END AS activity_name, v.city
FROM v LEFT JOIN d ON v.aid = d.aid"""

ACTIVITY_COUNTS_SQL = _VALID + """
SELECT city, aid, event_type, count(*) AS cnt FROM v GROUP BY ALL"""

ACTIVITY_RUNNING_COUNT_SQL = _VALID + """
SELECT kafka_partition, kafka_offset, city, aid, event_type,
  first(uid) OVER w AS first_uid, first(event_time) OVER w AS first_event_time,
  count(*) OVER w AS cnt
FROM v WINDOW w AS (PARTITION BY city, aid, event_type ORDER BY kafka_ts, kafka_partition, kafka_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

USER_ACTIVITY_TRAIL_SQL = _VALID + """
SELECT uid, string_agg(aid, ',' ORDER BY kafka_ts, kafka_partition, kafka_offset) AS trail,
  count(*) AS n FROM v GROUP BY uid"""

ACTIVITY_DAILY_SLICES_SQL = _VALID + """,
g AS (SELECT CAST(DATE '2024-05-06' + CAST(d AS INTEGER) AS DATE) AS day, t AS event_type
      FROM range(3) r(d), (VALUES (1), (2), (3)) e(t)),
k AS (SELECT TRY_CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS day, event_type,
        count(*) AS events FROM v GROUP BY ALL)
SELECT g.day, CAST(g.event_type AS INTEGER) AS event_type, CAST(g.day AS TIMESTAMP) AS slice_start,
  CAST(g.day + 1 AS TIMESTAMP) AS slice_end, CAST(coalesce(k.events, 0) AS BIGINT) AS events
FROM g LEFT JOIN k ON g.day = k.day AND g.event_type = k.event_type"""

ACTIVITY_HOURLY_BY_CITY_SQL = _VALID + """,
t AS (SELECT *, coalesce(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(event_time, '%Y-%m-%dT%H:%M:%S')) AS ts FROM v)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  city, event_type, count(*) AS events FROM t WHERE ts IS NOT NULL GROUP BY ALL"""
