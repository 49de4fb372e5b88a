"""Jobs over all message feeds: what arrived of each source partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.sources.tables import table

# The feeds' columns for source partition, position, arrival time and content.
FEEDS = {"activity": ("activity_msgs", "kafka_partition", "kafka_offset", "kafka_ts", "value"),
         "change": ("change_msgs", "kafka_partition", "kafka_offset", "kafka_ts", "value"),
         "text": ("text_lines", "src", "pos", "ingest_ts", "line")}

FEED_DELIVERY_SQL = """
WITH rows AS (
  SELECT 'activity' AS feed, CAST(kafka_partition AS VARCHAR) AS source_partition,
    kafka_offset AS position, kafka_ts AS arrived, value AS content FROM activity_msgs
  UNION ALL SELECT 'change', CAST(kafka_partition AS VARCHAR), kafka_offset, kafka_ts, value
    FROM change_msgs
  UNION ALL SELECT 'text', src, pos, ingest_ts, line FROM text_lines)
SELECT feed, source_partition, count(DISTINCT position) AS messages,
  count(*) - count(DISTINCT position) AS copies, min(position) AS first_position,
  max(position) AS last_position,
  max(position) - min(position) + 1 - count(DISTINCT position) AS missing,
  count(DISTINCT position) FILTER (coalesce(content, '') = '') AS empty, max(arrived) AS last_time
FROM rows GROUP BY feed, source_partition"""


def feed_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and source partition: messages, repeats, gaps, empty messages and the latest
    arrival. Copies of a message meet first, so a busy partition is spread by position."""
    rows = None
    for feed, (name, source, position, at, content) in FEEDS.items():
        one = table(spark, base, name).select(
            F.lit(feed).alias("feed"), F.col(source).cast("string").alias("source_partition"),
            F.col(position).alias("position"), F.col(at).alias("at"),
            (F.coalesce(content, F.lit("")) == "").alias("blank"))
        rows = one if rows is None else rows.unionByName(one)
    messages = rows.groupBy("feed", "source_partition", "position").agg(
        F.count("*").alias("n"), F.max("at").alias("at"), F.max("blank").alias("blank"))
    first, last, count = F.min("position"), F.max("position"), F.count("*")
    return messages.groupBy("feed", "source_partition").agg(
        count.alias("messages"), (F.sum("n") - count).alias("copies"),
        first.alias("first_position"), last.alias("last_position"),
        (last - first + 1 - count).alias("missing"), F.count_if("blank").alias("empty"),
        F.max("at").alias("last_time"))
