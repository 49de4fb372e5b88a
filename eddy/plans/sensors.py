"""Sensor reading jobs: running aggregates, count windows, event-time windows, sessions,
late-data detection, alerts, validation and per-sensor statistics.

``readings`` arrive in ``seq`` order; a row repeated with the same ``seq`` is one reading.
Order-dependent jobs use the block-wise scans of :mod:`eddy.operators.running`, which drop
the redeliveries inside the shuffle they already need. ``sensor_7`` alone holds about a
tenth of the rows, so nothing here places a whole sensor in one task.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy import reports
from eddy.functions.aggregates import geometric_mean, register_geometric_mean
from eddy.functions.text import render_reading
from eddy.functions.udfs import running_reduce
from eddy.operators.blocks import BLOCK_ROWS
from eddy.operators.running import (SEQ_BLOCK, Agg, count_windows, running, seq_block)
from eddy.operators.sessions import gap_sessions
from eddy.operators.sizing import tasks_for
from eddy.operators.transforms import require, select_tags, split_by_rule, tag
from eddy.session import scratch_path, use_utc
from eddy.sources.tables import table

READING = ["seq", "sensor_id", "ts_ms", "temperature"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "readings")


def unique_readings(df: DataFrame) -> DataFrame:
    """One row per ``seq`` (redelivered copies are exact). Copies are few, so rows are spread over
    enough tasks first; hash tables over whole file splits would save nothing."""
    return df.repartition(tasks_for(df), "seq").dropDuplicates(["seq"])


def event_time(ts_ms: str = "ts_ms") -> Column:
    return F.timestamp_millis(F.col(ts_ms))


# ---- running aggregates in arrival order ---------------------------------------------

def _running(df: DataFrame, aggs: list[Agg], block_size: int = SEQ_BLOCK) -> DataFrame:
    return running(df, ["sensor_id"], ["seq"], aggs, seq_block("seq", block_size),
                   distinct_on=["seq"])


def sensor_running_sum_of(df: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    out = _running(df.select(*READING), [Agg("running_sum", "sum", "temperature")], block_size)
    return out.select("seq", "sensor_id", "running_sum")


def sensor_running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative temperature sum of each sensor in arrival order, for every reading."""
    return sensor_running_sum_of(readings(spark, base))


def smoothed(so_far: float, temperature: float) -> float:
    """Exponential smoothing: each reading counts for a fifth."""
    return 0.8 * so_far + 0.2 * temperature


def sensor_running_reduce(spark: SparkSession, base: str, reducer=smoothed) -> DataFrame:
    """Folds each sensor's temperatures of 10 and more in arrival order with ``reducer``, a
    function of the result so far and the next temperature; one result per reading."""
    once = unique_readings(readings(spark, base).select("seq", "sensor_id", "temperature"))
    kept = once.where(
        ~F.isnan("temperature") & (F.col("temperature") >= 10))
    return running_reduce(kept, ["sensor_id"], ["seq"], "temperature", reducer, "reduced",
                          "double").select("seq", "sensor_id", "reduced")


def sensor_running_max_of(df: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    out = _running(df.select(*READING), [Agg("running_max", "max", "temperature")], block_size)
    return out.select("seq", "sensor_id", "running_max")


def sensor_running_max(spark: SparkSession, base: str) -> DataFrame:
    """Highest temperature each sensor has shown so far, for every reading."""
    return sensor_running_max_of(readings(spark, base))


def sensor_running_min_avg_of(df: DataFrame, block_size: int = SEQ_BLOCK) -> DataFrame:
    out = _running(df.select(*READING), [Agg("running_min", "min", "temperature"),
                                         Agg("_s", "sum", "temperature"),
                                         Agg("_c", "count", "temperature")], block_size)
    return out.select("seq", "sensor_id", "running_min",
                      (F.col("_s") / F.col("_c")).alias("running_avg"))


def sensor_running_min_avg(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and mean temperature of each sensor so far, for every reading."""
    return sensor_running_min_avg_of(readings(spark, base))


def sensor_running_peak_of(df: DataFrame, floor: float = 10.0,
                           block_size: int = SEQ_BLOCK) -> DataFrame:
    kept = df.select(*READING).where(F.col("temperature") >= floor)
    out = _running(kept, [Agg("peak_ts", "max", "ts_ms"), Agg("peak_temp", "max", "temperature")],
                   block_size)
    return out.select("seq", "sensor_id", "peak_ts", "peak_temp")


def sensor_running_peak(spark: SparkSession, base: str) -> DataFrame:
    """Latest timestamp and highest temperature so far of each sensor, each on its own,
    over readings of at least 10 degrees."""
    return sensor_running_peak_of(readings(spark, base))


# ---- count windows --------------------------------------------------------------------

def sensor_count_window_of(df: DataFrame, keys: list[str], size: int = 3,
                           block_size: int = SEQ_BLOCK) -> DataFrame:
    out = count_windows(df.select(*READING), keys, ["seq"], size,
                        seq_block("seq", block_size),
                        [F.sum("temperature").alias("temp_sum")], distinct_on=["seq"])
    return out.select(*keys, "window_no", "first_seq", "last_seq", "temp_sum")


def sensor_count_window(spark: SparkSession, base: str) -> DataFrame:
    """Temperature sums over every three consecutive readings of each sensor."""
    return sensor_count_window_of(readings(spark, base), ["sensor_id"])


def sensor_count_window_all(spark: SparkSession, base: str) -> DataFrame:
    """Temperature sums over every three consecutive readings of the whole stream."""
    return sensor_count_window_of(readings(spark, base), [])


# ---- plain aggregates --------------------------------------------------------------------

def sensor_geometric_mean(spark: SparkSession, base: str) -> DataFrame:
    """Geometric mean of each sensor's non-null temperatures.

    The job computes it with the mergeable built-in form and also registers the SQL name
    ``geo_mean`` in the session, so the same aggregate is callable from SQL.
    """
    register_geometric_mean(spark, "geo_mean")
    r = unique_readings(readings(spark, base).select(*READING))
    return r.groupBy("sensor_id").agg(geometric_mean("temperature").alias("geo_mean"),
                                      F.count("temperature").alias("n"))


def geometric_mean_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Geometric mean of 1..n for n = the row count of readings, over a number range."""
    n = readings(spark, base).count()
    return (spark.range(1, n + 1).agg(geometric_mean("id").alias("geo_mean"))
            .select(F.lit(n).cast("bigint").alias("n"), "geo_mean"))


def sensor_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC day: readings, null readings, lowest, highest and mean."""
    use_utc(spark)
    r = unique_readings(readings(spark, base).select(*READING))
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
    return r.groupBy("sensor_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("n_null"),
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"))


def sensor_high_alerts_per_minute(spark: SparkSession, base: str,
                                  threshold: float = 11.0) -> DataFrame:
    """High readings (above ``threshold``) per sensor and one-minute event-time window."""
    r = unique_readings(readings(spark, base).select(*READING)
                        .where(F.col("temperature") > threshold))
    w = F.window(event_time(), "1 minute")
    return r.groupBy("sensor_id", w.alias("w")).agg(F.count(F.lit(1)).alias("high_cnt")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "high_cnt")


def top_sensors_by_peak(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` sensors by highest temperature, ties by sensor id, ranked from 1."""
    peaks = (readings(spark, base).where(F.col("temperature").isNotNull())
             .groupBy("sensor_id").agg(F.max("temperature").alias("peak_temp")))
    # ordering then limiting plans a per-partition top-k merged into one small result;
    # the rank is numbered on those few rows only
    best = peaks.orderBy(F.desc("peak_temp"), F.asc("sensor_id")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("peak_temp"), F.asc("sensor_id")))
        .cast("int").alias("rank"), "sensor_id", "peak_temp")


# ---- event-time windows ----------------------------------------------------------------

def sensor_sliding_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 10-second event-time windows starting every 5 seconds."""
    r = unique_readings(readings(spark, base).select(*READING))
    w = F.window(event_time(), "10 seconds", "5 seconds")
    return r.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("temp_sum"),
        F.max("temperature").alias("temp_max")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "temp_sum", "temp_max")


def sensor_sliding_all(spark: SparkSession, base: str) -> DataFrame:
    """All sensors together, 10-second event-time windows starting every 5 seconds."""
    r = unique_readings(readings(spark, base).select(*READING))
    w = F.window(event_time(), "10 seconds", "5 seconds")
    return r.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("temp_sum")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "temp_sum")


def mark_late(df: DataFrame, size_ms: int, delay_ms: int,
              block_size: int = SEQ_BLOCK) -> DataFrame:
    """Flag readings whose event-time window had closed when they arrived.

    Before a reading arrives the watermark is the highest ``ts_ms`` among all earlier
    readings (smaller ``seq``) minus ``delay_ms``; the reading is late when the end of
    its ``size_ms`` window is at or below it. The highest earlier time is an exclusive
    running maximum over the whole stream, computed block-wise.
    """
    seen = running(df, [], ["seq"], [Agg("_max_before", "max", "ts_ms")],
                   seq_block("seq", block_size), frame="exclusive", distinct_on=["seq"])
    end = (F.floor(F.col("ts_ms") / size_ms) + 1) * size_ms
    return (seen.withColumn("window_end_ms", end.cast("bigint"))
            .withColumn("watermark_ms", (F.col("_max_before") - delay_ms).cast("bigint"))
            .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"),
                                           F.lit(False)))
            .drop("_max_before"))


def sensor_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings that missed their 5-second window under a 3-second delay."""
    marked = mark_late(readings(spark, base).select(*READING), 5000, 3000)
    return marked.where("late").select("seq", "sensor_id", "ts_ms", "window_end_ms",
                                       "watermark_ms")


def sensor_tumbling_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 5-second event-time windows with a 3-second delay; late readings are
    dropped and their number is reported."""
    marked = mark_late(readings(spark, base).select(*READING), 5000, 3000)
    marked = reports.observe(marked, "sensor_tumbling_event_time",
                             dropped_late=F.count(F.when(F.col("late"), 1)))
    kept = marked.where(~F.col("late"))
    w = F.window(event_time(), "5 seconds")
    return kept.groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("temp_sum")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "temp_sum")


def _low_marks(rows: pd.DataFrame, before: pd.DataFrame, partition: str, partitions: int) -> list:
    """For rows in arrival order, the lowest of all partitions' newest times before each row; None
    while a partition has sent nothing. ``before`` holds the newest times before the first row."""
    newest = dict(zip(before["_part"].tolist(), before["_newest"].tolist()))
    lowest = [(at, i, name) for i, (name, at) in enumerate(newest.items())]
    heapq.heapify(lowest)
    marks, ties = [], len(lowest)
    for name, at in zip(rows[partition].tolist(), rows["ts_ms"].tolist()):
        while lowest and newest[lowest[0][2]] != lowest[0][0]:
            heapq.heappop(lowest)  # that partition has newer readings by now
        marks.append(lowest[0][0] if lowest and len(newest) == partitions else None)
        if at > newest.get(name, -math.inf):
            newest[name] = at
            ties += 1
            heapq.heappush(lowest, (at, ties, name))
    return marks


def mark_late_partitioned(df: DataFrame, partition_col: str, size_ms: int, delay_ms: int,
                          block_size: int = SEQ_BLOCK) -> DataFrame:
    """Like :func:`mark_late`, with one watermark per source partition, of which there may be any
    number.

    Each partition's watermark follows its own highest earlier event time; the effective watermark
    is the lowest of them and exists only once every partition has delivered a reading, so an
    idle partition holds windows open. Blocks of the arrival order are worked through on their
    own, each from the partitions' newest times before it.
    """
    readings = unique_readings(df).withColumn("_blk", seq_block("seq", block_size))
    newest = df.groupBy(F.col(partition_col).alias("_part"), seq_block("seq", block_size).alias("_blk")).agg(
        F.max("ts_ms").alias("_max"))
    ends = df.agg(F.count_distinct(partition_col), F.max(seq_block("seq", block_size))).first()
    so_far = Window.partitionBy("_part").orderBy("_blk")
    # A partition's newest time holds for the blocks after it, up to its next block with readings.
    before = (newest.withColumn("_newest", F.max("_max").over(so_far))
              .withColumn("_next", F.coalesce(F.lead("_blk").over(so_far), F.lit(ends[1])))
              .where("_next > _blk")
              .select("_part", "_newest", F.explode(F.sequence(F.col("_blk") + 1, "_next")).alias("_blk")))

    def mark(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seq")
        marks = pd.array(_low_marks(rows, own, partition_col, ends[0]), dtype="Int64")
        return rows.assign(watermark_ms=marks - delay_ms)

    schema = ", ".join(f"`{c}` {kind}" for c, kind in [*readings.dtypes, ("watermark_ms", "long")])
    seen = readings.groupBy("_blk").cogroup(before.groupBy("_blk")).applyInPandas(mark, schema)
    end = (F.floor(F.col("ts_ms") / size_ms) + 1) * size_ms
    return (seen.drop("_blk").withColumn("window_end_ms", end.cast("bigint"))
            .withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False))))


def sensor_tumbling_partitioned_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 5-second event-time windows with a 3-second delay over the sharded
    source: a window closes only when every shard has passed its end."""
    marked = mark_late_partitioned(readings(spark, base).select(*READING, "shard"), "shard",
                                   5000, 3000)
    marked = reports.observe(marked, "sensor_tumbling_partitioned_watermark",
                             dropped_late=F.count(F.when(F.col("late"), 1)))
    w = F.window(event_time(), "5 seconds")
    return marked.where(~F.col("late")).groupBy("sensor_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("temp_sum")).select(
        "sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "temp_sum")


# ---- sessions --------------------------------------------------------------------------

def sessions_of(df: DataFrame, keys: list[str], gap_ms: int,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Event-time sessions per key: a reading more than ``gap_ms`` after the previous one
    (in time order) opens a new session; one exactly ``gap_ms`` later joins it. The end is
    the last reading plus the gap. Runs block-wise over time (:mod:`eddy.operators.sessions`).
    """
    s = gap_sessions(df, keys, "ts_ms", gap_ms, block_rows,
                     [F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("temp_sum")],
                     tiebreak=["seq"], distinct_on=["seq"])
    return s.select(*keys, F.timestamp_millis("session_first").alias("session_start"),
                    F.timestamp_millis(F.col("session_last") + gap_ms).alias("session_end"),
                    "n", "temp_sum")


def sensor_sessions_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, event-time sessions closed by 5 seconds without a reading."""
    return sessions_of(readings(spark, base).select(*READING), ["sensor_id"], 5000)


# ---- alerts and validation ------------------------------------------------------------

def alerts_of(df: DataFrame, floor: float = 10.0, threshold: float = 11.0,
              branches: tuple[str, ...] = ("high", "low")) -> DataFrame:
    """Readings of at least ``floor`` degrees tagged high (above ``threshold``) or low,
    labelled with a warning or OK; ``branches`` selects one branch or both."""
    r = unique_readings(df.select(*READING)).where(F.col("temperature") >= floor)
    t = F.col("temperature")
    tagged = select_tags(tag(r, {"high": t > threshold, "low": t <= threshold}), *branches)
    label = F.get(F.col("tags"), 0)
    return tagged.select(*READING, label.alias("tag"),
                         F.when(label == "high", "high temperature warning")
                         .otherwise("OK").alias("message"))


def sensor_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Cold readings dropped, the rest tagged high or low with a message."""
    return alerts_of(readings(spark, base))


ABSOLUTE_ZERO = -273.15


def validation_reason(temperature: Column) -> Column:
    return (F.when(temperature.isNull(), "null")
            .when(temperature <= ABSOLUTE_ZERO, "below absolute zero"))


def validate_readings(df: DataFrame, quarantine_path: str | None = None,
                      fail_fast: bool = False) -> DataFrame:
    """Good readings (temperature present and above absolute zero).

    Bad readings are written with their reason to ``quarantine_path``; with
    ``fail_fast`` the job instead fails with a message at the first bad reading.
    """
    r = unique_readings(df.select(*READING))
    if fail_fast:
        return require(r, validation_reason(F.col("temperature")).isNull(),
                       "reading failed validation: temperature null or below absolute zero")
    good, bad = split_by_rule(r, validation_reason(F.col("temperature")))
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return good


def sensor_readings_validated(spark: SparkSession, base: str,
                              quarantine_path: str | None = None) -> DataFrame:
    """Good readings passed on; bad ones quarantined with a reason."""
    return validate_readings(readings(spark, base),
                             quarantine_path or scratch_path(spark, "readings_quarantine"))


def reading_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every reading rendered as ``SensorReading(id,ts,temperature)`` text."""
    r = unique_readings(readings(spark, base).select(*READING))
    return r.select("seq", render_reading(F.col("sensor_id"), F.col("ts_ms"),
                                          F.col("temperature")).alias("value"))


# Reference statements of the same rules in DuckDB SQL over tables registered under their
# own names; the tests compare the jobs above with them.
_UNIQUE = "WITH r AS (SELECT DISTINCT ON (seq) * FROM readings)"
_CUMULATIVE = "OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

SENSOR_RUNNING_SUM_SQL = f"""{_UNIQUE}
SELECT seq, sensor_id, sum(temperature) {_CUMULATIVE} AS running_sum FROM r"""

SENSOR_RUNNING_MAX_SQL = f"""{_UNIQUE}
SELECT seq, sensor_id, max(temperature) {_CUMULATIVE} AS running_max FROM r"""

SENSOR_RUNNING_MIN_AVG_SQL = f"""{_UNIQUE}
SELECT seq, sensor_id, min(temperature) {_CUMULATIVE} AS running_min,
       avg(temperature) {_CUMULATIVE} AS running_avg FROM r"""

SENSOR_RUNNING_PEAK_SQL = f"""{_UNIQUE}, k AS (SELECT * FROM r WHERE temperature >= 10)
SELECT seq, sensor_id, max(ts_ms) {_CUMULATIVE} AS peak_ts,
       max(temperature) {_CUMULATIVE} AS peak_temp FROM k"""

SENSOR_COUNT_WINDOW_SQL = f"""{_UNIQUE},
n AS (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 3 + 1 AS window_no FROM r)
SELECT sensor_id, CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(temperature) AS temp_sum
FROM n GROUP BY sensor_id, window_no HAVING count(*) = 3"""

SENSOR_COUNT_WINDOW_ALL_SQL = f"""{_UNIQUE},
n AS (SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 3 + 1 AS window_no FROM r)
SELECT CAST(window_no AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(temperature) AS temp_sum
FROM n GROUP BY window_no HAVING count(*) = 3"""

SENSOR_GEOMETRIC_MEAN_SQL = f"""{_UNIQUE}
SELECT sensor_id,
  CASE WHEN count(temperature) = 0 THEN NULL
       WHEN count(temperature) = 1 THEN max(temperature)
       WHEN count(*) FILTER (WHERE temperature = 0) > 0 THEN 0.0
       WHEN count(*) FILTER (WHERE temperature < 0) % 2 = 1 THEN CAST('NaN' AS DOUBLE)
       ELSE exp(avg(ln(abs(temperature))) FILTER (WHERE temperature <> 0)) END AS geo_mean,
  count(temperature) AS n
FROM r GROUP BY sensor_id"""

GEOMETRIC_MEAN_OF_RANGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, exp(avg(ln(k))) AS geo_mean
FROM (SELECT range + 1 AS k FROM range((SELECT count(*) FROM readings)))"""

SENSOR_DAILY_STATS_SQL = f"""{_UNIQUE}
SELECT sensor_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE temperature IS NULL) AS n_null, min(temperature) AS min_temp,
  max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM r GROUP BY ALL"""

SENSOR_HIGH_ALERTS_PER_MINUTE_SQL = f"""{_UNIQUE}
SELECT sensor_id, make_timestamp(ts_ms // 60000 * 60000 * 1000) AS window_start,
  make_timestamp((ts_ms // 60000 + 1) * 60000 * 1000) AS window_end, count(*) AS high_cnt
FROM r WHERE temperature > 11.0 GROUP BY ALL"""

TOP_SENSORS_BY_PEAK_SQL = """
WITH p AS (SELECT sensor_id, max(temperature) AS peak_temp FROM readings
           WHERE temperature IS NOT NULL GROUP BY sensor_id)
SELECT CAST(row_number() OVER (ORDER BY peak_temp DESC, sensor_id) AS INTEGER) AS rank,
       sensor_id, peak_temp FROM p ORDER BY rank LIMIT 10"""

SENSOR_SLIDING_BY_SENSOR_SQL = f"""{_UNIQUE},
w AS (SELECT r.*, s AS ws FROM r, unnest([ts_ms // 5000 * 5000, ts_ms // 5000 * 5000 - 5000]) t(s))
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
  count(*) AS n, sum(temperature) AS temp_sum, max(temperature) AS temp_max
FROM w GROUP BY sensor_id, ws"""

SENSOR_SLIDING_ALL_SQL = f"""{_UNIQUE},
w AS (SELECT r.*, s AS ws FROM r, unnest([ts_ms // 5000 * 5000, ts_ms // 5000 * 5000 - 5000]) t(s))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
  count(*) AS n, sum(temperature) AS temp_sum
FROM w GROUP BY ws"""

_LATE = f"""{_UNIQUE},
m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
               AS watermark_ms, (ts_ms // 5000 + 1) * 5000 AS window_end_ms FROM r)"""

SENSOR_LATE_READINGS_SQL = f"""{_LATE}
SELECT seq, sensor_id, ts_ms, window_end_ms, watermark_ms FROM m WHERE window_end_ms <= watermark_ms"""

SENSOR_TUMBLING_EVENT_TIME_SQL = f"""{_LATE}
SELECT sensor_id, make_timestamp(ts_ms // 5000 * 5000 * 1000) AS window_start,
  make_timestamp((ts_ms // 5000 + 1) * 5000 * 1000) AS window_end, count(*) AS n,
  sum(temperature) AS temp_sum
FROM m WHERE watermark_ms IS NULL OR window_end_ms > watermark_ms GROUP BY ALL"""

SENSOR_SESSIONS_EVENT_TIME_SQL = f"""{_UNIQUE},
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT sensor_id, make_timestamp(min(ts_ms) * 1000) AS session_start,
  make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end, count(*) AS n, sum(temperature) AS temp_sum
FROM s GROUP BY sensor_id, sid"""

SENSOR_ALERTS_SQL = f"""{_UNIQUE}
SELECT seq, sensor_id, ts_ms, temperature,
  CASE WHEN temperature > 11.0 THEN 'high' ELSE 'low' END AS tag,
  CASE WHEN temperature > 11.0 THEN 'high temperature warning' ELSE 'OK' END AS message
FROM r WHERE temperature >= 10"""

SENSOR_READINGS_VALIDATED_SQL = f"""{_UNIQUE}
SELECT seq, sensor_id, ts_ms, temperature FROM r WHERE temperature > -273.15"""
