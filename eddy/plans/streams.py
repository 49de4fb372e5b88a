"""Streaming jobs: the tables are read as replayable file streams and every job keeps its
read positions and state in a checkpoint below ``spark.checkpoint.dir``.

Each job function takes a streaming DataFrame plus its sink settings and returns the
started query; the ``(spark, base)`` functions run a job over a whole table until the
input is drained and return what the sink then holds. Sinks are replay-safe: a replayed
micro-batch writes the same absolute values again (upserts and overwrites keyed by the
batch), so at-least-once delivery into them is effectively exactly once. Only the topic
sink is at-least-once by design: a replay may publish a message again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import double_text, field, fields, render_reading
from eddy.operators.enrich import lookup, resolve
from eddy.operators.transforms import require
from eddy.plans.activity import (EVENT, MESSAGE_KEY, count_events, event_timestamp, longitude_city,
                                 longitude_resolver, parse_messages, read_fields,
                                 valid_events)
from eddy.plans.changes import latest_images, parse_changes, row_images
from eddy.plans.words import LINE_KEY, word_rows
from eddy.session import scratch_path, use_utc
from eddy.sinks.files import stream_to_files
from eddy.sinks.jdbc import DERBY_PROPERTIES, derby_url, upsert_jdbc
from eddy.sinks.keyed import (current_rows, land_rows, last_per_key, read_hash, read_hashes,
                              write_hash)
from eddy.sinks.parts import WritePart, write_parts
from eddy.sources.jdbc import read_jdbc
from eddy.sources.tables import table, table_stream
from eddy.streaming.once import each_once, each_reading_once
from eddy.streaming.ordered import (fold_in_order, processing_time_sessions, send_heartbeat,
                                    typed_state, with_heartbeats)
from eddy.streaming.runner import holds_state, run_to_end, start_batches

READING = ["seq", "sensor_id", "ts_ms", "temperature"]


def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The reading stream as delivered, for sinks where a redelivery changes nothing."""
    return table_stream(spark, base, "readings").select(*READING)


def _readings(spark: SparkSession, base: str) -> DataFrame:
    """The reading stream with redeliveries (same seq) dropped in checkpointed state."""
    return _deliveries(spark, base).dropDuplicates(["seq"])


# ---- latest value per sensor: database upsert and hash -------------------------------

def latest_temperature_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str,
                               properties: dict | None = None, dialect: str = "derby"):
    """Keep ``(sensor_id, seq, temperature)`` of each sensor's last arrival in a table.

    Every micro-batch is reduced to its last reading per sensor and merged with a guard
    on ``seq``: a replayed or older batch never overwrites a newer arrival.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = last_per_key(batch.where(F.col("temperature").isNotNull())
                            .select("sensor_id", "seq", "temperature"), ["sensor_id"], "seq")
        upsert_jdbc(rows, url, table, ["sensor_id"], properties, dialect, guard="seq")

    return start_batches(stream, handle, checkpoint)


def sensor_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The table of latest arrived temperatures after the whole stream was applied."""
    work = scratch_path(spark, "sensor_latest_upsert")
    url = derby_url(f"{work}/db")
    run_to_end(latest_temperature_to_jdbc(_deliveries(spark, base), url, "SENSOR_LATEST",
                                          f"{work}/checkpoint", DERBY_PROPERTIES))
    return read_jdbc(spark, url, "SENSOR_LATEST", DERBY_PROPERTIES).select(
        "sensor_id", "temperature")


def latest_temperature_to_hash(stream: DataFrame, hashes: str, name: str,
                               checkpoint: str):
    """Hash ``name``: sensor_id -> text of its latest arrived temperature."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("temperature").isNotNull())
                .select("sensor_id", "seq", double_text(F.col("temperature")).alias("text")))
        write_hash(rows, hashes, batch_id, name, "sensor_id", "text", order="seq")

    return start_batches(stream, handle, checkpoint)


def sensor_latest_hash(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_path(spark, "sensor_latest_hash")
    run_to_end(latest_temperature_to_hash(_deliveries(spark, base), f"{work}/hash", "sensor_latest",
                                          f"{work}/checkpoint"))
    return read_hash(spark, f"{work}/hash", "sensor_latest")


# ---- search documents, topic messages, text files, user sink --------------------------

DOCUMENT = "doc_id string, sensor_id string, temperature string, timestamp string"


def reading_documents(df: DataFrame) -> DataFrame:
    """A search document per reading; every field is text, the id is the arrival seq."""
    return df.select(F.col("seq").cast("string").alias("doc_id"), "sensor_id",
                     double_text(F.col("temperature")).alias("temperature"),
                     F.col("ts_ms").cast("string").alias("timestamp"))


def index_documents(stream: DataFrame, index: str, checkpoint: str):
    """Index documents under their ``doc_id``: a replay overwrites, never duplicates."""
    return start_batches(reading_documents(stream), lambda b, i: land_rows(b, index, i), checkpoint)


def sensor_search_documents(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_path(spark, "sensor_search_documents")
    run_to_end(index_documents(_deliveries(spark, base), f"{work}/index", f"{work}/checkpoint"))
    return current_rows(spark, f"{work}/index", DOCUMENT, ["doc_id"])


def publish_to_folder(batch: DataFrame, topic_dir: str, batch_id: int) -> None:
    """Append one unkeyed message per row to a file-backed topic (at least once)."""
    batch.write.mode("append").parquet(f"{topic_dir}/batch={batch_id}")


def publish_to_kafka(batch: DataFrame, servers: str, topic: str) -> None:
    """Publish the ``value`` column to a Kafka topic (needs the Kafka connector jar)."""
    (batch.select(F.col("value").cast("string")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def readings_to_topic(stream: DataFrame, publish: Callable[[DataFrame, int], None],
                      checkpoint: str):
    """Publish every reading as ``SensorReading(id,ts,temperature)`` text."""
    rendered = stream.select("seq", render_reading(F.col("sensor_id"), F.col("ts_ms"),
                                                   F.col("temperature")).alias("value"))
    return start_batches(rendered, publish, checkpoint)


def sensor_messages_to_topic(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_path(spark, "sensor_topic")
    topic = f"{work}/topic"
    run_to_end(readings_to_topic(each_reading_once(_deliveries(spark, base)),
                                 lambda b, i: publish_to_folder(b, topic, i),
                                 f"{work}/checkpoint"))
    return spark.read.parquet(topic).select("seq", "value")


def sensor_lines_to_files(spark: SparkSession, base: str) -> DataFrame:
    """Render the reading stream into UTF-8 text files; the file sink's commit log keeps
    a restarted query from writing any batch twice."""
    work = scratch_path(spark, "sensor_lines")
    lines = each_reading_once(_deliveries(spark, base)).select(render_reading(
        F.col("sensor_id"), F.col("ts_ms"), F.col("temperature")).alias("value"))
    run_to_end(stream_to_files(lines, f"{work}/out", f"{work}/checkpoint", fmt="text"))
    return spark.read.text(f"{work}/out")


def write_lines(index: int, batches: Iterator[pa.RecordBatch], create: Callable[[str], BinaryIO]) -> None:
    """Writes a partition's rows as JSON lines that name the partition."""
    with create(f"part-{index:05}.jsonl") as out:
        for batch in batches:
            for row in batch.to_pylist():
                out.write(json.dumps({**row, "partition_index": index}, ensure_ascii=False).encode() + b"\n")


def readings_to_parts(readings: DataFrame, out: str, checkpoint: str, write_part: WritePart = write_lines):
    """Hands every micro-batch to a user's writer, in a folder named after the batch. A replayed batch
    has the same rows in the same partitions, so files that it landed before stay."""
    return start_batches(readings, lambda b, i: write_parts(b, f"{out}/batch={i}", write_part, replay=True),
                         checkpoint)


def sensor_partition_sink(spark: SparkSession, base: str) -> DataFrame:
    """Readings handed to a user-defined sink that records each row's partition index."""
    work = scratch_path(spark, "sensor_partition_sink")
    run_to_end(readings_to_parts(each_reading_once(_deliveries(spark, base)), f"{work}/out",
                                 f"{work}/checkpoint"))
    return spark.read.schema("partition_index int, seq bigint, sensor_id string, ts_ms bigint, "
                             "temperature double").json(f"{work}/out/batch=*")


def with_ingest_time(df: DataFrame, column: str = "ingest_ts") -> DataFrame:
    """Stamp rows with the time they entered the job (fixed per micro-batch)."""
    return df.withColumn(column, F.current_timestamp())


def sensor_ingest_time(spark: SparkSession, base: str) -> DataFrame:
    """Readings stamped with their ingestion time as they enter the stream."""
    work = scratch_path(spark, "sensor_ingest_time")
    stamped = with_ingest_time(each_reading_once(_deliveries(spark, base)))
    run_to_end(stream_to_files(stamped, f"{work}/out", f"{work}/checkpoint", fmt="parquet"))
    return spark.read.parquet(f"{work}/out")


# ---- processing-time windows ----------------------------------------------------------

def processing_time_windows(stream: DataFrame, keys: list[str], size: str,
                            slide: str | None = None) -> DataFrame:
    """Count and sum temperatures per ``keys`` in windows on the processing time. A window's
    state goes once a later batch starts after its end."""
    stamped = with_ingest_time(stream, "_proc_ts").withWatermark("_proc_ts", "0 seconds")
    w = F.window("_proc_ts", size, slide) if slide else F.window("_proc_ts", size)
    agg = stamped.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("temperature").alias("temp_sum"))
    return agg.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "n", "temp_sum")


def _run_windows(spark: SparkSession, base: str, label: str, keys: list[str], size: str,
                 slide: str | None = None) -> DataFrame:
    work = scratch_path(spark, label)
    windows = processing_time_windows(_readings(spark, base), keys, size, slide)
    run_to_end(start_batches(windows, lambda b, i: land_rows(b, f"{work}/windows", i),
                             f"{work}/checkpoint", output_mode="update"))
    schema = ", ".join(f"{c} {kind}" for c, kind in windows.dtypes)
    return current_rows(spark, f"{work}/windows", schema, [*keys, "window_start"])


def sensor_tumbling_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """All readings counted and summed in 5-second processing-time windows."""
    return _run_windows(spark, base, "tumbling_processing_time", [], "5 seconds")


def sensor_tumbling_by_sensor_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, readings counted and summed in 5-second processing-time windows."""
    return _run_windows(spark, base, "tumbling_by_sensor_processing_time", ["sensor_id"],
                        "5 seconds")


def sensor_sliding_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """All readings in 10-second processing-time windows starting every 5 seconds."""
    return _run_windows(spark, base, "sliding_processing_time", [], "10 seconds", "5 seconds")


def sensor_sessions_processing_time(spark: SparkSession, base: str, gap: int = 5000) -> DataFrame:
    """Per sensor, readings that are processed without a pause of ``gap`` milliseconds. After the
    last reading heartbeats let the stream go on until timers have closed every session."""
    work = scratch_path(spark, "sessions_processing_time")
    beats = f"{work}/heartbeats"
    while True:
        send_heartbeat(spark, beats, 0)
        readings = with_heartbeats(_readings(spark, base), "ts_ms", beats).where("seq IS NOT NULL")
        sessions = processing_time_sessions(readings, ["sensor_id"], "temperature", gap)
        with typed_state(spark, empty_batches=False):
            query = stream_to_files(sessions, f"{work}/out", f"{work}/checkpoint", fmt="parquet")
        if not holds_state(run_to_end(query)):
            return spark.read.schema(sessions.schema).parquet(f"{work}/out")
        time.sleep(gap / 1000)


# ---- activity counts kept current in a database and a hash ----------------------------

def activity_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "activity_msgs")


def activity_counts_to_jdbc(msgs: DataFrame, url: str, table: str, checkpoint: str,
                            city: Callable[[Column], Column] = longitude_city,
                            properties: dict | None = None, dialect: str = "derby"):
    """Counts per (city, aid, event_type) upserted after each micro-batch.

    The running counts live in the checkpointed aggregation state, so a restart goes on
    from the stored totals; each batch writes absolute counts, so a replay is harmless.
    """
    counts = count_events(valid_events(msgs, city))
    return start_batches(counts, lambda b, _i: upsert_jdbc(
        b, url, table, ["city", "aid", "event_type"], properties, dialect),
        checkpoint, output_mode="update")


def activity_counts_upsert(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_path(spark, "activity_counts_upsert")
    url = derby_url(f"{work}/db")
    run_to_end(activity_counts_to_jdbc(activity_stream(spark, base), url, "ACTIVITY_COUNTS",
                                       f"{work}/checkpoint", properties=DERBY_PROPERTIES))
    return read_jdbc(spark, url, "ACTIVITY_COUNTS", DERBY_PROPERTIES).select(
        "city", "aid", "event_type", "cnt")


def composite_field(*parts: Column) -> Column:
    """``a_b_c`` with a missing part written 'null', so distinct keys never collide."""
    return F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])


def activity_counts_to_hash(msgs: DataFrame, hashes: str, name: str, checkpoint: str,
                            city: Callable[[Column], Column] = longitude_city):
    counts = count_events(valid_events(msgs, city)).select(
        composite_field(F.col("city"), F.col("aid"), F.col("event_type")).alias("field"),
        F.col("cnt").cast("string").alias("value"))
    return start_batches(counts, lambda b, i: write_hash(b, hashes, i, name, "field", "value"),
                         checkpoint, output_mode="update")


def activity_counts_hash(spark: SparkSession, base: str) -> DataFrame:
    work = scratch_path(spark, "activity_counts_hash")
    run_to_end(activity_counts_to_hash(activity_stream(spark, base), f"{work}/hash", "activity_counts",
                                       f"{work}/checkpoint"))
    return read_hash(spark, f"{work}/hash", "activity_counts")


# ---- a hash for every user --------------------------------------------------------------

def user_profiles_to_hashes(msgs: DataFrame, hashes: str, checkpoint: str):
    """Keeps a hash ``user:<uid>`` per user: how many exposures, clicks and views, and the activity
    and time of the user's last event in arrival order."""
    events = parse_messages(msgs).where(F.col("reason").isNull())
    arrival = F.struct("kafka_ts", *MESSAGE_KEY)
    profile = events.groupBy("uid").agg(
        *(F.count_if(F.col("event_type") == kind).cast("string").alias(name)
          for kind, name in enumerate(("exposures", "clicks", "views"), 1)),
        F.max_by("aid", arrival).alias("last_aid"),
        F.max_by("event_time", arrival).alias("last_event_time"))
    fields = F.map_from_arrays(F.array(*(F.lit(c) for c in profile.columns[1:])),
                               F.array(*profile.columns[1:]))
    rows = profile.select(F.concat(F.lit("user:"), "uid").alias("user"), F.explode(fields))
    return start_batches(rows, lambda b, i: write_hash(b, hashes, i, F.col("user"), "key", "value"),
                         checkpoint, output_mode="update")


def user_profile_hashes(spark: SparkSession, base: str) -> DataFrame:
    """All users' hashes after the whole event stream was read, a row per hash and field."""
    work = scratch_path(spark, "user_profiles")
    run_to_end(user_profiles_to_hashes(activity_stream(spark, base), f"{work}/hashes",
                                       f"{work}/checkpoint"))
    return read_hashes(spark, f"{work}/hashes")


# ---- word counts ----------------------------------------------------------------------

def _line_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "text_lines").transform(each_once, LINE_KEY, "ingest_ts")


def stream_word_counts(lines: DataFrame, poison: str | None = None) -> DataFrame:
    """Running word counts of a line stream; a ``poison`` word fails the query."""
    occ = word_rows(lines)
    if poison is not None:
        occ = require(occ, F.col("word") != poison, f"poison word received: {poison}")
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_to_table(lines: DataFrame, counts: str, checkpoint: str, poison: str | None = None):
    """Lands the new count of every word a batch changes in the folder ``counts``."""
    return start_batches(stream_word_counts(lines, poison), lambda b, i: land_rows(b, counts, i),
                         checkpoint, output_mode="update")


def read_word_counts(spark: SparkSession, counts: str) -> DataFrame:
    return current_rows(spark, counts, "word string, cnt long", ["word"])


def word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies kept current while lines arrive; the final table."""
    work = scratch_path(spark, "word_count_stream")
    run_to_end(word_counts_to_table(_line_stream(spark, base), f"{work}/counts", f"{work}/checkpoint"))
    return read_word_counts(spark, f"{work}/counts")


def word_count_poison_restart(spark: SparkSession, base: str,
                              poison: str | None = None) -> DataFrame:
    """Running word counts that fail on a poison word (by default the feed's first word), and
    the totals after a restart that no longer rejects it: the batch that failed is read again
    on the same checkpoint, so no line is lost or counted twice."""
    work = scratch_path(spark, "word_count_poison")
    poison = poison or table(spark, base, "text_lines").transform(word_rows).agg(
        F.min("word")).first()[0]

    def start(rejected: str | None):
        return run_to_end(word_counts_to_table(_line_stream(spark, base), f"{work}/counts",
                                               f"{work}/checkpoint", poison=rejected))

    try:
        start(poison)
    except StreamingQueryException as failure:
        if "poison word received" not in str(failure):
            raise
        start(None)
    return read_word_counts(spark, f"{work}/counts")


def word_totals_to_hash_job(lines: DataFrame, hashes: str, name: str, checkpoint: str):
    counts = stream_word_counts(lines).select(F.col("word").alias("field"),
                                              F.col("cnt").cast("string").alias("value"))
    return start_batches(counts, lambda b, i: write_hash(b, hashes, i, name, "field", "value"),
                         checkpoint, output_mode="update")


def word_totals_to_hash(spark: SparkSession, base: str) -> DataFrame:
    """Word totals in a hash that stays correct across stops and restarts."""
    work = scratch_path(spark, "word_totals_hash")
    run_to_end(word_totals_to_hash_job(_line_stream(spark, base), f"{work}/hash", "word_totals",
                                       f"{work}/checkpoint"))
    return read_hash(spark, f"{work}/hash", "word_totals")


# ---- change capture: landing and snapshot merge ---------------------------------------

def land_changes(msgs: DataFrame, out: str, checkpoint: str):
    """Raw messages, each once, into Parquet folders by the UTC date of ``kafka_ts``."""
    raw = (each_once(msgs, MESSAGE_KEY, "kafka_ts")
           .withColumn("dt", F.to_date(F.col("kafka_ts"))))
    return stream_to_files(raw, out, checkpoint, fmt="parquet", partition_by=["dt"])


def change_landing_by_date(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    work = scratch_path(spark, "change_landing")
    run_to_end(land_changes(table_stream(spark, base, "change_msgs"), f"{work}/landing",
                            f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/landing").select(
        "kafka_partition", "kafka_offset", "kafka_ts", "value", "dt")


SNAPSHOT = ("table_name string, id long, fields map<string,string>, order struct<es_ms: long, "
            "kafka_partition: int, kafka_offset: long, row_no: int>, deleted boolean")


def merge_changes(msgs: DataFrame, target: str, checkpoint: str):
    """Apply each micro-batch of change messages to one table per source table below ``target``.

    A batch lands the last change per (table, id) in (es, partition, offset, row) order, deletes
    included. That order also decides between batches, so a replayed or late batch never undoes
    a newer change, even a delete that arrived before the insert it follows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_changes(batch).where(F.col("reason").isNull())
        last = latest_images(row_images(valid)).withColumn("deleted", F.col("op") == "DELETE")
        land_rows(last.select("table_name", "id", F.when(~F.col("deleted"), F.col("fields")).alias("fields"),
                              "order", "deleted"), target, batch_id, partition_by=("table_name",))

    return start_batches(msgs, handle, checkpoint)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The live rows of all merged source tables."""
    rows = current_rows(spark, target, SNAPSHOT, ["table_name", "id"], "order")
    return rows.where(~F.col("deleted")).select("table_name", "id", "fields")


def change_apply_snapshot_stream(spark: SparkSession, base: str) -> DataFrame:
    """The rows of every source table after the change stream was merged."""
    work = scratch_path(spark, "change_snapshot")
    run_to_end(merge_changes(table_stream(spark, base, "change_msgs"), f"{work}/rows",
                             f"{work}/checkpoint"))
    return read_snapshot(spark, f"{work}/rows")


# Reference statements of the final sink contents in DuckDB SQL over tables registered
# under their own names; the tests compare the jobs above with them.
_READINGS = "WITH r AS (SELECT DISTINCT ON (seq) * FROM readings)"

SENSOR_LATEST_UPSERT_SQL = _READINGS + """
SELECT sensor_id, arg_max(temperature, seq) AS temperature FROM r
WHERE temperature IS NOT NULL GROUP BY sensor_id"""

SENSOR_LATEST_HASH_SQL = _READINGS + """
SELECT sensor_id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value FROM r
WHERE temperature IS NOT NULL GROUP BY sensor_id"""

SENSOR_SEARCH_DOCUMENTS_SQL = _READINGS + """
SELECT CAST(seq AS VARCHAR) AS doc_id, sensor_id, CAST(temperature AS VARCHAR) AS temperature,
  CAST(ts_ms AS VARCHAR) AS timestamp FROM r"""

SENSOR_MESSAGES_TO_TOPIC_SQL = _READINGS + """
SELECT seq, 'SensorReading(' || sensor_id || ',' || CAST(ts_ms AS VARCHAR) || ','
  || coalesce(CAST(temperature AS VARCHAR), 'null') || ')' AS value FROM r"""

SENSOR_LINES_TO_FILES_SQL = _READINGS + """
SELECT 'SensorReading(' || sensor_id || ',' || CAST(ts_ms AS VARCHAR) || ','
  || coalesce(CAST(temperature AS VARCHAR), 'null') || ')' AS value FROM r"""

_WORD_COUNTS = """
WITH l AS (SELECT DISTINCT ON (src, pos) * FROM text_lines),
w AS (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM l)
"""

WORD_COUNT_STREAM_SQL = _WORD_COUNTS + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

WORD_TOTALS_TO_HASH_SQL = _WORD_COUNTS + """
SELECT word AS field, CAST(count(*) AS VARCHAR) AS value FROM w GROUP BY word"""

CHANGE_LANDING_BY_DATE_SQL = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value,
  CAST(kafka_ts AS DATE) AS dt FROM change_msgs"""


# ---- per-record running values in keyed state ----------------------------------------

def word_running_totals_stream(lines: DataFrame, out: str, checkpoint: str,
                               buckets: int | None = 64):
    """Each word occurrence with the running total of its word, kept in per-word state.

    Lines are (src, pos, ingest_ts, line) with redeliveries already dropped; within a
    micro-batch occurrences are taken in (ingest_ts, src, pos, word_no) order. Words are
    many, so their totals are held in ``buckets`` state groups (None: one group per word).
    """
    from eddy.streaming.state import running_state
    occ = word_rows(lines, keep=["ingest_ts", "src", "pos"])
    totals = running_state(occ, ["word"], ["ingest_ts", "src", "pos", "word_no"],
                           [("total", "rows", None)], ["src", "pos", "word_no", "word"],
                           buckets=buckets)
    return stream_to_files(totals, out, checkpoint, fmt="parquet")


def word_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """The running total of its word for every word of the feed, read as a stream."""
    work = scratch_path(spark, "word_running_totals")
    run_to_end(word_running_totals_stream(_line_stream(spark, base), f"{work}/totals",
                                          f"{work}/checkpoint"))
    return spark.read.schema("src string, pos long, word_no int, word string, total long").parquet(
        f"{work}/totals")


def sensor_running_stream(readings: DataFrame, out: str, checkpoint: str):
    """Running sum, minimum and maximum temperature per sensor for every reading."""
    from eddy.streaming.state import running_state
    running = running_state(readings, ["sensor_id"], ["seq"],
                            [("running_sum", "sum", "temperature"),
                             ("running_min", "min", "temperature"),
                             ("running_max", "max", "temperature")],
                            ["seq", "sensor_id"])
    return stream_to_files(running, out, checkpoint, fmt="parquet")


def event_time_windows_stream(readings: DataFrame, keys: list[str], size: str, delay: str,
                              out: str, checkpoint: str, slide: str | None = None):
    """Event-time windows on ``ts_ms`` under a watermark ``delay``, each emitted once
    (append mode) after the watermark passes its end; later readings are dropped."""
    timed = readings.withColumn("_t", F.timestamp_millis("ts_ms")).withWatermark("_t", delay)
    w = F.window("_t", size, slide) if slide else F.window("_t", size)
    agg = timed.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("temperature").alias("temp_sum"))
    rows = agg.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "n", "temp_sum")
    return stream_to_files(rows, out, checkpoint, fmt="parquet")


def event_time_sessions_stream(readings: DataFrame, keys: list[str], gap: str, delay: str,
                               out: str, checkpoint: str):
    """Event-time sessions closed by ``gap`` of silence, emitted once the watermark
    passes their end."""
    timed = readings.withColumn("_t", F.timestamp_millis("ts_ms")).withWatermark("_t", delay)
    s = F.session_window("_t", gap)
    agg = timed.groupBy(*keys, s.alias("s")).agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("temperature").alias("temp_sum"))
    rows = agg.select(*keys, F.col("s.start").alias("session_start"),
                      F.col("s.end").alias("session_end"), "n", "temp_sum")
    return stream_to_files(rows, out, checkpoint, fmt="parquet")


# ---- activity enrichment as a stream --------------------------------------------------

def enrich_stream(msgs: DataFrame, activities: DataFrame, out: str, quarantine: str,
                  checkpoint: str, resolver: Callable[[float], str | None] = longitude_resolver):
    """Enriched events and quarantined messages, written per micro-batch.

    Each batch writes into folders named by its batch id, replacing them on a replay, so
    after a restart every message lies in exactly one place exactly once. The dimension is
    read again for every batch, so renamed activities show up without a restart. A resolver
    call that fails or takes too long gives the city ''.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = read_fields(batch).persist()
        (parsed.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        named = lookup(parsed.where(F.col("reason").isNull()), activities, "aid", "name",
                       "activity_name")
        (resolve(named, ["longitude"], resolver, "city")
         .select(*MESSAGE_KEY, *EVENT, "activity_name", "city")
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
        parsed.unpersist()

    return start_batches(each_once(msgs, MESSAGE_KEY, "kafka_ts"), handle, checkpoint)


def enriched_and_quarantined(spark: SparkSession, out: str, quarantine: str) -> DataFrame:
    """Both outputs of :func:`enrich_stream` as one table, a row per message."""
    good = spark.read.parquet(out).drop("batch").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(quarantine).select(*MESSAGE_KEY, "reason")
    return good.unionByName(bad, allowMissingColumns=True)


def activity_enrich(spark: SparkSession, base: str,
                    resolver: Callable[[float], str | None] = longitude_resolver) -> DataFrame:
    """The enriched events after the whole message stream was read; the others are set aside
    with their reason."""
    work = scratch_path(spark, "activity_enrich")
    run_to_end(enrich_stream(activity_stream(spark, base), table(spark, base, "activities"),
                             f"{work}/enriched", f"{work}/quarantine", f"{work}/checkpoint",
                             resolver))
    return spark.read.parquet(f"{work}/enriched").drop("batch")


# ---- clicks that follow an exposure ----------------------------------------------------

def click_through_stream(msgs: DataFrame, out: str, checkpoint: str, delay: str,
                         within: str = "30 minutes"):
    """Lands every exposure, and once more with ``clicked`` true when the same user clicks
    the same activity within the given time.

    Events wait in the join's state until the watermark, ``delay`` behind the latest event
    time, shows that no partner can come any more. A redelivered exposure is landed again
    under the same message key, so readers take each key once; this needs no state.
    """
    events = (read_fields(msgs)
              .select(*MESSAGE_KEY, "uid", "aid", "event_type", "reason",
                      event_timestamp(F.col("event_time")).alias("event_at"))
              .where(F.col("event_at").isNotNull()).withWatermark("event_at", delay))

    def valid(event_type: int) -> DataFrame:
        # The type is cheap to read and spares the other events the checks behind the reason
        return (events.where(F.col("event_type") == event_type).where(F.col("reason").isNull())
                .drop("event_type", "reason"))

    shown = valid(1)
    clicks = valid(2).select(F.col("uid").alias("click_uid"), F.col("aid").alias("click_aid"),
                             F.col("event_at").alias("click_at"))
    followed = shown.join(clicks, F.expr(
        "uid = click_uid AND aid = click_aid AND click_at >= event_at "
        f"AND click_at <= event_at + INTERVAL {within}"), "left_semi")
    rows = (shown.withColumn("clicked", F.lit(False))
            .unionByName(followed.withColumn("clicked", F.lit(True))))
    return stream_to_files(rows, out, checkpoint, fmt="parquet")


def click_through_rates(landed: DataFrame) -> DataFrame:
    """Exposures per hour of event time and activity, and the share that was clicked."""
    once = landed.groupBy(*MESSAGE_KEY, "aid", "event_at").agg(F.max("clicked").alias("clicked"))
    counts = once.groupBy(F.window("event_at", "1 hour").alias("w"), "aid").agg(
        F.count("*").alias("exposures"), F.count_if("clicked").alias("clicked"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "aid", "exposures", "clicked",
                         (F.col("clicked") / F.col("exposures")).alias("click_rate"))


def activity_click_through_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Click-through per hour and activity after the whole stream was read. A replayed table
    can deliver events as late as its event times lie apart, so that is the allowed delay."""
    use_utc(spark)
    work = scratch_path(spark, "click_through")
    at = F.unix_timestamp(event_timestamp(field(fields(F.col("value"), ","), 3)))
    apart = table(spark, base, "activity_msgs").agg(F.max(at) - F.min(at)).first()[0] or 0
    run_to_end(click_through_stream(activity_stream(spark, base), f"{work}/exposures",
                                    f"{work}/checkpoint", delay=f"{apart + 1} seconds"))
    return click_through_rates(spark.read.schema(
        "kafka_partition int, kafka_offset long, uid string, aid string, event_at timestamp, "
        "clicked boolean").parquet(f"{work}/exposures"))


# ---- a user's function over the readings of each sensor, in order -----------------------

def fold_table(readings: DataFrame, newest: int | None, order: str, fn: Callable, schema: str,
               state: str, delay: int, work: str, **options) -> DataFrame:
    """Runs :func:`fold_in_order` per sensor over a stream of readings that ends with ``newest``: a
    last heartbeat lets the newest readings through. Run again on the same ``work`` folder, it
    goes on where it stopped."""
    spark, beats = readings.sparkSession, f"{work}/heartbeats"
    for last in [None] if newest is None else [None, newest + delay]:
        send_heartbeat(spark, beats, last)
        folded = fold_in_order(with_heartbeats(readings, order, beats), ["sensor_id"], order, fn,
                               schema, state, delay, **options)
        with typed_state(spark):
            query = stream_to_files(folded, f"{work}/out", f"{work}/checkpoint", fmt="parquet")
        run_to_end(query)
    return spark.read.schema(schema).parquet(f"{work}/out")


def _newest(spark: SparkSession, base: str, column: str) -> int | None:
    return table(spark, base, "readings").agg(F.max(column)).first()[0]


INCIDENT = ("sensor_id string, first_seq long, last_seq long, started_ms long, ended_ms long, "
            "readings long, peak_temp double")
INCIDENT_RUN = "first_seq long, last_seq long, started_ms long, ended_ms long, readings long, peak_temp double"


def high_incident(reading: dict, run: tuple | None, limit: float = 11.0) -> tuple[list, tuple | None]:
    """Gathers a sensor's readings above ``limit``; the next one at or below it closes them."""
    seq, at, heat = reading["seq"], reading["ts_ms"], reading["temperature"]
    if heat <= limit:
        return ([(reading["sensor_id"], *run)] if run else []), None
    if run is None:
        return [], (seq, seq, at, at, 1, heat)
    first, _, start, end, count, peak = run
    return [], (first, seq, min(start, at), max(end, at), count + 1, max(peak, heat))


def sensor_high_incidents(spark: SparkSession, base: str,
                          fn: Callable[[dict, tuple | None], tuple] = high_incident,
                          delay: int = 100_000) -> DataFrame:
    """Every closed run of high temperatures per sensor, in arrival order; readings below 10 do not
    count. Files may bring a reading up to ``delay`` arrivals late."""
    use_utc(spark)
    kept = table_stream(spark, base, "readings").select(*READING).where(
        (F.col("temperature") >= 10) & ~F.isnan("temperature"))
    found = fold_table(kept, _newest(spark, base, "seq"), "seq", fn, INCIDENT, INCIDENT_RUN, delay,
                       scratch_path(spark, "sensor_incidents"))
    return found.select(
        "sensor_id", "first_seq", "last_seq", F.timestamp_millis("started_ms").alias("started_at"),
        F.timestamp_millis("ended_ms").alias("ended_at"), "readings", "peak_temp")


OUTAGE = "sensor_id string, silent_since long, back_at long"


def sensor_outages(spark: SparkSession, base: str, silence: int = 3_600_000,
                   delay: int = 3 * 3_600_000) -> DataFrame:
    """Every silence of a sensor of more than ``silence`` milliseconds of event time while others go
    on, and when it came back. The alert is landed during the silence, with ``back_at`` open, and
    again with it when the sensor is back. Readings may come up to ``delay`` milliseconds late."""
    use_utc(spark)

    def after_silence(reading: dict, last: tuple | None) -> tuple[list, tuple]:
        at = reading["ts_ms"]
        gone = last is not None and at - last[0] > silence
        return [(reading["sensor_id"], last[0], at)] if gone else [], (at,)

    def alert(key: tuple, last: tuple) -> list:
        return [(key[0], last[0], None)]

    readings = table_stream(spark, base, "readings").select("sensor_id", "ts_ms")
    landed = fold_table(readings, _newest(spark, base, "ts_ms"), "ts_ms", after_silence, OUTAGE,
                        "last_ms long", delay, scratch_path(spark, "sensor_outages"),
                        silence=silence, alarm=alert)
    return landed.groupBy("sensor_id", F.timestamp_millis("silent_since").alias("silent_since")).agg(
        F.timestamp_millis(F.max("back_at")).alias("back_at"))


SENSOR_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT sensor_id, ts_ms FROM readings),
n AS (SELECT sensor_id, ts_ms, lead(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS next_ms,
  max(ts_ms) OVER () AS newest FROM t)
SELECT sensor_id, make_timestamp(ts_ms * 1000) AS silent_since,
  make_timestamp(next_ms * 1000) AS back_at
FROM n WHERE coalesce(next_ms, newest) - ts_ms > 3600000"""
