import os
import time

import pytest
from pyspark.sql import functions as F

from eddy.plans import streams, words
from eddy.sources.tables import table_stream
from eddy.streaming.runner import run_to_end
from tests.oracle import rows_of, same_rows


def _split(spark, src_base, name, dest_base, parts, order):
    """Write a table as ``parts`` files in ``order``, so a stream reads it in batches.

    A file stream takes files oldest first, so the files get modification times in the
    order of their ranges, as files of a real feed would.
    """
    folder = f"{dest_base}/{name}.parquet"
    (spark.read.parquet(f"{src_base}/{name}.parquet").repartitionByRange(parts, order)
     .write.parquet(folder))
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    now = time.time()
    for i, f in enumerate(files):
        os.utime(f"{folder}/{f}", (now - 100 + i, now - 100 + i))


def test_word_counts_stream_equals_batch(spark, odd, tmp):
    _split(spark, odd, "text_lines", tmp, 4, "ingest_ts")
    lines = table_stream(spark, tmp, "text_lines", max_files_per_trigger=1).dropDuplicates(["src", "pos"])
    q = run_to_end(streams.word_counts_to_table(lines, f"{tmp}/counts", f"{tmp}/ckpt"))
    assert len(q.recentProgress) >= 4
    batch = words.word_counts(spark.read.parquet(f"{odd}/text_lines.parquet").dropDuplicates(["src", "pos"]))
    same_rows(rows_of(streams.read_word_counts(spark, f"{tmp}/counts")), rows_of(batch))


def test_poison_word_fails_and_restart_resumes(spark, tmp):
    # made-up feed: the second file carries a poison word
    src = f"{tmp}/feed/text_lines.parquet"
    schema = "src string, pos bigint, ingest_ts timestamp, line string"
    import datetime as dt
    t0 = dt.datetime(2024, 5, 6)
    spark.createDataFrame([("f", 0, t0, "a b a")], schema).coalesce(1).write.parquet(f"{src}/p=1")
    spark.createDataFrame([("f", 1, t0, "b BOOM c")], schema).coalesce(1).write.parquet(f"{src}/p=2")

    def run():
        lines = (spark.readStream.schema("src string, pos bigint, ingest_ts timestamp, line string")
                 .option("maxFilesPerTrigger", 1).parquet(f"{src}/p=*"))
        return run_to_end(streams.word_counts_to_table(lines, f"{tmp}/counts", f"{tmp}/ckpt", poison="BOOM"))

    with pytest.raises(Exception, match="poison"):
        run()
    assert dict(streams.read_word_counts(spark, f"{tmp}/counts").collect()) == {"a": 2, "b": 1}
    # the bad record is fixed in place; the restart replays the failed batch once
    fixed = spark.createDataFrame([("f", 1, t0, "b c")], schema)
    for name in os.listdir(f"{src}/p=2"):
        if name.endswith(".parquet"):
            path = f"{src}/p=2/{name}"
    fixed.toPandas().to_parquet(path, index=False)
    crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    if os.path.exists(crc):
        os.remove(crc)  # the checksum of the file this test just rewrote
    run()
    assert dict(streams.read_word_counts(spark, f"{tmp}/counts").collect()) == {"a": 2, "b": 2, "c": 1}


def test_change_batches_land_by_source_table(spark, odd, tmp):
    run_to_end(streams.merge_changes(table_stream(spark, odd, "change_msgs"), f"{tmp}/rows", f"{tmp}/ckpt"))
    assert {f for f in os.listdir(f"{tmp}/rows") if f.startswith("table_name=")} == {
        "table_name=t_order", "table_name=t_member", "table_name=t_coupon"}


def test_change_merge_stream_equals_brute_force(spark, odd, tmp):
    from tests.test_changes import snapshot_brute_force
    _split(spark, odd, "change_msgs", tmp, 3, "kafka_ts")
    msgs = table_stream(spark, tmp, "change_msgs", max_files_per_trigger=1)
    run_to_end(streams.merge_changes(msgs, f"{tmp}/rows", f"{tmp}/ckpt"))
    got = [(r["table_name"], r["id"], tuple(sorted(r["fields"].items())))
           for r in streams.read_snapshot(spark, f"{tmp}/rows").collect()]
    same_rows(got, snapshot_brute_force(spark, odd))


def test_word_running_totals_in_state_equal_batch(spark, tmp):
    import datetime as dt
    # made-up feed in two files: repeats across and within lines, a redelivered line
    t = [dt.datetime(2024, 5, 6, 0, 0, s) for s in range(6)]
    first = [("f0", 0, t[0], "a b a"), ("f1", 0, t[1], "b  c"), ("f0", 0, t[0], "a b a")]
    second = [("f0", 1, t[2], "a\tb c"), ("f1", 1, t[3], ""), ("f0", 2, t[4], " c a ")]
    schema = "src string, pos bigint, ingest_ts timestamp, line string"
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/text_lines.parquet/b={i}")
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
             .parquet(f"{tmp}/text_lines.parquet/b=*").dropDuplicates(["src", "pos"]))
    run_to_end(streams.word_running_totals_stream(lines, f"{tmp}/out", f"{tmp}/ckpt", buckets=None))
    got = rows_of(spark.read.parquet(f"{tmp}/out").select("src", "pos", "word_no", "word", "total"))
    same_rows(got, rows_of(words.word_running_totals(spark, tmp)))
    assert ("f0", 2, 2, "a", 3) in got  # "a\tb" is one word


def test_sensor_running_state_equals_batch(spark, odd, tmp):
    from eddy.plans import sensors
    _split(spark, odd, "readings", tmp, 3, "seq")
    r = table_stream(spark, tmp, "readings", max_files_per_trigger=1).select(*streams.READING).dropDuplicates(["seq"])
    run_to_end(streams.sensor_running_stream(r, f"{tmp}/out", f"{tmp}/ckpt"))
    got = rows_of(spark.read.parquet(f"{tmp}/out").select("seq", "sensor_id", "running_sum"))
    same_rows(got, rows_of(sensors.sensor_running_sum(spark, odd)))


def test_event_time_tumbling_window_fixture(spark, tmp):
    # the 5 s window example: value 1 for a, b, c, d at 1000 ms, value 2 for a, b, c at
    # 4999 ms; a later reading at 5000 ms moves the watermark past the window end
    os.makedirs(f"{tmp}/in")
    schema = "seq bigint, sensor_id string, ts_ms bigint, temperature double"
    stream = spark.readStream.schema(schema).parquet(f"{tmp}/in")
    batches = [[(1, "a", 1000, 1.0), (2, "b", 1000, 1.0), (3, "c", 1000, 1.0), (4, "d", 1000, 1.0),
                (5, "a", 4999, 2.0), (6, "b", 4999, 2.0), (7, "c", 4999, 2.0)],
               [(8, "a", 5000, 0.0)], [(9, "a", 5001, 0.0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/in/b{i}")
    # file streams list sub-folders only with a glob; read each batch folder in turn
    for i in range(len(batches)):
        s = spark.readStream.schema(schema).parquet(f"{tmp}/in/b*")
        run_to_end(streams.event_time_windows_stream(s, ["sensor_id"], "5 seconds", "0 seconds",
                                                     f"{tmp}/out", f"{tmp}/ckpt"))
    got = sorted((r.sensor_id, r.temp_sum) for r in spark.read.parquet(f"{tmp}/out").collect())
    assert got == [("a", 3.0), ("b", 3.0), ("c", 3.0), ("d", 1.0)]
    assert stream is not None


def _two_parts(spark, odd, name, tmp, order):
    """Write a table in two halves; the second is published only when asked."""
    df = spark.read.parquet(f"{odd}/{name}.parquet").repartitionByRange(2, order)
    df.write.parquet(f"{tmp}/staged")
    parts = sorted(f for f in os.listdir(f"{tmp}/staged") if f.startswith("part-"))
    os.makedirs(f"{tmp}/{name}.parquet")
    os.link(f"{tmp}/staged/{parts[0]}", f"{tmp}/{name}.parquet/{parts[0]}")
    return lambda: os.link(f"{tmp}/staged/{parts[1]}", f"{tmp}/{name}.parquet/{parts[1]}")


def test_enrich_stream_lands_every_message_once(spark, odd, tmp):
    from eddy.plans import activity
    _split(spark, odd, "activity_msgs", tmp, 3, "kafka_ts")
    msgs = lambda: table_stream(spark, tmp, "activity_msgs", max_files_per_trigger=1)
    dim = spark.read.parquet(f"{odd}/activities.parquet")
    run_to_end(streams.enrich_stream(msgs(), dim, f"{tmp}/out", f"{tmp}/q", f"{tmp}/ckpt"))
    run_to_end(streams.enrich_stream(msgs(), dim, f"{tmp}/out", f"{tmp}/q", f"{tmp}/ckpt"))
    got = rows_of(spark.read.parquet(f"{tmp}/out").drop("batch"))
    same_rows(got, rows_of(activity.activity_enrich(spark, odd)))
    bad = spark.read.parquet(f"{tmp}/q").drop("batch")
    same_rows(rows_of(bad), rows_of(activity.activity_bad_messages(spark, odd)))


def test_bucketed_state_equals_batch_on_the_feed(spark, odd, tmp):
    buckets = 7
    _split(spark, odd, "text_lines", tmp, 3, "ingest_ts")
    lines = table_stream(spark, tmp, "text_lines", max_files_per_trigger=1).dropDuplicates(["src", "pos"])
    run_to_end(streams.word_running_totals_stream(lines, f"{tmp}/out", f"{tmp}/ckpt", buckets=buckets))
    got = rows_of(spark.read.parquet(f"{tmp}/out").select("src", "pos", "word_no", "word", "total"))
    same_rows(got, rows_of(words.word_running_totals(spark, odd)))


def test_event_time_sessions_stream_fixture(spark, tmp):
    # the session example with a 5 s gap and no delay, offsets from 1594829800000 ms;
    # a later reading in a second file moves the watermark past the open sessions
    base = 1594829800000
    schema = "seq bigint, sensor_id string, ts_ms bigint, temperature double"
    first = [(1, "a", base + 1000, 1.0), (2, "b", base + 2000, 1.0), (3, "a", base + 1000, 2.0),
             (4, "b", base + 2000, 3.0), (5, "a", base + 7000, 1.0)]
    later = [(6, "c", base + 60000, 0.0)]
    for i, rows in enumerate((first, later)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp}/in/b={i}")
        s = spark.readStream.schema(schema).parquet(f"{tmp}/in/b=*")
        run_to_end(streams.event_time_sessions_stream(s, ["sensor_id"], "5 seconds", "0 seconds",
                                                      f"{tmp}/out", f"{tmp}/ckpt"))
    got = sorted((r.sensor_id, int(r.session_start.timestamp() * 1000) - base,
                  int(r.session_end.timestamp() * 1000) - base, r.n, r.temp_sum)
                 for r in spark.read.parquet(f"{tmp}/out").collect())
    assert ("a", 1000, 6000, 2, 3.0) in got and ("b", 2000, 7000, 2, 4.0) in got
    assert all(g[0] != "c" for g in got)  # the latest session stays open


def test_processing_time_windows_hold_every_reading(spark, odd):
    """Which window a reading falls into depends on the clock; the totals do not."""
    r = spark.read.parquet(f"{odd}/readings.parquet").dropDuplicates(["seq"]).where("NOT isnan(temperature) OR temperature IS NULL")
    totals = lambda df, *keys: sorted((*(x[k] for k in keys), x["n"], round(x["s"] or 0, 3)) for x in df.groupBy(
        *keys).agg(F.sum("n").alias("n"), F.sum("temp_sum").alias("s")).collect())
    one = r.withColumn("n", F.lit(1)).withColumnRenamed("temperature", "temp_sum")
    all_rows = streams.sensor_tumbling_processing_time(spark, odd)
    assert totals(all_rows)[0][0] == spark.read.parquet(f"{odd}/readings.parquet").select("seq").distinct().count()
    spans = all_rows.selectExpr("window_end - window_start = INTERVAL 5 SECONDS").distinct().collect()
    assert [x[0] for x in spans] == [True]
    by_sensor = streams.sensor_tumbling_by_sensor_processing_time(spark, odd)
    sessions = streams.sensor_sessions_processing_time(spark, odd, gap=1000).withColumnRenamed("total", "temp_sum")
    assert totals(by_sensor, "sensor_id") == totals(sessions, "sensor_id") == totals(one, "sensor_id")
    sliding = streams.sensor_sliding_processing_time(spark, odd)
    assert totals(sliding)[0][0] == 2 * totals(all_rows)[0][0]


def test_readings_reach_a_users_sink_once(spark, odd, tmp):
    kind = "partition_index int, seq long, sensor_id string, ts_ms long, temperature double"
    _split(spark, odd, "readings", tmp, 2, "seq")
    once = streams.each_reading_once(table_stream(spark, tmp, "readings", max_files_per_trigger=1).select(*streams.READING), delay="3 days")
    run_to_end(streams.readings_to_parts(once, f"{tmp}/out", f"{tmp}/ckpt"))
    last = max(int(c) for c in os.listdir(f"{tmp}/ckpt/commits") if c.isdigit())
    for name in (last, f".{last}.crc"):  # the last batch runs again
        os.remove(f"{tmp}/ckpt/commits/{name}")
    run_to_end(streams.readings_to_parts(once, f"{tmp}/out", f"{tmp}/ckpt"))
    got = spark.read.schema(kind + ", _name string").json(f"{tmp}/out/batch=*").withColumn("_name", F.input_file_name())
    assert got.where("_name NOT LIKE concat('%part-', lpad(partition_index, 5, '0'), '.jsonl')").count() == 0
    rows = spark.read.parquet(f"{odd}/readings.parquet").select(*streams.READING).dropDuplicates(["seq"])
    same_rows(rows_of(got.select(*streams.READING)), rows_of(rows))


def test_ingested_readings_keep_their_fields(spark, odd):
    stamped = streams.sensor_ingest_time(spark, odd)
    assert stamped.where("ingest_ts IS NULL OR ingest_ts > current_timestamp()").count() == 0
    rows = spark.read.parquet(f"{odd}/readings.parquet").select(*streams.READING).dropDuplicates(["seq"])
    same_rows(rows_of(stamped.select(*streams.READING)), rows_of(rows))
