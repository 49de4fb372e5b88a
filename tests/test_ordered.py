"""Keyed state against plain loops, with rows that arrive late, twice or not at all."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql.streaming import StreamingQuery

from eddy.plans import streams
from eddy.streaming import ordered

ROW = "seq long, sensor_id string, heat double"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def put(spark, folder, rows, schema=ROW):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def remember(row, saved):
    """Returns each row with the order values seen so far."""
    seen = (saved[0] if saved else "") + f"{row['seq']},"
    return [(row["sensor_id"], row["seq"], row["heat"], seen)], (seen,)


def test_the_session_job_stops_no_running_batch(spark, tmp, monkeypatch):
    def stop(query):
        pytest.fail("a batch that is stopped ends its executors")

    monkeypatch.setattr(StreamingQuery, "stop", stop)
    put(spark, f"{tmp}/readings.parquet", HOT, "seq long, sensor_id string, ts_ms long, temperature double")
    found = streams.sensor_sessions_processing_time(spark, tmp, gap=500)
    assert sorted(map(tuple, found.select("sensor_id", "n").collect())) == [("a", 3), ("b", 1)]


@pytest.fixture()
def default_store(spark):
    """The session as Spark sets it up, with the state store that holds no timers."""
    own = spark.conf.get(ordered.STORE)
    spark.conf.set(ordered.STORE, DEFAULT_STORE)
    yield
    after = spark.conf.get(ordered.STORE)
    spark.conf.set(ordered.STORE, own)
    assert after == DEFAULT_STORE


HOUR = 3_600_000
# Made up for the test: a hot run of sensor a that sensor b outlasts by two hours.
HOT = [(1, "a", HOUR, 12.0), (2, "a", HOUR + 5, 13.0), (3, "a", HOUR + 9, 10.5), (4, "b", 3 * HOUR + 9, 12.0)]


@pytest.mark.parametrize("query, columns, found", [
    (streams.sensor_high_incidents, ["sensor_id", "first_seq", "last_seq", "peak_temp"], [("a", 1, 2, 13.0)]),
    (streams.sensor_sessions_processing_time, ["sensor_id", "n", "total"], [("a", 3, 35.5), ("b", 1, 12.0)]),
    (streams.sensor_outages, ["sensor_id", "back_at"], [("a", None)]),
])
def test_jobs_run_in_a_session_with_the_default_state_store(spark, tmp, default_store, query, columns, found):
    put(spark, f"{tmp}/readings.parquet", HOT, "seq long, sensor_id string, ts_ms long, temperature double")
    assert sorted(map(tuple, query(spark, tmp).select(*columns).collect())) == found


def test_queries_started_side_by_side_keep_their_store(spark, default_store):
    inside, first_left = Event(), Event()

    def second():
        with ordered.typed_state(spark):
            inside.set()
            first_left.wait(60)
            return spark.conf.get(ordered.STORE)

    with ThreadPoolExecutor() as pool:
        with ordered.typed_state(spark):
            store = pool.submit(second)
            inside.wait(1)
        first_left.set()
        assert store.result().endswith("RocksDBStateStoreProvider")
