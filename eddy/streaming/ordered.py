"""User functions over keyed, typed state: rows in order however they arrive, alarms for
silence, and sessions that a timer closes.

A stream delivers rows out of order across micro-batches. :func:`fold_in_order` therefore keeps
rows waiting until the watermark, ``delay`` behind the newest row, shows that nothing earlier can
come; the function then sees each key's rows in their true order. Waiting rows lie in slices of
the order with at most ``SLICE`` rows each, so no more than one slice of a key is in memory at a
time, and a key takes as many steps as it has slices, however far apart its rows lie.

The last rows of a stream wait until newer ones arrive. Where none will, a heartbeat moves the
watermark: a source that knows it has sent everything up to some point says so.

Start these queries inside :func:`typed_state`, unless the session keeps all state in RocksDB.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from threading import RLock

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eddy.session import DEFAULT_CONF

SLICE = 10_000
STORE = "spark.sql.streaming.stateStore.providerClass"
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_SETTINGS = RLock()


@contextmanager
def typed_state(spark: SparkSession, empty_batches: bool = True) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, since Spark's default store holds neither
    several states of a key nor timers. The session's other queries keep their own store.

    Without ``empty_batches`` they run a batch only when something arrives, if only a heartbeat. A
    query with timers on the processing time otherwise runs batches for ever, and to stop one of
    these ends the executors that work on it.

    Threads share the session's settings, so one at a time is inside: start queries here, but wait
    for their end outside."""
    with _SETTINGS:
        before = {name: spark.conf.get(name) for name in (STORE, EMPTY_BATCHES)}
        try:
            if before[STORE].endswith("HDFSBackedStateStoreProvider"):
                spark.conf.set(STORE, DEFAULT_CONF[STORE])
            if not empty_batches:
                spark.conf.set(EMPTY_BATCHES, "false")
            yield
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


class _InOrder(StatefulProcessor):
    def __init__(self, order: str, columns: list[str], row: str, state: str, names: list[str],
                 fn: Callable, silence: int | None, alarm: Callable | None):
        self.columns, self.at, self.row, self.state = columns, columns.index(order), row, state
        self.names, self.fn, self.silence, self.alarm, self.most = names, fn, silence, alarm, SLICE

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "start long", f"rows array<struct<{self.row}>>")
        # starts: the first order of each slice of waiting rows; timer: the key's only timer.
        self.saved = handle.getValueState("saved", "last long, alarm long, timer long, starts array<long>, "
                                                   f"value struct<{self.state}>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, alarm, timer, starts, value = self.saved.get() or (None, None, None, [], None)
        starts = list(starts)
        for part in rows:
            order = part.iloc[:, self.at]
            if last is not None:  # the function has seen these, or rows beyond them
                part = part[order > last]
            new = sorted(part.astype(object).where(part.notna(), None).values.tolist(), key=self._order)
            slices = [(i, list(own)) for i, own in groupby(
                new, lambda r: max(bisect_right(starts, r[self.at]) - 1, 0))]
            for i, own in reversed(slices):  # from the end, so that a split moves none still to come
                starts[i:i + 1] = self._add(starts[i:i + 1], own)
        if starts and (timer is None or starts[0] + 1 < timer):
            if timer is not None:
                self.handle.deleteTimer(timer)
            timer = self._wake_after(starts[0])
        self.saved.update((last, alarm, timer, starts, value and tuple(value)))
        return iter(())

    def _order(self, row: tuple) -> int:
        return row[self.at]

    def _add(self, old: list[int], new: list) -> list[int]:
        """Adds rows to the slice that starts at ``old``, if there is one, and splits it when it is
        full. Returns where the slices start now."""
        held = self.waiting.getValue((old[0],))[0] if old else []
        rows = sorted({self._order(r): tuple(r) for r in [*reversed(new), *held]}.values(), key=self._order)
        size = len(rows) if len(rows) <= self.most else max(self.most // 2, 1)
        slices = {self._order(rows[i]): rows[i:i + size] for i in range(0, len(rows), size)}
        for start in old:
            if start not in slices:
                self.waiting.removeKey((start,))
        for start, own in slices.items():
            self.waiting.updateValue((start,), (own,))
        return list(slices)

    def _wake_after(self, order: int) -> int:
        """A timer that goes off once the watermark is beyond ``order``."""
        self.handle.registerTimer(order + 1)
        return order + 1

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() - 1
        last, alarm, _, starts, value = self.saved.get()
        value, starts = value and tuple(value), list(starts)
        while starts and starts[0] <= now:
            rows, out = self.waiting.getValue((starts[0],))[0], []
            self.waiting.removeKey((starts.pop(0),))
            ready = bisect_right(rows, now, key=self._order)
            for row in rows[:ready]:
                found, value = self.fn(dict(zip(self.columns, row)), value)
                out += found
                last = self._order(row)
            if rows[ready:]:
                starts[:0] = self._add([], rows[ready:])
            if out:
                yield pd.DataFrame(out, columns=self.names)
        due = starts[:1]
        if self.silence is not None and last is not None and alarm != last:
            if now > last + self.silence:
                alarm = last  # raised once for each silence
                if out := self.alarm(key, value):
                    yield pd.DataFrame(out, columns=self.names)
            else:
                due.append(last + self.silence + 1)
        self.saved.update((last, alarm, self._wake_after(min(due)) if due else None, starts, value))

    def close(self) -> None:
        pass


def fold_in_order(stream: DataFrame, keys: list[str], order: str, fn: Callable[[dict, tuple | None], tuple],
                  schema: str, state: str, delay: int, silence: int | None = None,
                  alarm: Callable[[tuple, tuple], list] | None = None) -> DataFrame:
    """Calls ``fn(row, saved)`` for every row of a key, in ascending ``order``; it returns output
    rows (tuples of ``schema``) and what to save for the key's next row (a tuple of ``state``, or
    None as at first).

    ``order`` is a whole number from 0, such as an arrival number or milliseconds. Rows may come
    less than ``delay`` behind the newest row; Spark drops later ones and counts them in the
    query's progress. Of a key's rows with the same ``order`` one is used, so redeliveries need
    no state of their own. With ``silence``, ``alarm(key, saved)`` gives output rows once the
    stream is more than that far beyond a key's last row. Rows whose ``order`` is null are
    heartbeats (:func:`with_heartbeats`).
    """
    fields = [f for f in stream.schema if f.name != "_at"]
    row = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    names = [c.strip().split()[0] for c in schema.split(",")]
    if "_at" not in stream.columns:
        stream = stream.withColumn("_at", F.timestamp_millis(order))
    # The filter names _at so that Spark keeps it behind the watermark, which heartbeats must reach.
    timed = stream.withWatermark("_at", f"{delay} milliseconds").where(
        F.col(order).isNotNull() | F.col("_at").isNull()).drop("_at")
    processor = _InOrder(order, [f.name for f in fields], row, state, names, fn, silence, alarm)
    return timed.groupBy(*keys).transformWithStateInPandas(
        processor, schema, "append", "eventTime")


def with_heartbeats(stream: DataFrame, order: str, folder: str) -> DataFrame:
    """Adds the heartbeats that :func:`send_heartbeat` puts into ``folder``."""
    beats = stream.sparkSession.readStream.schema("_at timestamp").parquet(folder)
    return stream.withColumn("_at", F.timestamp_millis(order)).unionByName(
        beats, allowMissingColumns=True)


def send_heartbeat(spark: SparkSession, folder: str, up_to: int | None) -> None:
    """Tells the stream that it has every row up to ``up_to`` (plus the stream's delay)."""
    (spark.range(0 if up_to is None else 1).select(F.timestamp_millis(F.lit((up_to or 0) + 1)).alias("_at"))
     .coalesce(1).write.mode("append").parquet(folder))


class _Sessions(StatefulProcessor):
    def __init__(self, keys: list[str], value: str, gap: int):
        self.keys, self.value, self.gap = keys, value, gap

    def init(self, handle) -> None:
        self.handle = handle
        self.session = handle.getValueState("session", "start long, last long, n long, total double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        start, last, n, total = self.session.get() if self.session.exists() else (now, None, 0, None)
        if last is not None and now - last > self.gap:  # its timer goes off in this very batch
            yield self._closed(key, start, last, n, total)
            start, n, total = now, 0, None
        for part in rows:
            values = part[self.value].dropna()
            n += len(part)
            total = total if values.empty else (total or 0.0) + float(values.sum())
        if last is not None:
            self.handle.deleteTimer(last + self.gap)
        self.handle.registerTimer(now + self.gap)
        self.session.update((start, now, n, total))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.session.exists():
            yield self._closed(key, *self.session.get())
            self.session.clear()

    def _closed(self, key, start, last, n, total) -> pd.DataFrame:
        return pd.DataFrame([(*key, start, last + self.gap, n, total)],
                            columns=[*self.keys, "start_ms", "end_ms", "n", "total"])

    def close(self) -> None:
        pass


def processing_time_sessions(stream: DataFrame, keys: list[str], value: str, gap: int) -> DataFrame:
    """``keys, session_start, session_end, n, total``: rows that are processed less than ``gap``
    milliseconds apart, with the sum of ``value``. A timer closes a session after ``gap`` of
    silence; no further row is needed, only a query that goes on running or gets heartbeats."""
    kinds = dict(stream.dtypes)
    schema = "".join(f"{k} {kinds[k]}, " for k in keys) + "start_ms long, end_ms long, n long, total double"
    closed = stream.groupBy(*keys).transformWithStateInPandas(
        _Sessions(keys, value, gap), schema, "append", "processingTime")
    return closed.select(*keys, F.timestamp_millis("start_ms").alias("session_start"),
                         F.timestamp_millis("end_ms").alias("session_end"), "n", "total")
