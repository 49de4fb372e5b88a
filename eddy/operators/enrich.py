"""Enrichment: dimension lookups and per-key calls to an external resolver.

A lookup is a left join to a dimension deduplicated to one row per key, broadcast after
its size is checked; a match marker tells "no such key" apart from "key with a null
value". A resolver is user code (for example an HTTP client) run on the executors over
the distinct keys of each Arrow batch, with a bounded number of calls in flight, a
timeout and a fallback value, so one slow or failing call never fails the job unless the
caller asks for that.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import count
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eddy.operators.sizing import broadcast_if_small


def lookup(df: DataFrame, dim: DataFrame, on: str, value: str, out: str,
           default: str = "NotFound", dim_key: str | None = None) -> DataFrame:
    """Add ``out``: the dimension ``value`` of the key, ``default`` when the key is absent.

    A key repeated in the dimension resolves to its smallest non-null value by code point
    (null when all are null), so the join never multiplies rows.
    """
    key = dim_key or on
    one = (dim.groupBy(F.col(key).alias("_dk"))
           .agg(F.min(value).alias("_dv"), F.lit(True).alias("_hit")))
    one = broadcast_if_small(one)
    joined = df.join(one, df[on] == one["_dk"], "left")
    return joined.withColumn(out, F.when(F.col("_hit").isNull(), F.lit(default))
                             .otherwise(F.col("_dv"))).drop("_dk", "_dv", "_hit")


class _Calls:
    """Calls a resolver for the rows of one task, ``concurrency`` at a time. A call's time runs
    from its own start; one that exceeds it is given up and makes room for the next. Its thread
    cannot be ended, so these threads are counted over the whole task. A thread whose call has
    ended waits for the next one, until :meth:`close`."""

    def __init__(self, call: Callable, fallback, concurrency: int, timeout_s: float,
                 threads: int, fail: bool):
        self.call, self.fallback, self.fail = call, fallback, fail
        self.concurrency, self.timeout_s, self.threads = concurrency, timeout_s, threads
        self.tickets, self.hung, self.asked, self.finished = count(), set(), SimpleQueue(), SimpleQueue()
        self.started = self.idle = 0

    def _run(self) -> None:
        while (asked := self.asked.get()) is not None:
            ticket, row = asked
            try:
                self.finished.put((ticket, self.call(*row), None))
            except Exception as error:
                self.finished.put((ticket, self.fallback, error))

    def _ask(self, ticket: int, row: tuple) -> None:
        if self.idle:
            self.idle -= 1
        else:
            Thread(target=self._run, daemon=True).start()
            self.started += 1
        self.asked.put((ticket, row))

    def close(self) -> None:
        """Lets every thread end, one that hangs as soon as its call returns."""
        for _ in range(self.started):
            self.asked.put(None)

    def answers(self, rows: list[tuple]) -> list:
        answers, waiting, running = [self.fallback] * len(rows), deque(enumerate(rows)), {}
        while waiting or running:
            while (waiting and len(running) < self.concurrency
                   and len(running) + len(self.hung) < self.threads):
                ticket, (i, row) = next(self.tickets), waiting.popleft()
                running[ticket] = i, time.monotonic()
                self._ask(ticket, row)
            now = time.monotonic()
            first = next((began for _, began in running.values()), now)  # they began in this order
            try:
                ticket, answer, error = self.finished.get(timeout=max(0.0, first + self.timeout_s - now))
            except Empty:
                if self.fail:
                    raise TimeoutError(f"no answer from the resolver in {self.timeout_s} s") from None
                if not running:  # every thread hangs, and none came back in this time
                    return answers
                now = time.monotonic()
                late = {t for t, (_, began) in running.items() if now - began >= self.timeout_s}
                self.hung |= late
                running = {t: r for t, r in running.items() if t not in late}
                continue
            self.idle += 1
            self.hung.discard(ticket)
            if ticket in running:
                if error and self.fail:
                    raise error
                answers[running.pop(ticket)[0]] = answer
        return answers


def resolve(df: DataFrame, keys: list[str], resolver: Callable[..., str | None], out: str,
            fallback: str = "", concurrency: int = 100, timeout_s: float = 3.0,
            threads: int = 300, on_error: str = "fallback") -> DataFrame:
    """Add ``out`` = ``resolver(*key values)`` computed on the executors.

    Each Arrow batch calls the resolver once per distinct key tuple, up to
    ``concurrency`` calls at a time; a call that raises or exceeds ``timeout_s`` gives
    ``fallback``, or fails the job if ``on_error`` is "fail". Calls that never return hold
    their threads; once a task has ``threads`` of them, its other keys get ``fallback`` until
    one returns. Only the key columns and the answer cross into Python; rows stay in their
    partition and take the answer of their own batch.
    """
    if on_error not in ("fallback", "fail"):
        raise ValueError(f"on_error is 'fallback' or 'fail', not {on_error!r}")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        with closing(_Calls(resolver, fallback, concurrency, timeout_s, max(threads, 1),
                            on_error == "fail")) as calls:
            for asked in batches:
                uniq = asked.drop_duplicates()
                answers = uniq.assign(**{out: calls.answers(list(uniq.itertuples(index=False)))})
                yield asked.merge(answers, how="left", on=keys)[out]

    # Not deterministic, so that no plan calls the resolver twice for one row
    answered = F.pandas_udf(answer, StringType()).asNondeterministic()
    return df.select("*", answered(F.struct(*keys)).alias(out))


def rule_resolver(rule: Callable[..., Column], keys: list[str], out: str,
                  df: DataFrame) -> DataFrame:
    """A resolver given as a column expression stays on the JVM: no Python at all."""
    return df.withColumn(out, rule(*[F.col(k) for k in keys]))
