"""Keyed state for streams: per-record running aggregates that survive restarts.

Spark's update mode emits one row per changed key per micro-batch. Jobs that need one
output per input record (a running total per word, a running count per key) keep the
accumulators of each key in checkpointed state instead: within a micro-batch a key's
rows are sorted by the order columns and folded onto the stored accumulators, and every
row is emitted with its running values. State holds accumulators only (never rows), so
it grows with the number of keys, not with the stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

KINDS = ("sum", "count", "rows", "min", "max")


def _step(kind: str, cur, x):
    if kind == "rows":
        return (cur or 0) + 1
    if kind == "count":
        return (cur or 0) + (x is not None)
    if x is None:
        return cur
    if cur is None:
        return float(x)
    if kind == "sum":
        return cur + x
    return min(cur, x) if kind == "min" else max(cur, x)


def running_state(stream: DataFrame, keys: list[str], order: list[str],
                  aggs: list[tuple[str, str, str | None]], out_columns: list[str],
                  buckets: int | None = None) -> DataFrame:
    """Add running aggregates per key to a stream, one output row per input row.

    ``aggs`` holds (output name, kind, value column) with kind in sum, count (non-null
    values), rows, min and max; values are doubles, counts longs. ``out_columns`` are the
    input columns kept in the output. Order within a micro-batch follows ``order``; across
    micro-batches it is arrival order.

    With ``buckets`` the keys are hashed into that many state groups, each holding the
    accumulators of all its keys, so Python runs once per bucket and micro-batch instead
    of once per key; use it when keys are many and small (words, users).
    """
    for _n, kind, _v in aggs:
        if kind not in KINDS:
            raise ValueError(f"unsupported running aggregate in state: {kind}")
    in_schema = {f.name: f for f in stream.schema.fields}
    out_schema = StructType(
        [in_schema[c] for c in out_columns]
        + [StructField(n, LongType() if k in ("count", "rows") else DoubleType()) for n, k, _v in aggs])
    state_schema = StructType([StructField(f"s{i}", LongType() if k in ("count", "rows") else DoubleType())
                               for i, (_n, k, _v) in enumerate(aggs)])

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        acc = list(state.get) if state.exists else [None] * len(aggs)
        columns = {c: pdf[c].tolist() for c in out_columns}
        results = [[] for _ in aggs]
        values = [pdf[v].tolist() if v else None for _n, _k, v in aggs]
        for row in range(len(pdf)):
            for i, (_n, kind, _v) in enumerate(aggs):
                x = values[i][row] if values[i] is not None else None
                if x is not None and x != x:  # NaN from pandas stands for null
                    x = None
                cur = acc[i]
                if kind == "rows":
                    cur = (cur or 0) + 1
                elif kind == "count":
                    cur = (cur or 0) + (x is not None)
                elif x is not None:
                    if cur is None:
                        cur = float(x)
                    elif kind == "sum":
                        cur = cur + x
                    elif kind == "min":
                        cur = min(cur, x)
                    else:
                        cur = max(cur, x)
                acc[i] = cur
                results[i].append(cur)
        state.update(tuple(acc))
        out = pd.DataFrame(columns)
        for i, (name, _k, _v) in enumerate(aggs):
            out[name] = results[i]
        yield out

    if not buckets:
        return stream.groupBy(*keys).applyInPandasWithState(
            fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)

    def fold_bucket(_bucket, batches: Iterator[pd.DataFrame],
                    state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        table = json.loads(state.get[0]) if state.exists else {}
        key_values = [pdf[k].tolist() for k in keys]
        values = [pdf[v].tolist() if v else None for _n, _k, v in aggs]
        results = [[] for _ in aggs]
        for row in range(len(pdf)):
            key = json.dumps([kv[row] for kv in key_values], default=str, ensure_ascii=False)
            acc = table.get(key) or [None] * len(aggs)
            for i, (_n, kind, _v) in enumerate(aggs):
                x = values[i][row] if values[i] is not None else None
                acc[i] = _step(kind, acc[i], None if x is None or x != x else x)
                results[i].append(acc[i])
            table[key] = acc
        state.update((json.dumps(table, ensure_ascii=False),))
        out = pd.DataFrame({c: pdf[c].tolist() for c in out_columns})
        for i, (name, _k, _v) in enumerate(aggs):
            out[name] = results[i]
        yield out

    bucketed = stream.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(buckets)))
    return bucketed.groupBy("_bucket").applyInPandasWithState(
        fold_bucket, out_schema, StructType([StructField("table", StringType())]), "append",
        GroupStateTimeout.NoTimeout)


def count_windows_state(stream: DataFrame, keys: list[str], order: str, value: str,
                        size: int) -> DataFrame:
    """Consecutive groups of ``size`` rows per key on a stream, in arrival order.

    State per key is the open window only: its number, how many rows it has, the first
    ``order`` value and the partial sum of ``value`` (null when all values were null).
    A row is emitted when a window fills; an incomplete window waits in state. Pass
    ``keys=[]`` for one window sequence over the whole stream (a single state key, serial
    by definition). Output: keys, window_no, first_<order>, last_<order>, sum_<value>.
    """
    key_cols = keys or ["_all"]
    src = stream if keys else stream.withColumn("_all", F.lit(0))
    in_schema = {f.name: f for f in src.schema.fields}
    out_schema = StructType(
        [in_schema[k] for k in keys]
        + [StructField("window_no", LongType()), StructField(f"first_{order}", LongType()),
           StructField(f"last_{order}", LongType()), StructField(f"sum_{value}", DoubleType())])
    state_schema = StructType([StructField("window_no", LongType()), StructField("n", LongType()),
                               StructField("first", LongType()), StructField("total", DoubleType())])

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        window_no, n, first, total = state.get if state.exists else (1, 0, None, None)
        out = []
        for pos, x in zip(pdf[order].tolist(), pdf[value].tolist()):
            if n == 0:
                first, total = pos, None
            if x is not None and x == x:
                total = x if total is None else total + x
            n += 1
            if n == size:
                out.append((*key[: len(keys)], window_no, first, pos, total))
                window_no, n, first, total = window_no + 1, 0, None, None
        state.update((window_no, n, first, total))
        yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return src.groupBy(*key_cols).applyInPandasWithState(
        fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
