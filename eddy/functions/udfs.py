"""User-defined functions: scalar functions callable from SQL, one-to-many maps, mappers
with per-task resources, and a user reducer applied in order.

All of them run Python on the executors over Arrow batches; built-in expressions remain
the fast path, and these are for logic that has no built-in form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: DataType | str):
    """Register a vectorised (pandas) function under ``name`` for SQL; returns the
    function for DataFrame use. ``fn`` maps a batch of values to a batch of results."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


class Aggregate(Protocol):
    """A user's aggregate. A buffer is a value of some SQL type and None is never one."""

    def initialize(self): """The buffer of no rows."""

    def update(self, buffer, *values): """The buffer with one more row."""

    def merge(self, left, right): """The buffer of both sides' rows; order must not matter."""

    def evaluate(self, buffer): """The result."""


def partial_aggregates(df: DataFrame, keys: list[str], values: list[str], aggregate: Aggregate,
                       buffer_type: str, held: int = 100_000) -> DataFrame:
    """``keys`` and ``part``: each task's own buffer for every key it meets, so a hot key leaves a
    task as one row. A task that holds more than ``held`` keys passes them on and starts anew."""
    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"`{k}` {kinds[k]}" for k in keys), f"part {buffer_type}"])
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    width = len(keys)

    def rows(parts: dict) -> pa.RecordBatch:
        columns = list(zip(*((*k, v) for k, v in parts.items())))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)],
                                          schema=arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                buffer = parts.get(row[:width])
                buffer = aggregate.initialize() if buffer is None else buffer
                parts[row[:width]] = aggregate.update(buffer, *row[width:])
            if len(parts) > held:
                yield rows(parts)
                parts = {}
        if parts:
            yield rows(parts)

    return df.select(*keys, *values).mapInArrow(fold, schema)


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate, return_type: str) -> None:
    """Make ``name(part)`` callable from SQL over the rows of :func:`partial_aggregates`: it merges a
    group's buffers, of which there are about as many as tasks, and evaluates the result."""
    def merged(parts: pa.Array) -> Any:
        buffers = parts.to_pylist()
        return aggregate.evaluate(reduce(aggregate.merge, buffers)) if buffers else None

    spark.udf.register(name, F.arrow_udf(merged, return_type))


def register_table_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]],
                            schema: str) -> None:
    """Make ``fn``, which gives any number of rows for its arguments, callable from SQL in the FROM
    clause: ``FROM t, LATERAL name(t.column)``."""
    class Rows:
        def eval(self, *arguments):
            yield from fn(*arguments)

    spark.udtf.register(name, F.udtf(Rows, returnType=schema))


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """One input row to any number of output rows, through Arrow batches."""
    names = [f.name for f in _fields(df, schema)]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(apply, schema)


def _fields(df: DataFrame, schema: StructType | str):
    if isinstance(schema, str):
        return df.sparkSession.createDataFrame([], schema).schema.fields
    return schema.fields


def map_with_resource(df: DataFrame, open_resource: Callable[[], AbstractContextManager],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      schema: StructType | str) -> DataFrame:
    """Map batches with a resource opened once per task and closed when the task ends
    (a connection, a client, a loaded model)."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource() as resource:
            for pdf in batches:
                yield fn(resource, pdf)

    return df.mapInPandas(apply, schema)


def running_reduce(df: DataFrame, keys: list[str], order: list[str], value: str,
                   fn: Callable[[object, object], object], out: str, out_type: str) -> DataFrame:
    """Fold ``fn`` over each key's values in ``order``, emitting the running result per row.

    ``fn`` need not be commutative or associative, so a key's rows must be folded in one
    sequence: rows are hash-partitioned by key and sorted within partitions, and each task
    streams through its keys. Prefer the block-wise built-in running aggregates when the
    reducer is a sum, count, min or max.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, `{out}` {out_type}"

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, acc = object(), None
        for pdf in batches:
            key_cols = [pdf[k].tolist() for k in keys]
            values = pdf[value].tolist()
            results = []
            for i, x in enumerate(values):
                # pandas holds a null number as NaN, which would not equal itself
                key = tuple(None if col[i] != col[i] else col[i] for col in key_cols)
                acc = x if key != current_key else fn(acc, x)
                current_key = key
                results.append(acc)
            yield pdf.assign(**{out: results})

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInPandas(apply, schema)
