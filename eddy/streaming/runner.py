"""Start and drive streaming queries with a checkpoint, so restarts resume exactly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch.

    The checkpoint records source offsets and operator state; a batch that was not
    committed is replayed with the same id and the same rows, so ``handle`` must write
    absolute values (upserts), not increments.
    """
    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def holds_state(query: StreamingQuery, operator: str = "transformWithState") -> bool:
    """Whether a query's ``operator`` still held state, such as open timers, after its last batch."""
    return any(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]
               if o["operatorName"].startswith(operator))
