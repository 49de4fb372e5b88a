"""Search-index sink through a client factory (for example an Elasticsearch client).

Documents are written per partition in bulk requests, one client per task. With an id
column every document is indexed under its id, so a replayed batch overwrites instead of
adding copies; without one a replay duplicates documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_documents(df: DataFrame, client_factory: Callable[[], object], index: str,
                    id_column: str | None = None, chunk: int = 500) -> None:
    """Send every row as a document whose fields are all text.

    The client must offer ``bulk(operations)`` taking a list of ``(action, document)``
    pairs, where the action names the index and, when given, the document id.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])

    def write(rows):
        client = client_factory()
        ops = []
        for r in rows:
            doc = r.asDict()
            action = {"index": {"_index": index}}
            if id_column:
                action["index"]["_id"] = doc[id_column]
            ops.append((action, doc))
            if len(ops) >= chunk:
                client.bulk(ops)
                ops = []
        if ops:
            client.bulk(ops)
        close = getattr(client, "close", None)
        if close:
            close()

    text.foreachPartition(write)
