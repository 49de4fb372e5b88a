"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has its own small codebook; a pair of codes names a cell of their
product grid. A vector is stored in its own cell and visits others, the nearest first, until
the target share of links is found. How far that is gets measured: some vectors are compared
with all others. What meets in a cell is compared exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged
from eddy.llm.components import connected_components
from eddy.sources.tables import table

# The codebooks are learned from about this many vectors; all vectors are indexed.
LEARN_VECTORS = 16_384
# Small cells are visited by so many vectors that copying these costs more than comparing.
CELL_VECTORS = 4096
MOST_CODES = 256
# Vectors compared at once; a fuller cell is compared part against part.
PART = 4096
# Vectors that are compared with all others to measure how far links lie from their cells.
MEASURED_VECTORS = 1024
DISTANCES = 256
TARGET_RECALL = 0.999


def _codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means centres, starting from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        near = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        for c in range(codes):
            if (near == c).any():
                centres[c] = points[near == c].mean(0)
    return np.unique(centres, axis=0)


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    out = np.zeros((len(column), width))
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _borders(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each point, and the squared distances to its borders with all codes."""
    far = (centres ** 2).sum(1) - 2 * points @ centres.T
    home = far.argmin(1)
    apart = 2 * np.linalg.norm(centres[home][:, None] - centres[None], axis=2)
    border = np.divide(far - far.min(1, keepdims=True), apart, out=np.zeros_like(far),
                       where=apart > 0)
    return home, border ** 2


def _halves(points: np.ndarray, books: list[np.ndarray]):
    half = points.shape[1] // 2
    return [_borders(x, book) for x, book in zip((points[:, :half], points[:, half:]), books)]


def nearest_cells(points: np.ndarray, books: list[np.ndarray], reach: float):
    """``(point, cell)`` arrays: first the own cell of every point, then its next nearest one,
    and so on up to cells whose borders are further away than ``reach``.

    The codes of both halves are sorted by distance. Under each code of the first half waits
    the nearest code of the second that has not been visited with it; the least sum is next."""
    (first, a), (second, b) = ((_own_first(home, border), border)
                               for home, border in _halves(points, books))
    a, b = np.take_along_axis(a, first, 1), np.take_along_axis(b, second, 1)
    b = np.pad(b, ((0, 0), (0, 1)), constant_values=np.inf)
    point, following, waiting = np.arange(len(points)), np.zeros(a.shape, int), a + b[:, :1]
    while len(point):
        row = np.arange(len(point))
        i = waiting.argmin(1)
        near = waiting[row, i] <= reach ** 2
        point, following, waiting, i = point[near], following[near], waiting[near], i[near]
        row = row[:len(point)]
        j = following[row, i]
        yield point, first[point, i] * len(books[1]) + second[point, j]
        following[row, i] = j + 1
        waiting[row, i] = a[point, i] + b[point, j + 1]


def _own_first(home: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Codes by the distance of their border, a point's own code before equally near ones."""
    border = border.copy()
    border[np.arange(len(home)), home] = -1
    return border.argsort(1)


def _link_distances(nodes: DataFrame, drawn: list, books: list[np.ndarray], cosine: float,
                    width: int, furthest: float) -> np.ndarray:
    """For each drawn vector that has links, the share of them found by visits of cells up to
    each of DISTANCES equal steps to ``furthest``."""
    queries = _units(pa.array([r["vector"] for r in drawn]), width)
    keys = {}
    number = lambda label, size: keys.get((label, size), -1)
    for r in drawn:
        keys.setdefault((r["label"], len(r["vector"])), len(keys))
    query_key = np.array([number(r["label"], len(r["vector"])) for r in drawn])
    query_node = np.array([r["node"] for r in drawn])
    query_halves = _halves(queries, books)

    def measure(batches):
        for batch in batches:
            counts = np.zeros((len(queries), DISTANCES), np.int64)
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                units, node = _units(part.column("vector"), width), part.column("node").to_numpy()
                key = np.array([number(*k) for k in zip(
                    part.column("label").to_pylist(),
                    pc.list_value_length(part.column("vector")).to_pylist())])
                i, j = np.nonzero((units @ queries.T >= cosine) & (key[:, None] == query_key)
                                  & (node[:, None] != query_node))
                there = back = 0
                for (home, border), (query_home, query_border) in zip(_halves(units, books), query_halves):
                    there = there + border[i, query_home[j]]
                    back = back + query_border[j, home[i]]
                step = np.ceil(np.sqrt(np.minimum(there, back)) / furthest * DISTANCES) - 1
                np.add.at(counts, (j, np.clip(step, 0, DISTANCES - 1).astype(int)), 1)
            q, step = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(step), pa.array(counts[q, step])],
                                             ["query", "step", "n"])

    found = np.zeros((len(queries), DISTANCES))
    for r in nodes.select("label", "node", "vector").mapInArrow(
            measure, "query long, step long, n long").groupBy("query", "step").agg(
            F.sum("n").alias("n")).collect():
        found[r["query"], r["step"]] = r["n"]
    found = found[found.any(1)].cumsum(1)
    return found / found[:, -1:]


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the least of its component, for edges given as ids."""
    ids, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def _compare(cosine: float):
    """Links between the visitors and the stored vectors of one cell part. Two vectors that
    visit each other's cells meet twice; the visit of the smaller one counts."""
    def links(batch: pa.Table) -> pa.Table:
        units = _units(batch.column("vector"), len(batch.column("vector")[0]))
        node, copies, home = (batch.column(c).to_numpy() for c in ("node", "copies", "home"))
        stored = np.flatnonzero(batch.column("stored").to_numpy())
        visits = np.flatnonzero(batch.column("visits").to_numpy())
        visited = batch.column("visited").take(pa.array(stored)).combine_chunks()
        if isinstance(visited, pa.ChunkedArray):
            visited = pa.concat_arrays(visited.chunks)
        visitor_of = np.repeat(np.arange(len(stored)), pc.list_value_length(visited).to_numpy())
        visited = visited.flatten().to_numpy()
        nodes, linked, total = [], [], []
        for at in range(0, len(visits), 512):
            own = visits[at:at + 512]
            homes, place = np.unique(home[own], return_inverse=True)
            seen = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
            back = np.zeros((len(homes), len(stored)), bool)
            met = homes[seen] == visited
            back[seen[met], visitor_of[met]] = True
            close = units[own] @ units[stored].T >= cosine
            close &= (node[own][:, None] < node[stored]) | ~back[place]
            nodes += [node[own], node[stored]]
            linked += [node[own], node[stored]]
            total += [close @ copies[stored], copies[own] @ close]
            i, j = np.nonzero(close)
            if len(i):
                ids, roots = _forest(node[own][i], node[stored][j])
                nodes.append(ids)
                linked.append(roots)
                total.append(np.zeros(len(ids), np.int64))
        join = lambda x: np.concatenate([np.empty(0, np.int64), *x])
        out = pa.table({"node": join(nodes), "linked": join(linked), "n": join(total)})
        return out.filter(pa.array((join(total) > 0) | (join(nodes) != join(linked))))
    return links


def link_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 1,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id`` per row: the other rows with the same label at this
    cosine or more, and the smallest id reachable over links.

    With a ``recall`` of 1 a vector visits every cell that can hold a link of its own, so all
    links are found. Below 1 it visits cells up to the distance at which that share of a
    vector's links was found, on average, when MEASURED_VECTORS were compared with all rows; if
    these have no links at all, as with 1. Ids are integers, each once. Vectors link with
    nothing if they or their label are null, if they are empty or zero or hold a null or
    non-finite component; vectors of different lengths do not link. Equal vectors are indexed
    once.
    """
    kind = "float" if dict(vectors.dtypes)[vector_col] == "array<float>" else "double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    nodes = staged(rows.where(sound & F.col("label").isNotNull()).groupBy("label", "vector")
                   .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    size, longest = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not size:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"))
    longest += longest % 2
    drawn = lambda n: nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < (1 << 30) * n / size)
    sample = _units(pa.array([r[0] for r in drawn(LEARN_VECTORS).select("vector").collect()]
                             or [nodes.first()["vector"]]), longest)
    codes = min(MOST_CODES, max(1, round(math.sqrt(size / CELL_VECTORS))), len(sample))
    half = longest // 2
    books = [_codebook(x, codes) for x in (sample[:, :half], sample[:, half:])]
    # The borders between two cells lie between their vectors, so one of two linked vectors is
    # at most this far from the cell of the other.
    reach = math.sqrt(1 - cosine) + 1e-9
    if recall < 1 and (queries := drawn(MEASURED_VECTORS).collect()):
        found = _link_distances(nodes, queries, books, cosine, longest, reach)
        if len(found):
            reach *= (1 + int((found.mean(0) >= recall).argmax())) / DISTANCES

    def visit(batches):
        for batch in batches:
            visits = list(nearest_cells(_units(batch.column("vector"), longest), books, reach))
            point, cell = (np.concatenate(x) for x in zip(*visits))
            ends = np.concatenate([[0], np.bincount(point, minlength=batch.num_rows).cumsum()])
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(cell[point.argsort(kind="stable")], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cells"])

    label = dict(nodes.dtypes)["label"]
    indexed = staged(nodes.select("label", "vector", "node", "copies").mapInArrow(
        visit, f"label {label}, vector array<{kind}>, node long, copies long, cells array<int>"),
        "vector-cells")
    placed = indexed.select("label", F.size("vector").alias("size"), "node", "copies", "vector",
                            "cells", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell"))
    cell = ["label", "size", "cell"]
    parts = lambda n: F.ceil(n / PART).cast("int")
    at_home = F.col("home") == F.col("cell")
    full = placed.groupBy(*cell).agg(parts(F.count_if(at_home)).alias("shelves"),
                                     parts(F.count("*")).alias("queues")).where("shelves > 0")
    shelf, queue = (F.pmod(F.xxhash64("node", F.lit(s)), F.col(n)).cast("int")
                    for s, n in ((1, "shelves"), (2, "queues")))
    # Every visitor meets every shelf of the cell, every stored vector every queue.
    each = lambda n, spot: F.transform(F.sequence(F.lit(0), F.col(n) - 1), spot)
    waits = each("shelves", lambda s: s * F.col("queues") + F.col("queue"))
    lies = each("queues", lambda q: F.col("shelf") * F.col("queues") + q)
    met = (placed.join(full, cell).withColumn("shelf", shelf).withColumn("queue", queue)
           .withColumn("spot", F.explode(F.when(at_home, F.array_union(waits, lies)).otherwise(waits)))
           .withColumn("stored", at_home & (F.floor(F.col("spot") / F.col("queues")) == F.col("shelf")))
           .withColumn("visits", F.col("spot") % F.col("queues") == F.col("queue"))
           .withColumn("visited", F.when(F.col("stored"), F.col("cells")).otherwise(
               F.array().cast("array<int>"))))
    links = staged(met.select(*cell, "spot", "node", "copies", "vector", "home", "stored", "visits",
                              "visited")
                   .groupBy(*cell, "spot").applyInArrow(
                       _compare(cosine), "node long, linked long, n long"), "vector-links")
    groups = connected_components(links.select("node", "linked"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings; the first of each group is kept."""
    return link_vectors(table(spark, base, "embeddings"), recall=TARGET_RECALL).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
