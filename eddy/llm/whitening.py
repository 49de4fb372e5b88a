"""Whitening of vectors of whole numbers by their exact principal directions.

The centred rows are reduced to one triangular factor by QR of blocks, task by task and then
factor by factor. That factor is as wide as a vector, so one process can finish: Householder
steps make it bidiagonal, the dqds iteration gives its singular values and twisted
factorisations the directions. The covariance matrix is never formed, which would lose half the
digits of the small directions.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged
from eddy.sources.tables import table

FAN_IN = 16
_EPS = np.finfo(float).eps


# ---- the bidiagonal problem -----------------------------------------------------------

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``u.T @ r @ v``, and ``v``, by Householder reflections."""
    a, size = r.astype(float).copy(), len(r)
    v = np.eye(size)

    def mirror(x):
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(w)
        return w / norm if norm else w

    for k in range(size - 1):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < size - 2:
            w = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float):
    """One step of the shifted quotient difference transform; None if the shift is too big."""
    d, low, inverse = q[0] - shift, np.inf, 0.0
    new_q, new_e = [], []
    for i, off in enumerate(e):
        if d <= 0:
            return None
        low, inverse = min(low, d), inverse + 1 / d
        top = d + off
        ratio = q[i + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0 or (d == 0 and shift):
        return None
    new_q.append(d)
    return new_q, new_e, min(low, d), inverse + (1 / d if d else np.inf)


def _values(q: list[float], e: list[float]) -> list[float]:
    found, total, guess = [], 0.0, 0.0
    while len(q) > 1:
        if e[-1] <= _EPS ** 2 * (total + q[-1]):
            found.append(total + q.pop())
            e.pop()
            continue
        cut = next((i for i, x in enumerate(e) if x <= _EPS ** 2 * total), None)
        if cut is not None:  # the two parts have nothing to do with each other any more
            parts = _values(q[:cut + 1], e[:cut]) + _values(q[cut + 1:], e[cut + 1:])
            return found + [total + x for x in parts]
        step = _dqds(q, e, guess) if guess else None
        total += guess if step else 0.0
        plain = step is None
        q, e, low, inverse = step or _dqds(q, e, 0.0)
        # After a plain step the least value lies between 1 / inverse and low. Near the end low
        # is almost the value itself, off by less than its coupling to the others.
        near = low - np.sqrt(low * e[-1]) if e[-1] < low / 16 else 0.0
        guess = max(1 / inverse if plain else 0.0, near) * (1 - 8 * _EPS)
    return found + [total + x for x in q]


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros on its diagonal, each
    to nearly full relative precision, in falling order."""
    return np.sort(_values((a * a).tolist(), (b * b).tolist()))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float):
    """The factorisations of ``B.T @ B - value`` from both ends: multipliers downwards and
    upwards, and how far each place is from joining them to a singular matrix."""
    size, tiny = len(a), 1e-300
    down, up = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.empty(size), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        pivot = s[i] + a[i] ** 2 or tiny
        down[i] = a[i] * b[i] / pivot
        s[i + 1] = down[i] * (b[i] / a[i]) * s[i] - value
    p[-1] = a[-1] ** 2 - value
    for i in reversed(range(size - 1)):
        p[i + 1] = p[i + 1] if b[i] ** 2 + p[i + 1] else tiny
        pivot = b[i] ** 2 + p[i + 1]
        up[i] = a[i] * b[i] / pivot
        p[i] = p[i + 1] * (a[i] ** 2 / pivot) - value
    return down, up, np.abs(s + p + value)


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of ``B.T @ B`` as columns, one for each of the falling ``values``."""
    size = len(a)
    found = np.zeros((size, len(values)))
    for j, value in enumerate(values):
        down, up, misfit = _twisted(a, b, value)
        # Vectors of nearly equal values may come out alike: take the next best place to join.
        alike = found[:, :j][:, values[:j] - value <= 1e-5 * value]
        best = 0.0
        for place in np.argsort(misfit, kind="stable"):
            z = np.zeros(size)
            z[place] = 1.0
            for i in reversed(range(place)):
                z[i] = -down[i] * z[i + 1]
            for i in range(place, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= alike @ (alike.T @ z)
            left = np.linalg.norm(z)
            if left > best:
                best, found[:, j] = left, z / left
            if best > 0.1:
                break
    return found


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values of a square matrix and their right
    singular vectors as columns, without those that are zero but for rounding."""
    scale = np.abs(factor).max()
    if not scale > 0:
        return np.zeros(0), np.zeros((len(factor), 0))
    a, b, v = bidiagonal(factor / scale)
    a = np.where(np.abs(a) < _EPS ** 2, _EPS ** 2, a)
    values = squared_singular_values(a, b)
    values = values[values > values[0] * (len(a) * _EPS) ** 2][:count]
    return values * scale ** 2, v @ right_vectors(a, b, values)


# ---- over all rows --------------------------------------------------------------------

def _points(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(a: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, a)
    return out.getvalue()


def _unpacked(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def _combined(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray],
              merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """``part`` of every batch, merged within each task and then a few tasks at a time."""
    def of_task(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                new = part(batch)
                held = new if held is None else merge([held, new])
        if held is not None:
            yield pa.RecordBatch.from_pydict(
                {"task": pa.array([TaskContext.get().partitionId()], pa.int64()),
                 "part": pa.array([_packed(held)], pa.binary())})

    def of_group(group: pa.Table) -> pa.Table:
        held = merge([_unpacked(p) for p in group.column("part").to_pylist()])
        return pa.table({"task": group.column("task")[:1], "part": [_packed(held)]})

    parts = staged(rows.mapInArrow(of_task, "task long, part binary"), "vector-parts")
    while parts.count() > 1:
        level = parts.withColumn("task", F.expr(f"task div {FAN_IN}"))
        parts = staged(level.groupBy("task").applyInArrow(of_group, "task long, part binary"),
                       "vector-parts")
    return _unpacked(parts.first()["part"])


def _merged_moments(parts: list[np.ndarray]) -> np.ndarray:
    """Row count and means in the first row, sums of squares about the means below it."""
    n = sum(p[0, 0] for p in parts)
    mean = sum(p[0, 0] * p[0, 1:] for p in parts) / n
    square = sum(p[1:, 1:] + p[0, 0] * np.outer(p[0, 1:] - mean, p[0, 1:] - mean) for p in parts)
    return np.block([[np.array([[n]]), mean[None]], [np.zeros((len(mean), 1)), square]])


def fixed_point(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * x) + offset`` of every entry, as whole numbers; null for a vector that is
    null or holds a null, NaN or infinite entry."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)
    usable = F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < F.lit(float("inf")), F.lit(False)))  # NaN is above infinity
    return F.when(usable, whole)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 32) -> DataFrame:
    """Every vector along the table's principal directions, scaled to unit variance.

    ``vector_col`` holds arrays of whole numbers (see :func:`fixed_point`), well below 2**40.
    Returns a row per vector and component: the id, ``component`` from 1 by falling variance,
    ``n`` (vectors used), ``deviation`` (sum over the dimensions of the squared ``n * x - sum``,
    exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).

    Null and empty vectors are left out, and where lengths differ, all but those of the most
    common length (of ties, the longest). Directions without variance cannot be scaled and give
    no rows, so a table of equal vectors, or none, gives none. Repeated rows count each time;
    other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"),
                          F.col(vector_col).cast("array<long>").alias("x")).where("size(x) > 0")
    kind = dict(rows.dtypes)["id"]
    out = (f"id {kind}, squares long, products long, z array<double>")
    lengths = rows.groupBy(F.size("x").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 1
    rows = rows.where(F.size("x") == width)

    n, centre, rest, scales, directions, explained, error = 0, None, None, None, None, [], 0.0
    if usual:
        sums = _combined(rows, lambda b: np.append(_points(b, width).sum(0), b.num_rows), sum)
        n, sums = int(sums[-1]), sums[:-1]
        # The mean in two parts: centring by the first is exact, the second is below one.
        centre = np.rint(sums / n).astype(np.int64)
        rest = sums - n * centre

        def centred(batch):
            return (_points(batch, width) - centre) - rest / n

        def factor(blocks):
            r = np.linalg.qr(np.vstack(blocks), mode="r")
            return np.vstack([r, np.zeros((width - len(r), width))])

        r = _combined(rows, lambda b: factor([centred(b)]), factor)
        values, directions = principal_directions(r, components)
        explained = (values / (r * r).sum()).tolist()
        scales = directions / np.sqrt(values / n)

    if explained:
        def moments(batch):
            z = centred(batch) @ scales
            mean = z.mean(0)
            part = np.zeros((len(mean) + 1, len(mean) + 1))
            part[0, 0], part[0, 1:], part[1:, 1:] = len(z), mean, (z - mean).T @ (z - mean)
            return part

        spread = _combined(rows, moments, _merged_moments)[1:, 1:] / n
        error = float(np.abs(spread - np.eye(len(spread))).max())

    def project(batches):
        for batch in batches:
            if explained and batch.num_rows:
                x = _points(batch, width) - centre
                z = (x - rest / n) @ scales
                ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array((x * x).sum(1)), pa.array(x @ rest),
                     pa.ListArray.from_arrays(ends, z.ravel())], ["id", "squares", "products", "z"])

    def whole(x):
        return F.lit(str(x)).cast("decimal(38,0)") if isinstance(x, int) else x.cast("decimal(38,0)")

    constant = sum(int(x) ** 2 for x in rest) if usual else 0
    deviation = (whole(n) * whole(n) * F.col("squares") - whole(2 * n) * F.col("products")
                 + whole(constant)).cast("decimal(38,0)")
    share = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (rows.mapInArrow(project, out)
            .select("id", deviation.alias("deviation"), F.posexplode("z").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                    F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The embeddings along their 32 strongest directions; ``deviation`` is null where it needs
    more than 64 bits."""
    vectors = table(spark, base, "embeddings").select(
        "vec_id", fixed_point("embedding").alias("x"))
    return whiten(vectors, vector_col="x").withColumn(
        "deviation", F.expr("try_cast(deviation AS long)"))
