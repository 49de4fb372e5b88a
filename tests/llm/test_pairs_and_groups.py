"""Near-duplicate groups, vector links and components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eddy.llm import components, simhash, vectors


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by plain search."""
    least = {}
    for n in sorted(nodes):
        stack = [n]
        while stack:
            v = stack.pop()
            if v not in least:
                least[v] = n
                stack += [w for w in nodes if w not in least and linked(v, w)]
    return least


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    edges += [(200, 201), (201, 202), (202, 200), (300, 300), (None, 5), (7, None), (201, 200)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} \
        | {201: 200, 202: 200}


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [2, 64])
def test_simhash_groups_match_brute_force(spark, crowd):
    draw = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "ONE two", "É x y z", "x " * 70000]
    for _ in range(12):
        words = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(150)]
        for _ in range(8):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(150)] = "new"
            texts.append(" ".join(copy))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, fingerprint string")
    got = simhash.simhash_groups(df, crowd=crowd).collect()
    assert len(got) == len(rows) + 1
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    least = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == least
    assert simhash.simhash_groups(df.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        centre = draw.normal(size=16)
        for _ in range(int(draw.integers(1, 12))):
            v = centre + draw.normal(size=16) * draw.choice([0.02, 0.08, 0.15])
            rows.append((v.astype(np.float32).tolist(), int(draw.integers(0, 2))))
    rows += [rows[0]] * 5 + [([2 * x for x in rows[0][0]], rows[0][1])]
    odd = [(None, 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1),
           ([float("inf")] * 16, 1), (rows[0][0], None), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    rows = [(i, v, k, 9) for i, (v, k) in enumerate(rows + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies int")

    def linked(a, b):
        (_, x, k, _), (_, y, m, _) = rows[a], rows[b]
        if not x or not y or len(x) != len(y) or k is None or k != m or None in x + y:
            return False
        x, y = np.array(x, np.float32).astype(float), np.array(y, np.float32).astype(float)
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    links = {a: sum(linked(a, b) for b in range(len(rows)) if b != a) for a in range(len(rows))}
    least = groups_of(list(range(len(rows))), linked)
    got = {r.vec_id: r for r in vectors.link_vectors(df, recall=1).collect()}
    assert {i: r.n_links for i, r in got.items()} == links
    assert {i: r.component_id for i, r in got.items()} == least
    usual = vectors.link_vectors(df).agg(F.sum("n_links")).first()[0]
    assert 0.98 * sum(links.values()) <= usual <= sum(links.values())
    assert vectors.link_vectors(df.limit(0)).count() == 0


def test_index_finds_the_links_of_many_vectors(spark, sf001):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = df.collect()
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()}
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r.label for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    want = close.sum(1) - 1
    found = np.array([got[r.vec_id] for r in rows])
    assert (found <= want).all() and found.sum() >= 0.99 * want.sum()


def test_links_are_found_where_few_directions_hold_the_spread(spark, monkeypatch):
    draw = np.random.default_rng(8)
    spread = 1 / np.arange(1, 257)
    centres = draw.normal(size=(400, 256)) * spread
    near = draw.normal(size=(400, 256)) * spread
    near *= 0.17 * np.linalg.norm(centres, axis=1, keepdims=True) / np.linalg.norm(
        near, axis=1, keepdims=True)
    points = np.vstack([centres, centres + near])
    # One longer vector, which links with none of the others.
    rows = [(i, v.tolist(), 1) for i, v in enumerate(points)] + [(800, [1.0] * 2000, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = ((unit @ unit.T >= 0.98).sum(1) - 1).tolist() + [0]
    monkeypatch.setattr(vectors, "CELL_VECTORS", 10)
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()}
    assert [got[i] for i in range(801)] == want


def test_cells_are_visited_nearest_first():
    draw = np.random.default_rng(6)
    points, books = draw.normal(size=(50, 8)), [draw.normal(size=(7, 4)), draw.normal(size=(5, 4))]
    halves = vectors._halves(points, books)
    away = np.sqrt(halves[0][1][:, :, None] + halves[1][1][:, None]).reshape(50, -1)
    visited = [[] for _ in points]
    for point, cell in vectors.nearest_cells(points, books, 1.5):
        for p, c in zip(point, cell):
            visited[p].append(c)
    for p, cells in enumerate(visited):
        assert cells[0] == halves[0][0][p] * 5 + halves[1][0][p]
        assert sorted(cells) == np.flatnonzero(away[p] <= 1.5).tolist()
        assert (np.diff(away[p][cells]) >= 0).all()


@pytest.mark.parametrize("part", [7, 4096])
def test_target_recall_is_reached(spark, monkeypatch, part):
    draw = np.random.default_rng(9)
    centres = np.repeat(draw.normal(size=(300, 32)), 5, 0)
    points = centres + 0.08 * draw.normal(size=centres.shape)
    df = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(points)],
                               "vec_id long, embedding array<float>, label string")
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    monkeypatch.setattr(vectors, "CELL_VECTORS", 10)
    monkeypatch.setattr(vectors, "MEASURED_VECTORS", 300)
    monkeypatch.setattr(vectors, "PART", part)
    got = {r.vec_id: r.n_links for r in vectors.link_vectors(df, recall=0.95).collect()}
    found = np.array([got[i] for i in range(len(points))])
    assert (found <= want).all() and 0.92 * want.sum() <= found.sum()
    whole = {r.vec_id: r.n_links for r in vectors.link_vectors(df).collect()}
    assert [whole[i] for i in range(len(points))] == want.tolist()
