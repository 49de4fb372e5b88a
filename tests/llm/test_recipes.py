"""Exact duplicates against a plain grouping of the texts."""

import hashlib
import random

import xxhash

from eddy.llm import recipes


def test_chunks_cover_texts_and_find_their_cuts_again_after_an_insertion():
    draw = random.Random(1)
    text = draw.randbytes(300_000)
    for data in (b"", b"a", b"a" * 100_000, text):
        ends = recipes.chunk_ends(data, 1024)
        assert ends[-1] == len(data) and ends == sorted(set(ends))
        assert max(b - a for a, b in zip([0, *ends], ends)) <= 4096
    cut = set(recipes.chunk_ends(text, 1024))
    moved = {e - 5 for e in recipes.chunk_ends(b"12345" + text, 1024)}
    assert len(cut & moved) > 0.9 * len(cut)


def expected(rows):
    groups = {}
    for n, (i, text, *_) in enumerate(rows):
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        groups.setdefault(plain, []).append(i)
    out = []
    for plain, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out += [(i, keep, len(ids), digest) for i in ids]
    return sorted(out, key=str), len(groups)


def test_duplicates_match_plain_groups(spark):
    draw = random.Random(2)
    words = ["Über", "tea", "TEA", "x" * 50, "日本", "\n"]
    long = " ".join(draw.choice(words) for _ in range(40_000))
    texts = [None, "", " ", "A", "a", "É", "é", long, long.replace("TEA", "tea"), long + ".",
             "." + long, long[:-1], *(draw.choice(words) for _ in range(60))]
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "A", "y"), (None, "alone", "y"), (None, "alone", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string").repartition(5)
    want, groups = expected(rows)

    def weak_at_first(chunk, seed):  # names many chunks alike until the third seed
        return xxhash.xxh3_128_digest(chunk, seed)[:1 if seed < 2 else 16]

    for digest in (xxhash.xxh3_128_digest, weak_at_first):
        got = recipes.exact_duplicates(docs, average=512, digest=digest).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got),
                      key=str) == want
        kept = [r for r in got if r.kept]
        assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)
    assert recipes.exact_duplicates(docs.limit(0)).count() == 0
