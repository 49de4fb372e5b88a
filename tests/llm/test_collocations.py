"""Phrases against a plain count of every sequence of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from eddy.llm import collocations


def plain(rows, least, covered, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 5)
                     for i in range(len(words) - k + 1))
    found = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                if 100 * a >= covered * f[lang, words[i:i + k]]:
                    inside.add((lang, words[i:i + k]))
    out = []
    for lang in n:
        best = []
        for (own, words), a in found.items():
            if own == lang and (own, words) not in inside:
                score, _, l, r = min(
                    (2_000_000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k,
                     f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words)))
                best.append((-score, -a, " ".join(words).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


def made_up_texts():
    draw = random.Random(6)
    words = ["The", "the", "tea", "of", "é", "日本", "x\ty", "is", "a.b", "hot", "pot", "rare\x1c", "\n"]
    weights = [9, 9, 5, 5, 3, 2, 2, 2, 1, 2, 2, 1, 1]
    rows = [(draw.choice(["en", "fr", None, "und"]),
             " ".join(draw.choices(words, weights, k=draw.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " . "), ("de", "one word"), ("en", "the hot pot " * 400)]
    return rows + rows[:20]


@pytest.mark.parametrize("stream_words", [50, 1 << 21])
def test_phrases_match_a_plain_count(spark, monkeypatch, stream_words):
    monkeypatch.setattr(collocations, "_SLICE", 100)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int")
    got = collocations.collocations(docs.repartition(3), least=5, top=40, stream_words=stream_words)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 80, 40)


def test_no_phrases_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []


def test_tiles_count_every_pair():
    draw = np.random.default_rng(1)
    first, second = (np.minimum(draw.zipf(1.3, 20_000), 900) for _ in range(2))
    a, b, n = collocations.count_pairs(first, second, tile=16)
    got = {(x, y): c for x, y, c in zip(a.tolist(), b.tolist(), n.tolist())}
    assert len(got) == len(a) and got == Counter(zip(first.tolist(), second.tolist()))
