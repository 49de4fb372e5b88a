"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a public vocabulary; each language has its own probabilities for
them, learned from labelled texts. A word's probability is the sum over every way to cut it
into pieces (the forward algorithm), a text's the product over its words. Distinct words are
scored once per batch.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import staged, text_or_empty, tokenizer_file
from eddy.sources.tables import table

# Texts to learn from, for each language; more would not change the probabilities much.
LEARN_TEXTS = 400
LEARN_TASKS = 24
SCORED_TOGETHER = 20_000
ROUNDS = 2
UNKNOWN = "und"
# Words are runs of letters; longer runs are scored in parts of this length.
PART = 24
_LETTERS = rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{PART - 1}}}"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS), F.lit(0))


def read_pieces(path: str) -> list[str]:
    """The lower-case letter pieces of a sentencepiece vocabulary; a leading blank mark
    stands for the start of a word."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in every if p == p.lower() and re.fullmatch(r"▁?[^\W\d_]+", p))


class PieceModel:
    """Piece probabilities per language."""

    def __init__(self, pieces: list[str], languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance
        # A letter outside the vocabulary is as unlikely in every language.
        self.other = np.full(len(languages), 1e-7)
        self.number = dict(zip(pieces, range(len(pieces))))
        self.longest = max(map(len, pieces), default=1)

    def cuts(self, word: str):
        """``(start, end, piece number or -1)`` of the pieces that fit, by end. A piece that
        starts the word begins with the blank mark, or is a bare piece."""
        marked = "▁" + word
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                number = self.number.get(marked[0 if start == 0 else start + 1:end + 1])
                if number is None and start == 0:
                    number = self.number.get(word[:end])
                if number is not None:
                    yield start, end, number
                elif start == end - 1:
                    yield start, end, -1

    def forward(self, word: str) -> tuple[list, list]:
        """Probability of each prefix of the word, per language, and the cuts used."""
        ways = [np.ones(len(self.languages))] + [0.0] * len(word)
        cuts = list(self.cuts(word))
        for start, end, number in cuts:
            ways[end] = ways[end] + ways[start] * (self.other if number < 0
                                                   else self.chance[number])
        return ways, cuts

    def score(self, distinct: list[str]) -> np.ndarray:
        """Log probabilities, one row per word: the forward algorithm over all words of one
        length at a time."""
        none, other = len(self.pieces), len(self.pieces) + 1
        chance = np.vstack([self.chance, np.zeros(len(self.languages)), self.other])
        get, out = self.number.get, np.empty((len(distinct), len(self.languages)))
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            for at in range(0, len(same), SCORED_TOGETHER):
                which = same[at:at + SCORED_TOGETHER]
                own = [distinct[i] for i in which]
                ways = [np.ones((len(own), len(self.languages)))]
                for end in range(1, size + 1):
                    total = 0.0
                    for start in range(max(0, end - self.longest), end):
                        missing = other if start == end - 1 else none
                        numbers = (get(w[start:end], missing) for w in own) if start else \
                            (get("▁" + w[:end], get(w[:end], missing)) for w in own)
                        total = total + ways[start] * chance[np.fromiter(numbers, np.int64, len(own))]
                    ways.append(total)
                out[which] = np.log(ways[-1])
        return out

    def expect(self, word: str, counts: np.ndarray, into: np.ndarray) -> None:
        """Adds how often each piece is used over all segmentations of the word."""
        ways, cuts = self.forward(word)
        rest = [0.0] * len(word) + [counts / ways[-1]]
        for start, end, number in reversed(cuts):
            p = self.other if number < 0 else self.chance[number]
            rest[start] = rest[start] + rest[end] * p
            if number >= 0:
                into[number] += ways[start] * p * rest[end]


def learn(labelled: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang",
          texts: int = LEARN_TEXTS, rounds: int = ROUNDS) -> PieceModel:
    """Piece probabilities from at most about ``texts`` distinct labelled texts of each
    language, chosen by a hash of the text, by expectation maximisation from equal probabilities.

    Rows with a null label or text are ignored. Without any labelled text the model has no
    language and every prediction is ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = dict(map(tuple, rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
                     .collect()))
    languages = sorted(sizes)
    even = np.full((len(pieces), len(languages)), 1 / max(1, len(pieces)))
    model = PieceModel(pieces, languages, even)
    if not languages:
        return model
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, texts / sizes[k]))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counts = staged(rows.where(drawn).distinct()
                    .select("lang", F.explode(words(F.col("text"))).alias("word"))
                    .groupBy("word").pivot("lang", languages).count().na.fill(0)
                    .select("word", F.array(*(F.col(f"`{k}`") for k in languages)).alias("n"))
                    .repartition(LEARN_TASKS), "language-words")

    for _ in range(rounds):
        now = model

        def expect(batches):
            uses = np.zeros(now.chance.shape)
            for batch in batches:
                for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                    now.expect(word, np.array(n, float), uses)
            used = np.flatnonzero(uses.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used].tolist(),
                                             pa.list_(pa.float64()))], ["piece", "uses"])

        found = counts.mapInArrow(expect, "piece long, uses array<double>").groupBy("piece").agg(
            *(F.sum(F.col("uses")[i]).alias(f"u{i}") for i in range(len(languages)))).collect()
        uses = np.full(even.shape, 0.01)  # unseen pieces stay possible
        for r in found:  # at most one row per vocabulary piece
            uses[r[0]] += r[1:]
        model = PieceModel(pieces, languages, uses / uses.sum(axis=0))
    return model


def identify(docs: DataFrame, model: PieceModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` per row of ``docs``; the score is the language's share of the
    probability over all languages. Texts without letters, null texts and a model without
    languages give ``und`` with score 0; ties go to the language first in the alphabet."""
    rows = docs.select(F.col(id_col).alias("id"), words(text_or_empty(text_col)).alias("words"))
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches):
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            found = batch.column("words")
            sizes = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
            coded = found.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            new = [w for w in distinct if w not in known]
            if len(known) + len(new) > 1_000_000:
                known, new = {}, distinct
            known.update(zip(new, model.score(new)))
            scores = np.array([known[w] for w in distinct]).reshape(
                len(distinct), len(model.languages))
            codes, ends = coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            total = np.full((len(sizes), len(names)), -np.inf)
            for k in range(len(model.languages)):
                sums = np.concatenate([[0.0], np.cumsum(scores[codes, k])])
                total[:, k] = sums[ends[1:]] - sums[ends[:-1]]
            best = np.where(sizes > 0, total.argmax(axis=1), len(names) - 1)
            if not model.languages:
                best[:] = len(names) - 1
            with np.errstate(invalid="ignore"):
                odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            score = np.where(best == len(names) - 1, 0.0, 1 / odds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["id", "lang_pred", "score"])

    kind = dict(rows.dtypes)["id"]
    return (rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = table(spark, base, "documents")
    model = learn(docs.where(~held_out()), read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
