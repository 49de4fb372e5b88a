"""Secret scans over every version of a file, each content scanned once.

A ledger keeps, for each content digest and version of the rules, what the rules found. New
versions are matched against it by digest; only contents that no run has seen under these
rules are scanned, and their findings go into the ledger. A join takes the findings to every
path and version with that content. Everything is built-in column functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import text_or_empty
from eddy.session import scratch_path
from eddy.sources.tables import table

# Kind, pattern, the group whose length counts and the least length. Shorter matches are
# dropped after matching, as they use up the text they cover. For access and hex the least
# length is in the pattern, where it comes to the same and skips short runs early.
RULES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
SPAN = "struct<start: int, rank: int, kind: string, end: int>"
# Matches of a text that are put together at once.
FOLD_AT_ONCE = 128
LEDGER = f"blob binary, rules string, spans array<{SPAN}>"


def rules_version(rules=None) -> str:
    return hashlib.sha256(repr(rules or RULES).encode()).hexdigest()[:16]


def _folded(items: Column, start: Column, step, most: int = FOLD_AT_ONCE) -> Column:
    """What ``step(at, item)`` puts out over all items, in order: it returns the next ``at`` and a
    list ``out``. Growing a list copies it, so stretches of items gather their own lists."""
    whole = lambda at, out: F.struct(at.alias("at"), out.alias("out"))
    first = F.lit(0)

    def one(done: Column, item: Column) -> Column:
        new = step(done["at"], item)
        return whole(new["at"], F.concat(done["out"], new["out"]))

    def stretch(done: Column, number: Column) -> Column:
        part = F.slice(items, number * most + 1, F.lit(most))
        return F.aggregate(part, whole(done["at"], start), one, lambda found: whole(
            found["at"], F.concat(done["out"], F.array(found["out"]))))

    stretches = F.sequence(first, F.floor((F.size(items) - 1) / most).cast("int"))
    lists = F.aggregate(stretches, whole(first, F.slice(F.array(start), 1, 0)), stretch,
                        lambda done: F.flatten(done["out"]))
    return F.when(F.size(items) > 0, lists).otherwise(start)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The spans of one rule's matches. What lies between matches gives their positions."""
    regex, none = F.lit(pattern), F.array().cast(f"array<{SPAN}>")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def step(at: Column, part: Column) -> Column:
        begin = at + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"),
                        F.lit(kind).alias("kind"), end.alias("end"))
        long_enough = F.char_length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(long_enough, F.array(span)).otherwise(none).alias("out"))

    return F.when(text.rlike(pattern), _bound(parts, lambda p: _folded(p, none, step))).otherwise(none)


def scan(text: Column, rules=None) -> Column:
    """All spans in a text (code points, end exclusive), by start and then by rule."""
    return F.array_sort(F.concat(*(_matches(text, i, *rule)
                                   for i, rule in enumerate(rules or RULES))))


def scan_versions(versions: DataFrame, ledger: str, text_col: str = "text",
                  rules=None) -> DataFrame:
    """``versions`` with two more columns: ``blob``, the digest of the content, and ``spans``,
    the secrets found in it (an empty list if there are none).

    ``ledger`` is a Parquet folder that grows by the contents scanned. A null text is an
    empty content. Repeated rows keep their count. Columns of ``versions`` named ``blob`` or
    ``spans`` are replaced. One run at a time may write a ledger; a run that fails adds nothing.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    text = text_or_empty(text_col)
    blob = F.unhex(F.sha2(text, 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = lambda: (spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
                     .select("blob", "spans"))
    unseen = (versions.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
              .join(known(), "blob", "left_anti"))
    (unseen.select("blob", F.lit(version).alias("rules"), scan(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    return versions.drop("spans").withColumn("blob", blob).join(known(), "blob", "left")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced as one. Spans are
    ordered by start."""
    def piece(at: Column, span: Column) -> Column:
        kept = F.struct(at.alias("start"), (span["start"] - at).alias("size"))
        return F.struct(F.greatest(at, span["end"]).alias("at"),
                        F.when(span["start"] >= at, F.array(kept)).otherwise(none).alias("out"))

    none = F.array().cast("array<struct<start: int, size: int>>")
    last = F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("start"),
                    F.char_length(text).alias("size"))
    kept = F.concat(_folded(spans, none, piece), F.array(last))

    def stretch(kept: Column, number: Column) -> Column:
        """Finding a position reads the text up to it, so a stretch's pieces are cut from its
        own section of the text."""
        part = F.slice(kept, number * FOLD_AT_ONCE + 1, F.lit(FOLD_AT_ONCE))
        begin, end = F.element_at(part, 1)["start"], F.element_at(part, -1)
        section = F.struct(begin.alias("begin"), part.alias("part"), F.substring(
            text, begin + 1, end["start"] + end["size"] - begin).alias("text"))
        return _bound(section, lambda s: F.array_join(F.transform(s["part"], lambda k: F.substring(
            s["text"], k["start"] - s["begin"] + 1, k["size"])), mask))

    whole = _bound(kept, lambda k: F.array_join(F.transform(
        F.sequence(F.lit(0), F.floor((F.size(k) - 1) / FOLD_AT_ONCE).cast("int")),
        lambda number: stretch(k, number)), mask))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they are."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    found = scan_versions(docs, f"{scratch_path(spark, 'secrets')}/ledger")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *(count(k[0]).alias(f"n_{k[0]}") for k in RULES),
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
