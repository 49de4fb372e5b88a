"""Word-feed jobs: word and character counts, windowed counts, running totals per word and
a dated single-file export.

A line is one (src, pos); a redelivered copy counts once. Words are the pieces between
U+0020 spaces, empty pieces dropped; case, tabs and Unicode form are kept as written.
Word frequencies are skewed, and every count here is a partial-then-final aggregate, so a
frequent word never piles up in one task before it is reduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import words
from eddy.operators.blocks import BLOCK_ROWS, block_cuts, with_block
from eddy.operators.running import Agg, running
from eddy.session import scratch_path
from eddy.sources.tables import table

LINE_KEY = ["src", "pos"]


def unique_lines(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(LINE_KEY)


def word_rows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, with ``word_no`` (from 1) and the ``keep`` columns."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(words(F.col("line"))).alias("_i", "word")).select(
        *keep, (F.col("_i") + 1).cast("int").alias("word_no"), "word")


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over the lines."""
    return (word_rows(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return unique_lines(table(spark, base, "text_lines"))


def word_count_daily_file(spark: SparkSession, base: str, out_dir: str | None = None,
                          run_date: dt.date | None = None) -> DataFrame:
    """Word counts ranked by count, also written as one ``word<TAB>count`` text file in a
    folder named by the run date (a rerun on the same date replaces it)."""
    counted = f"{scratch_path(spark, 'word_counts')}/counts"
    word_counts(_lines(spark, base)).write.parquet(counted)  # both results below read this
    counts, order = spark.read.parquet(counted), [F.desc("cnt"), F.asc("word")]
    out = out_dir or scratch_path(spark, "word_files")
    day = (run_date or dt.date.today()).isoformat()
    # one file needs one task, which sorts on disk where memory is short
    (counts.repartition(1).sortWithinPartitions(*order)
     .select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"))
     .write.mode("overwrite").text(f"{out}/{day}"))
    return counts.orderBy(*order)


def char_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every code point in the words (every character but U+0020)."""
    chars = _lines(spark, base).select(
        F.explode(F.regexp_extract_all("line", F.lit("(?s)[^ ]"), 0)).alias("chr"))
    return chars.groupBy("chr").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts_by_5s_window(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per 5-second window of the time lines entered the feed."""
    occ = word_rows(_lines(spark, base), keep=["ingest_ts"])
    w = F.window("ingest_ts", "5 seconds")
    return occ.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt")


def word_running_totals(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every word occurrence in arrival order, the running total of that word.

    Arrival order is (ingest_ts, src, pos, word_no). The count runs block-wise over time,
    so a frequent word is spread over many tasks.
    """
    occ = word_rows(_lines(spark, base), keep=["ingest_ts", "src", "pos"])
    occ = with_block(occ, "ingest_ts", block_cuts(occ, "ingest_ts", block_rows), "_arrival")
    out = running(occ, ["word"], ["ingest_ts", "src", "pos", "word_no"], [Agg("total", "rows")],
                  F.col("_arrival"))
    return out.select("src", "pos", "word_no", "word", "total")


_WORDS = """
WITH l AS (SELECT DISTINCT ON (src, pos) * FROM text_lines),
w AS (SELECT src, pos, ingest_ts, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word,
        unnest(range(1, 1 + len(list_filter(string_split(line, ' '), lambda x: x <> '')))) AS word_no
      FROM l)
"""

WORD_COUNT_DAILY_FILE_SQL = _WORDS + "SELECT word, count(*) AS cnt FROM w GROUP BY word"

CHAR_FREQUENCIES_SQL = _WORDS + """
SELECT chr, count(*) AS cnt FROM (SELECT unnest(string_split(word, '')) AS chr FROM w) GROUP BY chr"""

WORD_COUNTS_BY_5S_WINDOW_SQL = _WORDS + """
SELECT make_timestamp(epoch_us(ingest_ts) // 5000000 * 5000000) AS window_start,
  make_timestamp(epoch_us(ingest_ts) // 5000000 * 5000000 + 5000000) AS window_end, word, count(*) AS cnt
FROM w GROUP BY ALL"""

WORD_RUNNING_TOTALS_SQL = _WORDS + """
SELECT src, pos, CAST(word_no AS INTEGER) AS word_no, word,
  count(*) OVER (PARTITION BY word ORDER BY ingest_ts, src, pos, word_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM w"""
