"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before it kept. Between stages they are written
as Parquet, so a failed run resumes from whole tables and no lineage grows across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import bpe, decontamination, language, secrets, simhash
from eddy.llm.common import staged, tokenizer_file
from eddy.session import scratch_path
from eddy.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letters and those that no language fits best."""
    pieces = language.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language.identify(rows, language.learn(docs.where(~language.held_out()), pieces), "row")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0.5)) \
        .select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every group of near-duplicates: the one with the smallest id, or any if
    no row has an id. Ids may repeat, so rows are told apart by a stored number."""
    rows = staged(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.simhash_groups(rows, "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = (rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id")
            .agg(F.min(order).alias("first")).select("first.row_key"))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; texts that were nothing else go."""
    found = decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))
    text = F.coalesce("clean", "row.text")
    return _with_text(found.where(F.col("clean").isNull() | (F.trim("clean") != "")),
                      text, F.col("clean").isNotNull(), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mask."""
    found = secrets.scan_versions(docs, f"{scratch_path(spark, 'secrets')}/ledger")
    rows = found.select(F.struct(*docs.columns).alias("row"), "spans")
    return _with_text(rows, secrets.redact(F.col("row.text"), F.col("spans")),
                      F.size("spans") > 0, docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    done = bpe.encode_documents(docs, bpe.ByteLevelBpe(tokenizer_file("byte_bpe_50k.json")))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def _with_text(rows: DataFrame, text, changed, columns: list[str]) -> DataFrame:
    """The ``row`` struct's columns with a new text, and its length where it changed."""
    new = {"text": text, "n_chars": F.when(changed, F.char_length(text).cast("long"))
           .otherwise(F.col("row.n_chars"))}
    return rows.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
