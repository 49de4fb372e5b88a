"""Row-level transforms: tagging and branch selection, merging differently shaped inputs,
rule checks that fail or quarantine, and stratified sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.sizing import broadcast_if_small


def file_row_draw(seed: int) -> Column:
    """A number in [0, 1) for each row of a Parquet table, fixed by the seed, the file and the
    row's place in it, so that it does not depend on how the files are split into tasks."""
    row = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(row, F.lit(1 << 53)) / F.lit(float(1 << 53))


def sample_by(df: DataFrame, key: str, fractions: DataFrame, seed: int,
              draw: str | None = None) -> DataFrame:
    """Keep each row with the fraction of its key; keys absent from ``fractions`` keep none.

    ``fractions`` is a (key, fraction) table, joined rather than collected, so the strata
    never pass through the Spark driver. ``draw`` names a column of uniform numbers such as
    :func:`file_row_draw` gives, which is left out of the result; without it the draw depends
    on the partitions of ``df``.
    """
    drawn = df.withColumn("_u", F.col(draw) if draw else F.rand(seed))
    df = df.drop(draw) if draw else df
    f = broadcast_if_small(fractions.select(F.col(key).alias("_k"), F.col("fraction")))
    joined = drawn.join(f, drawn[key] == f["_k"], "left")
    return joined.where(F.col("_u") < F.coalesce("fraction", F.lit(0.0))).select(*df.columns)


def tag(df: DataFrame, rules: dict[str, Column], column: str = "tags") -> DataFrame:
    """Add an array of the names of every rule a row satisfies."""
    hits = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return df.withColumn(column, F.array_compact(F.array(*hits)))


def select_tags(df: DataFrame, *names: str, column: str = "tags") -> DataFrame:
    """Rows carrying any of the given tags (one branch, or several together)."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.where(F.arrays_overlap(F.col(column), wanted))


def co_map(left: DataFrame, right: DataFrame, left_exprs: list[Column],
           right_exprs: list[Column]) -> DataFrame:
    """Map two differently shaped inputs into one shape and stack them (not a join)."""
    return left.select(*left_exprs).unionByName(right.select(*right_exprs))


def require(df: DataFrame, predicate: Column, message: str) -> DataFrame:
    """Fail the job with ``message`` at the first row breaking ``predicate``."""
    return df.where(F.assert_true(F.coalesce(predicate, F.lit(False)), F.lit(message)).isNull())


def split_by_rule(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``reason`` is null, failing rows with their ``reason``)."""
    marked = df.withColumn("reason", reason)
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


def sql(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as session views under their keyword names and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def share_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` as a global view readable from every session of the application;
    returns the qualified name to query (``global_temp.<name>``)."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"
