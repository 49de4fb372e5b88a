"""Parsing of delimited text into typed columns, tokenizing and character splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import field, fields


def parse_delimited(df: DataFrame, column: str, schema: list[tuple[str, str]], sep: str = ",",
                    on_error: str = "fail", keep: list[str] | None = None,
                    null_text: str | None = None) -> DataFrame:
    """Split ``column`` at ``sep`` (no quoting) into typed columns named by ``schema``.

    Extra fields are ignored. A short line or a field that does not cast to its type is an
    error: ``on_error`` "fail" stops the job with a message, "drop" removes the row,
    "null" keeps it with nulls where values were missing or bad. A field that is exactly
    ``null_text`` stands for a null.
    """
    parts = fields(F.col(column), sep)
    typed, ok = [], F.size(parts) >= len(schema)
    for i, (name, dtype) in enumerate(schema, start=1):
        raw = field(parts, i)
        value = raw if dtype == "string" else raw.try_cast(dtype)
        ok = ok & (raw.isNotNull() & (value.isNotNull() | (raw == null_text))
                   if dtype != "string" else raw.isNotNull())
        typed.append((value if null_text is None else F.when(raw != null_text, value)).alias(name))
    out = df.select(*(keep or []), *typed, F.coalesce(ok, F.lit(False)).alias("_ok"))
    if on_error == "fail":
        out = out.where(F.assert_true("_ok", F.lit(f"unparsable {column}: expected {len(schema)} "
                                                   f"'{sep}'-separated typed fields")).isNull())
    elif on_error == "drop":
        out = out.where("_ok")
    elif on_error != "null":
        raise ValueError(f"on_error must be fail, drop or null, not {on_error}")
    return out.drop("_ok")


def tokenize(df: DataFrame, column: str, pattern: str = " ", empties: str = "drop",
             out: str = "token", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``column`` split at the regular expression ``pattern``.

    ``empties``: "drop" removes every empty token, "drop_trailing" only those at the end
    (as Java's split does), "keep" keeps them all.
    """
    parts = F.split(F.col(column), pattern, -1)
    if empties == "drop":
        parts = F.filter(parts, lambda t: t != "")
    elif empties == "drop_trailing":
        parts = F.split(F.regexp_replace(F.col(column), f"({pattern})+$", ""), pattern, -1)
        parts = F.when(F.col(column) == "", F.array(F.lit(""))).otherwise(parts)
    elif empties != "keep":
        raise ValueError(f"empties must be drop, drop_trailing or keep, not {empties}")
    return df.select(*(keep or []), F.explode(parts).alias(out))


def explode_chars(df: DataFrame, column: str, out: str = "chr",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per Unicode code point of ``column``, case kept."""
    return df.select(*(keep or []),
                     F.explode(F.regexp_extract_all(F.col(column), F.lit("(?s)."), 0)).alias(out))


def render(template: str, *columns: Column) -> Column:
    """A record rendered as text from a ``format_string`` template."""
    return F.format_string(template, *columns)
