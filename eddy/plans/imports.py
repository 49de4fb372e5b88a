"""Imports of member files that arrive in several forms.

In CSV and in lines of fields, text holds no line breaks, so files can be read in splits: a
backslash, a line feed, a carriage return and a bar are written ``\\s``, ``\\n``, ``\\r`` and
``\\b``, and a missing value is ``\\N``. JSON lines use JSON's own escapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.parse import parse_delimited
from eddy.sources.files import read_lines

MEMBER = [("member_id", "bigint"), ("name", "string"), ("age", "int"), ("country_code", "string"),
          ("balance", "double"), ("signup_ts", "timestamp_ntz")]
MISSING = r"\N"
# CSV with doubled quotes; blanks around a value belong to it.
CSV_FORM = {"header": "false", "escape": '"', "nullValue": MISSING,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TIME_FORM = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_ESCAPES = [("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r"), ("|", r"\b")]


def escape_text(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape_text(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def import_members(spark: SparkSession, json_path: str, csv_path: str, lines_path: str,
                   name: str = "imported_members") -> DataFrame:
    """Loads the files of all three forms into one table that SQL knows as ``name``, one row
    per member however often a row was delivered."""
    schema = ", ".join(f"{column} {kind}" for column, kind in MEMBER)
    own = spark.read.schema(schema).options(**TIME_FORM).json(json_path)
    escaped = spark.read.schema(schema).options(**CSV_FORM, **TIME_FORM).csv(csv_path).unionByName(
        parse_delimited(read_lines(spark, lines_path), "value", MEMBER, "|", null_text=MISSING))
    plain = escaped.withColumns({c: unescape_text(F.col(c)) for c in ("name", "country_code")})
    own.unionByName(plain).dropDuplicates(["member_id"]).createOrReplaceTempView(name)
    return spark.sql(f"SELECT {', '.join(c for c, _ in MEMBER)} FROM {name}")
