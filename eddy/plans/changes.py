"""Database change-capture jobs: quarantine, flatten row images, rebuild before images,
count changes, land raw messages by date and merge the changes into table snapshots.

A message is one JSON object (``id``, ``database``, ``table``, ``type``, ``es``, ``ts``,
``pkNames``, ``data``, ``old``, ``sql``). Messages are parsed once into Spark's VARIANT
type, which keeps JSON value types, so "table is a string" or "es is a number" are exact
checks; row images become ``map<string,string>`` with JSON null kept as null.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.maps import merge_attributes
from eddy.functions.udfs import register_table_function
from eddy.operators.transforms import sql
from eddy.session import use_utc
from eddy.sources.tables import table

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ROW_OPS = ("INSERT", "UPDATE", "DELETE")
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_changes(msgs: DataFrame) -> DataFrame:
    """Distinct messages with ``_v`` (the parsed JSON), header fields and ``reason``.

    ``reason`` is 'not_json' when the value is null or not one complete JSON object,
    'missing_fields' when table or type is not a string or es not a number, else null.
    """
    # A key that an object repeats keeps its last value, as in other JSON readers.
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    m = msgs.dropDuplicates(MESSAGE_KEY)
    # The parser stops after one value; as the first of exactly two list elements, the
    # message can have nothing behind it.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(',"end"]')))
    alone = (_type_of(pair, "$[1]") == "STRING") & _type_of(pair, "$[2]").isNull()
    parsed = m.withColumn("_v", F.when(alone, F.try_variant_get(pair, "$[0]", "variant")))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    fields_ok = ((_type_of(F.col("_v"), "$.table") == "STRING")
                 & (_type_of(F.col("_v"), "$.type") == "STRING")
                 & _type_of(F.col("_v"), "$.es").rlike(_NUMBER))
    reason = (F.when(~is_object, "not_json")
              .when(~F.coalesce(fields_ok, F.lit(False)), "missing_fields"))
    return parsed.select(
        *MESSAGE_KEY, "kafka_ts", "value", "_v",
        F.try_variant_get("_v", "$.database", "string").alias("database"),
        F.try_variant_get("_v", "$.table", "string").alias("table_name"),
        F.try_variant_get("_v", "$.type", "string").alias("op"),
        F.try_variant_get("_v", "$.es", "bigint").alias("es_ms"),
        reason.alias("reason"))


def row_images(parsed: DataFrame, ops: tuple[str, ...] = ROW_OPS,
               with_old: bool = False) -> DataFrame:
    """One row per element of ``data`` with ``row_no`` (from 1), ``fields`` and ``id``.

    With ``with_old`` the matching element of ``old`` comes along as ``old_fields``.
    Elements are cast from VARIANT to ``map<string,string>``: numbers and booleans
    become their JSON text, JSON null stays null, ``\\uXXXX`` escapes are decoded.
    """
    m = parsed.where(F.col("op").isin(*ops)
                     & F.coalesce(_type_of(F.col("_v"), "$.data").startswith("ARRAY"),
                                  F.lit(False)))
    data = F.try_variant_get("_v", "$.data", "array<variant>")
    cols = [c for c in m.columns if c != "_v"]
    if with_old:
        old = F.try_variant_get("_v", "$.old", "array<variant>")
        ex = m.select(*cols, old.alias("_old"), F.posexplode(data).alias("_i", "_e"))
        ex = ex.withColumn("old_fields", F.try_variant_get(
            F.get("_old", F.col("_i")), "$", "map<string,string>")).drop("_old")
    else:
        ex = m.select(*cols, F.posexplode(data).alias("_i", "_e"))
    fields = F.try_variant_get(F.col("_e"), "$", "map<string,string>")
    return (ex.withColumn("fields", fields)
            .withColumn("row_no", (F.col("_i") + 1).cast("int"))
            .withColumn("id", F.try_element_at(F.col("fields"), F.lit("id")).try_cast("bigint"))
            .drop("_i", "_e"))


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return parse_changes(table(spark, base, "change_msgs"))


def change_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that are not usable JSON change records, with a reason."""
    p = _changes(spark, base)
    return p.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")


def change_rows_flattened(spark: SparkSession, base: str) -> DataFrame:
    """One row per changed database row of each INSERT, UPDATE or DELETE message."""
    rows = row_images(_changes(spark, base).where(
        F.schema_of_variant("_v").startswith("OBJECT")))
    return rows.select(*MESSAGE_KEY, "row_no", "database", "table_name", "op",
                       F.timestamp_millis("es_ms").alias("es"), "id", "fields")


def change_row_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every row, with the time from its own change to the row's next one.
    Changes count in order of ``es``, then of the messages; rows without an id have no history."""
    use_utc(spark)
    rows = row_images(_changes(spark, base).where(F.col("reason").isNull())).where(
        F.col("id").isNotNull())
    order = Window.partitionBy("table_name", "id").orderBy("es_ms", *MESSAGE_KEY, "row_no")
    return (rows.select("table_name", "id", F.count_if(F.col("op") != "DELETE").over(order)
                        .alias("version"), F.timestamp_millis("es_ms").alias("valid_from"),
                        F.timestamp_millis(F.lead("es_ms").over(order)).alias("valid_to"),
                        "fields", "op")
            .where(F.col("op") != "DELETE").drop("op"))


def before_image(after: Column, old: Column) -> Column:
    """``after`` with the changed columns set back to their ``old`` values."""
    return F.when(after.isNotNull(), merge_attributes(after, old))


def change_before_images(spark: SparkSession, base: str) -> DataFrame:
    """For every updated row, the row before the update and after it."""
    valid = _changes(spark, base).where(F.col("reason").isNull())
    rows = row_images(valid, ops=("UPDATE",), with_old=True)
    return rows.select(*MESSAGE_KEY, "row_no", "table_name", "id",
                       before_image(F.col("fields"), F.col("old_fields")).alias("before"),
                       F.col("fields").alias("after"))


def change_counts_by_table_type(spark: SparkSession, base: str) -> DataFrame:
    """Messages and changed rows per UTC day of ``es``, table and change type."""
    valid = _changes(spark, base).where(F.col("reason").isNull())
    n_rows = F.coalesce(F.size(F.try_variant_get("_v", "$.data", "array<variant>")), F.lit(0))
    day = F.date_from_unix_date(F.floor(F.col("es_ms") / 86_400_000).cast("int"))
    return valid.groupBy(day.alias("day"), "table_name", "op").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(n_rows).cast("bigint").alias("changed_rows"))


def latest_images(rows: DataFrame) -> DataFrame:
    """The last change of every (table, id) in (es, partition, offset, row_no) order.

    A max over a struct is an ordinary mergeable aggregate: each task keeps only its own
    latest change per key before the shuffle, so a heavily updated row costs nothing
    extra.
    """
    order = F.struct("es_ms", "kafka_partition", "kafka_offset", "row_no")
    last = rows.groupBy("table_name", "id").agg(
        F.max_by(F.struct("op", "fields", order.alias("o")), order).alias("_last"))
    return last.select("table_name", "id", F.col("_last.op").alias("op"),
                       F.col("_last.fields").alias("fields"), F.col("_last.o").alias("order"))


def snapshot_of(msgs: DataFrame) -> DataFrame:
    """Rows present after applying every insert, update and delete in order."""
    valid = parse_changes(msgs).where(F.col("reason").isNull())
    last = latest_images(row_images(valid))
    return last.where(F.col("op") != "DELETE").select("table_name", "id", "fields")


def change_apply_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The current snapshot of each source table after all captured changes."""
    return snapshot_of(table(spark, base, "change_msgs"))


# Reference statements in DuckDB SQL (JSON extension): checks JSON value types with
# json_type, casts row images to maps of text.
_PARSED = """
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM change_msgs),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN CAST(value AS JSON) END AS v
      FROM m),
c AS (SELECT *,
  CASE WHEN v IS NULL THEN 'not_json'
       WHEN coalesce(json_type(v, '$.table'), '') <> 'VARCHAR' OR coalesce(json_type(v, '$.type'), '') <> 'VARCHAR'
         OR coalesce(json_type(v, '$.es'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'missing_fields'
  END AS reason FROM j)
"""

CHANGE_BAD_MESSAGES_SQL = _PARSED + """
SELECT kafka_partition, kafka_offset, value, reason FROM c WHERE reason IS NOT NULL"""

CHANGE_COUNTS_BY_TABLE_TYPE_SQL = _PARSED + """
SELECT CAST(make_timestamp(CAST(v->>'$.es' AS BIGINT) * 1000) AS DATE) AS day, v->>'$.table' AS table_name,
  v->>'$.type' AS op, count(*) AS messages,
  CAST(sum(CASE WHEN json_type(v, '$.data') = 'ARRAY' THEN json_array_length(v, '$.data') ELSE 0 END) AS BIGINT)
    AS changed_rows
FROM c WHERE reason IS NULL GROUP BY ALL"""


COLUMN_CHANGE = "row_no int, id string, column_name string, old_value string, new_value string"


def column_changes(value: str) -> Iterator[tuple]:
    """The columns that an update message really changed, a row for each."""
    def text(x) -> str | None:
        if isinstance(x, (dict, list, bool)):
            x = json.dumps(x, ensure_ascii=False)
        # Half of a character that is written as two escapes is no text on its own.
        return x and x.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    message = json.loads(value, parse_int=str, parse_float=str, parse_constant=str)
    rows, before = message.get("data"), message.get("old")
    for n, (new, old) in enumerate(zip(rows or [], before or []), 1):
        if isinstance(new, dict) and isinstance(old, dict):
            for name in old:
                was, now = text(old[name]), text(new.get(name))
                if was != now:
                    yield n, text(new.get("id")), text(name), was, now


COLUMN_AUDIT = """
SELECT m.kafka_partition, m.kafka_offset, c.row_no, timestamp_millis(m.es_ms) AS changed_at,
  m.table_name, try_cast(c.id AS BIGINT) AS id, c.column_name, c.old_value, c.new_value
FROM updates m, LATERAL column_changes(m.value) c"""


def change_column_audit(spark: SparkSession, base: str,
                        fn: Callable[[str], Iterator[tuple]] = column_changes) -> DataFrame:
    """An audit trail of updates: every column value that changed, before and after."""
    use_utc(spark)
    register_table_function(spark, "column_changes", fn, COLUMN_CHANGE)
    updates = _changes(spark, base).where(F.col("reason").isNull() & (F.col("op") == "UPDATE"))
    return sql(spark, COLUMN_AUDIT, updates=updates.select(*MESSAGE_KEY, "es_ms", "table_name", "value"))
