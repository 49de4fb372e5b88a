"""Member table jobs: filters, joins to countries, set operations, sorts, samples,
aggregates, list reshaping, a cleaning pass and exports to files and databases.

``countries`` is a lookup table: it is broadcast after its size is checked.
``members`` may hold exact duplicate rows (same member_id); jobs that promise one row
per member drop them with a hash shuffle on member_id, never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.sizing import broadcast_if_small
from eddy.operators.transforms import file_row_draw, sample_by
from eddy.session import scratch_path
from eddy.sinks.files import write_files
from eddy.sources.tables import table

MEMBER_BRIEF = ["member_id", "name", "age", "country_code"]
SAMPLE_SEED = 20240506


def _countries(spark: SparkSession, base: str) -> DataFrame:
    return broadcast_if_small(table(spark, base, "countries").select(
        "code", F.col("name").alias("country_name")))


def member_age_filter(spark: SparkSession, base: str) -> DataFrame:
    """Members aged 20 or younger; the rule is the comparison alone."""
    m = table(spark, base, "members")
    return m.where(F.col("age").isNotNull() & (F.col("age") <= 20)).select("member_id", "name", "age")


def member_country_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every member with the name of the country whose code matches exactly, or null."""
    m = table(spark, base, "members").select("member_id", "name", "country_code")
    c = _countries(spark, base)
    return (m.join(c, m["country_code"] == c["code"], "left")
            .select("member_id", "name", "country_code", "country_name"))


def member_country_inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Members paired with their country; codes that match no country drop the member."""
    m = table(spark, base, "members").select("member_id", "name", "country_code")
    c = _countries(spark, base)
    return (m.join(c, m["country_code"] == c["code"], "inner")
            .select("member_id", "name", "country_code", "country_name"))


def members_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Members by age descending (null ages last), then id ascending."""
    m = table(spark, base, "members")
    return m.select("member_id", "name", "age").orderBy(F.desc_nulls_last("age"), F.asc("member_id"))


def members_sorted_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Members by lower-cased name descending (null names last), then id ascending.

    Each character is lowered on its own: a capital sigma never becomes the final form.
    """
    m = table(spark, base, "members")
    return (m.select("member_id", "name")
            .orderBy(F.lower(F.translate("name", "Σ", "σ")).desc_nulls_last(), F.asc("member_id")))


def members_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Rows that repeat exactly, kept once."""
    return table(spark, base, "members").distinct()


def member_codes_intersect(spark: SparkSession, base: str) -> DataFrame:
    """Country codes that members use and the country table holds, compared as stored."""
    m = table(spark, base, "members").select(F.col("country_code").alias("code"))
    c = table(spark, base, "countries").select("code")
    return m.where(F.col("code").isNotNull()).intersect(c)


def member_codes_difference(spark: SparkSession, base: str) -> DataFrame:
    """Country codes that members use and the country table lacks (null is one value)."""
    m = table(spark, base, "members").select(F.col("country_code").alias("code"))
    c = table(spark, base, "countries").select("code")
    return m.subtract(c)


def members_sample(spark: SparkSession, base: str, fraction: float = 0.1,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample: each row is kept with probability ``fraction``."""
    m = table(spark, base, "members").where(file_row_draw(seed) < fraction)
    return m.select(*MEMBER_BRIEF)


def members_sample_by_country(spark: SparkSession, base: str, fraction: float = 0.2,
                              seed: int = SAMPLE_SEED) -> DataFrame:
    """A stratified sample: ``fraction`` for every code of the country table, 0 otherwise."""
    m = table(spark, base, "members").select(*MEMBER_BRIEF, file_row_draw(seed).alias("draw"))
    fractions = table(spark, base, "countries").select(
        F.col("code").alias("country_code"), F.lit(fraction).alias("fraction"))
    return sample_by(m, "country_code", fractions, seed, draw="draw")


def members_average_age(spark: SparkSession, base: str) -> DataFrame:
    """Mean of the non-null ages over all rows, with their count."""
    m = table(spark, base, "members")
    return m.agg(F.avg("age").alias("avg_age"), F.count("age").alias("n_ages"))


def members_count_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Rows per country code as stored (null is a group), ranked by count."""
    m = table(spark, base, "members")
    return (m.groupBy("country_code").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("country_code")))


def members_collected_by_country(spark: SparkSession, base: str) -> DataFrame:
    """The sorted member ids of each country code with the list size.

    The list is the requested output, so its size grows with the group; the count is
    taken by the aggregate itself rather than from the list.
    """
    m = table(spark, base, "members")
    return m.groupBy("country_code").agg(
        F.array_sort(F.collect_list("member_id")).alias("member_ids"),
        F.count(F.lit(1)).alias("n"))


def member_tags_reshape(spark: SparkSession, base: str) -> DataFrame:
    """List features of each member's tags: ends, size, distinct, upper, long and joined."""
    m = table(spark, base, "members").select("member_id", "tags").dropDuplicates(["member_id"])
    t = F.col("tags")

    def keep(expr):
        return F.when(t.isNotNull(), expr)

    n = F.size(t)
    return m.select(
        "member_id",
        keep(n).cast("int").alias("n_tags"),
        keep(F.get(t, 0)).alias("first_tag"),
        keep(F.get(t, n - 1)).alias("last_tag"),
        keep(F.array_distinct(t)).alias("distinct_tags"),
        keep(F.transform(t, F.upper)).alias("upper_tags"),
        keep(F.filter(t, lambda x: F.length(x) > 4)).alias("long_tags"),
        keep(F.array_join(t, "|")).alias("joined"))


def members_clean(spark: SparkSession, base: str) -> DataFrame:
    """One cleaning pass: tidy names, drop impossible ages, normalise codes, round balances."""
    m = table(spark, base, "members").dropDuplicates(["member_id"])
    name = F.regexp_replace(F.regexp_replace("name", r"^\s+|\s+$", ""), " {2,}", " ")
    code = F.lower(F.trim("country_code"))
    cleaned = m.select(
        "member_id",
        F.when(name != "", name).alias("name"),
        F.when(F.col("age").between(1, 120), F.col("age")).alias("age"),
        code.alias("country_code"),
        # half-to-even on the shortest decimal text of the double, not on its binary value;
        # doubles from 1e16 on are whole numbers
        F.when(F.abs("balance") < 1e16, F.bround(
            F.col("balance").cast("string").cast("decimal(38,20)"), 2).cast("double"))
        .otherwise(F.col("balance")).alias("balance"))
    c = _countries(spark, base)
    joined = cleaned.join(c, cleaned["country_code"] == c["code"], "left")
    return joined.select("member_id", "name", "age", "country_code",
                         F.coalesce("country_name", F.lit("Unknown")).alias("country_name"),
                         "balance")


def export_lines(members: DataFrame) -> DataFrame:
    """The text export: ``member_id,name`` with an empty name for null."""
    return members.select(F.concat_ws(",", F.col("member_id").cast("string"),
                                      F.coalesce("name", F.lit(""))).alias("line"))


def members_export_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export members as JSON lines, CSV with a header, and text lines; return the text lines."""
    out = out_dir or scratch_path(spark, "members_export")
    m = table(spark, base, "members")
    write_files(m, f"{out}/json", "json")
    write_files(m, f"{out}/csv", "csv")
    write_files(export_lines(m), f"{out}/text", "text")
    return spark.read.text(f"{out}/text").select(F.col("value").alias("line"))


MEMBERS_CLEAN_SQL = """
WITH m AS (SELECT DISTINCT ON (member_id) * FROM members),
c AS (
  SELECT member_id,
    nullif(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), ' {2,}', ' ', 'g'), '') AS name,
    CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
    lower(trim(country_code)) AS country_code,
    CAST(round_even(CAST(CAST(balance AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS balance
  FROM m)
SELECT c.member_id, c.name, c.age, c.country_code, coalesce(k.name, 'Unknown') AS country_name, c.balance
FROM c LEFT JOIN countries k ON c.country_code = k.code
"""

MEMBER_CODES_DIFFERENCE_SQL = """
SELECT DISTINCT country_code AS code FROM members
WHERE country_code IS NULL OR country_code NOT IN (SELECT code FROM countries)
"""

MEMBERS_COLLECTED_BY_COUNTRY_SQL = """
SELECT country_code, list_sort(list(member_id)) AS member_ids, CAST(count(*) AS BIGINT) AS n
FROM members GROUP BY country_code
"""

MEMBER_TAGS_RESHAPE_SQL = """
WITH m AS (SELECT DISTINCT ON (member_id) member_id, tags FROM members)
SELECT member_id,
  CAST(len(tags) AS INTEGER) AS n_tags,
  tags[1] AS first_tag,
  CASE WHEN len(tags) > 0 THEN tags[len(tags)] END AS last_tag,
  CASE WHEN tags IS NOT NULL THEN list_filter(tags, lambda x, i: list_position(tags, x) = i) END AS distinct_tags,
  list_transform(tags, lambda x: upper(x)) AS upper_tags,
  list_filter(tags, lambda x: length(x) > 4) AS long_tags,
  array_to_string(tags, '|') AS joined
FROM m
"""


def copy_table(source: DataFrame, url: str, target_table: str, parquet_path: str,
               properties: dict | None = None) -> DataFrame:
    """Project a member table (``ID`` = member_id * 10, ``name``) into a database table
    (appended) and a Parquet folder (overwritten), reading the source once for both."""
    from eddy.sinks.jdbc import write_jdbc

    projected = source.select((F.col("member_id") * 10).alias("ID"), "name").persist()
    try:
        write_jdbc(projected, url, target_table, mode="append", properties=properties)
        projected.write.mode("overwrite").parquet(parquet_path)
    finally:
        projected.unpersist()
    return projected
