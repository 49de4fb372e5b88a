"""Jobs over orders: the cities and amounts of a province as its orders arrive, and the revenue of
each member country from catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.transforms import sql
from eddy.plans.changes import latest_images, parse_changes, row_images
from eddy.session import scratch_path
from eddy.sources.tables import table

RUNNING_CITIES_SQL = """
SELECT seq, province,
       string_agg(coalesce(city, 'null'), ',' ORDER BY seq) OVER w AS cities,
       sum(amount) OVER w AS amount_total
FROM (SELECT DISTINCT ON (seq) * FROM regional_orders)
WINDOW w AS (PARTITION BY province ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_cities(spark: SparkSession, base: str) -> DataFrame:
    """For every order, the cities of its province's orders so far, joined by commas, and
    their running amount. Each row holds its province's history, so provinces must be short
    enough for that; their orders are therefore kept together."""
    orders = table(spark, base, "regional_orders").dropDuplicates(["seq"])
    so_far = Window.partitionBy("province").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    city = F.coalesce("city", F.lit("null"))
    return orders.select("seq", "province",
                         F.array_join(F.collect_list(city).over(so_far), ",").alias("cities"),
                         F.sum("amount").over(so_far).alias("amount_total"))


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Save a catalog table dealt by ``key``. Tables with the same key and number of buckets join
    without moving a row."""
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .saveAsTable(name))


def save_order_tables(spark: SparkSession, base: str, database: str, buckets: int = 16) -> None:
    """Saves the current orders and the members as ``orders`` and ``members`` of ``database``."""
    changed = parse_changes(table(spark, base, "change_msgs")).where("reason IS NULL AND table_name = 't_order'")
    last = latest_images(row_images(changed).where("id IS NOT NULL"))
    orders = last.where("op <> 'DELETE'").selectExpr(
        "id", "try_cast(try_element_at(fields, 'member_id') AS BIGINT) AS member_id",
        "try_cast(try_element_at(fields, 'amount') AS DOUBLE) AS amount")
    save_bucketed(orders, f"{database}.orders", "member_id", buckets)
    members = table(spark, base, "members").select("member_id", "country_code").dropDuplicates(["member_id"])
    save_bucketed(members, f"{database}.members", "member_id", buckets)


REVENUE = """
SELECT m.country_code, any_value(c.name) AS country_name, count(*) AS orders,
  count(DISTINCT o.member_id) AS buyers, sum(nanvl(o.amount, NULL)) AS revenue
FROM {database}.orders o LEFT JOIN {database}.members m ON o.member_id = m.member_id
LEFT JOIN countries c ON m.country_code = c.code
GROUP BY m.country_code"""


def order_revenue_by_country(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Current orders, buyers and revenue per member country, in SQL over catalog tables. They are
    saved in ``database``, by default a new one in the scratch folder."""
    if database is None:
        database = f"orders_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    save_order_tables(spark, base, database)
    return sql(spark, REVENUE.format(database=database), countries=table(spark, base, "countries"))
