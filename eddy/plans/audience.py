"""Who an activity reaches: the centre of its audience on the globe, how many and how many new
users it reached, and the most clicked activities of every hour."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.udfs import map_with_resource, partial_aggregates, register_aggregate
from eddy.operators.transforms import share_view, sql
from eddy.plans.activity import MESSAGE_KEY, event_timestamp, parse_messages, read_fields
from eddy.session import scratch_path, use_utc
from eddy.sinks.keyed import land_rows
from eddy.sources.tables import table, table_stream
from eddy.streaming.ordered import send_heartbeat, with_heartbeats
from eddy.streaming.runner import run_to_end, start_batches


def _valid(parsed: DataFrame) -> DataFrame:
    """Valid messages whose place is on the globe."""
    return parsed.where(F.col("reason").isNull() & F.col("longitude").between(-180, 180)
                        & F.col("latitude").between(-90, 90))


# ---- the centre of an audience --------------------------------------------------------

class GlobeCenter:
    """The mean of points on the unit sphere. Its buffer holds their number and sums."""

    def initialize(self) -> list[float]:
        return [0.0, 0.0, 0.0, 0.0]

    def update(self, buffer: list[float], longitude: float, latitude: float) -> list[float]:
        lon, lat = math.radians(longitude), math.radians(latitude)
        n, x, y, z = buffer
        return [n + 1, x + math.cos(lat) * math.cos(lon), y + math.cos(lat) * math.sin(lon),
                z + math.sin(lat)]

    def merge(self, left: list[float], right: list[float]) -> list[float]:
        return [a + b for a, b in zip(left, right)]

    def evaluate(self, buffer: list[float]) -> dict:
        n, *sums = buffer
        x, y, z = (s / n for s in sums)
        r = math.hypot(x, y, z)
        placed = r > 1e-12 * n ** 0.5  # beyond what rounding leaves of opposite points
        return {"events": int(n), "concentration": r,
                "center_longitude": math.degrees(math.atan2(y, x)) if placed else None,
                "center_latitude": math.degrees(math.atan2(z, math.hypot(x, y))) if placed else None}


CENTERS = """
SELECT aid, c.events, c.center_longitude, c.center_latitude, c.concentration
FROM (SELECT aid, globe_center(part) AS c FROM places GROUP BY aid)"""


def activity_audience_centers(spark: SparkSession, base: str) -> DataFrame:
    """Where on the globe each activity's audience has its centre, and how closely it gathers: 1
    when all are in one place, 0 when they are spread evenly."""
    center = GlobeCenter()
    register_aggregate(spark, "globe_center", center, "events long, center_longitude double, "
                                                      "center_latitude double, concentration double")
    events = _valid(parse_messages(table(spark, base, "activity_msgs")))
    places = partial_aggregates(events, ["aid"], ["longitude", "latitude"], center, "array<double>")
    return sql(spark, CENTERS, places=places)


AUDIENCE_CENTERS_SQL = r"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) string_split(value, ',') AS f FROM activity_msgs),
p AS (SELECT f[2] AS aid, radians(CAST(f[5] AS DOUBLE)) AS lon, radians(CAST(f[6] AS DOUBLE)) AS lat
  FROM m WHERE len(f) >= 6 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?')),
c AS (SELECT aid, count(*) AS events, avg(cos(lat) * cos(lon)) AS x, avg(cos(lat) * sin(lon)) AS y,
  avg(sin(lat)) AS z FROM p GROUP BY aid)
SELECT aid, events, degrees(atan2(y, x)) AS center_longitude,
  degrees(atan2(z, sqrt(x * x + y * y))) AS center_latitude, sqrt(x * x + y * y + z * z) AS concentration FROM c"""


# ---- reach ------------------------------------------------------------------------------

class LongitudeService(AbstractContextManager):
    """A stand-in for a client of a location service: the city from the longitude alone."""

    def __exit__(self, *error) -> None:
        pass

    def city(self, longitude: float) -> str:
        return "北京市" if longitude >= 100 else "深圳市"


def located(events: DataFrame, open_service: Callable[[], AbstractContextManager]) -> DataFrame:
    """``events`` with their ``city``. Each task opens one client and closes it whatever happens; an
    error of the service fails the job."""
    def locate(service, batch: pd.DataFrame) -> pd.DataFrame:
        cities = {x: service.city(x) for x in batch["longitude"].unique()}
        return batch.assign(city=batch["longitude"].map(cities))

    schema = ", ".join(f"{c} {kind}" for c, kind in [*events.dtypes, ("city", "string")])
    return map_with_resource(events, open_service, locate, schema)


def activity_campaign_reach(spark: SparkSession, base: str,
                            open_service: Callable[[], AbstractContextManager] = LongitudeService,
                            view: str = "campaign_reach") -> DataFrame:
    """Events, users and new users of every activity per day and city; a user is new on the first
    day with an event of that activity, wherever. The finished report is published as the global
    view ``view``. If the location service fails, so does the job, and the view stays as it was."""
    use_utc(spark)
    events = _valid(parse_messages(table(spark, base, "activity_msgs"))).select(
        "uid", "aid", "longitude", F.to_date(event_timestamp(F.col("event_time"))).alias("day"))
    visits = (located(events.where("day IS NOT NULL"), open_service)
              .groupBy("aid", "uid", "day", "city").agg(F.count("*").alias("events"))
              .withColumn("first_day", F.min("day").over(Window.partitionBy("aid", "uid"))))
    report = visits.groupBy("day", "city", "aid").agg(
        F.sum("events").alias("events"), F.count("*").alias("users"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"))
    path = f"{scratch_path(spark, 'campaign_reach')}/report"
    report.write.parquet(path)
    return spark.table(share_view(spark.read.parquet(path), view))


# ---- the hottest activities -------------------------------------------------------------

HOT = "window_start timestamp, window_end timestamp, rank int, aid string, clicks long"


def hot_activities_stream(msgs: DataFrame, beats: str, out: str, checkpoint: str, delay: int,
                          top: int = 10):
    """Lands the ``top`` most clicked activities of each one-hour window, a window every five
    minutes, once the watermark, ``delay`` milliseconds behind the newest event, has passed it."""
    events = (_valid(read_fields(msgs.dropDuplicates(MESSAGE_KEY)))
              .withColumn("at_ms", F.unix_millis(event_timestamp(F.col("event_time"))))
              .where("at_ms IS NOT NULL").select("aid", "event_type", "at_ms"))
    timed = with_heartbeats(events, "at_ms", beats).withWatermark("_at", f"{delay} milliseconds")
    # Events of other types move the watermark too, so the filter must stay behind it.
    clicks = timed.where((F.col("event_type") == 2) | F.col("_at").isNull()).groupBy(
        F.window("_at", "1 hour", "5 minutes").alias("w"), "aid").agg(F.count("*").alias("clicks"))

    def rank(batch: DataFrame, batch_id: int) -> None:  # a window is complete when it comes
        place = F.row_number().over(Window.partitionBy("w").orderBy(F.desc("clicks"), "aid"))
        land_rows(batch.withColumn("rank", place).where(F.col("rank") <= top).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rank", "aid",
            "clicks"), out, batch_id)

    return start_batches(clicks, rank, checkpoint)


def activity_hot_ranking(spark: SparkSession, base: str, delay: int = 2 * 3_600_000) -> DataFrame:
    """The ten most clicked activities of every window after the whole stream was read; a last
    heartbeat closes the windows that are still open."""
    use_utc(spark)
    work = scratch_path(spark, "hot_activities")
    at = F.unix_millis(event_timestamp(F.col("event_time")))
    newest = read_fields(table(spark, base, "activity_msgs")).agg(F.max(at)).first()[0]
    for up_to in [None] if newest is None else [None, newest + 3_600_000 + delay]:
        send_heartbeat(spark, f"{work}/heartbeats", up_to)
        run_to_end(hot_activities_stream(table_stream(spark, base, "activity_msgs"),
                                         f"{work}/heartbeats", f"{work}/ranking", f"{work}/checkpoint", delay))
    return spark.read.schema(HOT).parquet(f"{work}/ranking").drop("batch")
