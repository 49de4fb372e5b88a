"""Jobs that run a user's aggregate, table function, file writer or client, and catalog tables."""

import json
import os
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from eddy.functions.udfs import partial_aggregates, register_aggregate
from eddy.plans import access, audience, changes, orders
from eddy.plans.activity import event_timestamp, parse_messages
from eddy.sinks.parts import write_parts
from eddy.sources.tables import table
from tests.oracle import check, connect, rows_of, same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return odd if request.param == "odd" else sf001


def test_audience_centers(spark, base):
    check(audience.activity_audience_centers(spark, base), base, audience.AUDIENCE_CENTERS_SQL)


def test_aggregates_merge_for_any_number_of_tasks(spark):
    center = audience.GlobeCenter()
    register_aggregate(spark, "center", center, "events long, center_longitude double, "
                                                "center_latitude double, concentration double")
    rows = [("a", 10.0 * i, 5.0 * i) for i in range(18)] + [(None, 0.0, 0.0), (None, 180.0, 0.0)]
    df = spark.createDataFrame(rows, "k string, lon double, lat double")
    results = []
    for parts in (1, 7):
        for held in (0, 10):
            partial_aggregates(df.repartition(parts), ["k"], ["lon", "lat"], center, "array<double>",
                               held).createOrReplaceTempView("parts")
            results.append(rows_of(spark.sql("SELECT k, c.* FROM (SELECT k, center(part) c FROM parts GROUP BY k)")))
    for other in results[1:]:
        same_rows(other, results[0])
    opposite = next(r for r in results[0] if r[0] is None)
    assert opposite[1:4] == (2, None, None) and opposite[4] < 1e-9


def test_column_audit(spark, base):
    want = []
    for part, offset, value in connect(base).execute(
            "SELECT DISTINCT kafka_partition, kafka_offset, value FROM change_msgs").fetchall():
        try:
            m = json.loads(value or "")
        except ValueError:
            continue
        if isinstance(m, dict) and m["type"] == "UPDATE":
            at = datetime(1970, 1, 1) + timedelta(milliseconds=m["es"])
            for n, (new, old) in enumerate(zip(m["data"], m["old"]), 1):
                want += [(part, offset, n, at, m["table"], int(new["id"]), k, v, new.get(k))
                         for k, v in old.items() if v != new.get(k)]
    same_rows(rows_of(changes.change_column_audit(spark, base)), want)


def test_log_archive(spark, base):
    days = defaultdict(lambda: [0, [], 0, 0])
    for i, line in connect(base).execute("SELECT log_id, line FROM access_log").fetchall():
        try:
            head = line.split("|")[0]
            day = datetime.strptime(head, "%Y%m%d%H%M%S").date() if len(head) == 14 and head.isdigit() else None
        except ValueError:
            day = None
        own = days[day]
        own[0] += 1
        own[1].append(i)
        own[2] += len(line.encode())
        own[3] += zlib.crc32(line.encode())
    same_rows(rows_of(access.access_log_archive(spark, base)),
              [(d, n, min(ids), max(ids), size, crc) for d, (n, ids, size, crc) in days.items()])


def test_failed_parts_leave_nothing_behind(spark, tmp):
    df = spark.range(0, 40, 1, 4)

    def numbers(index, batches, create):
        with create(f"part-{index}.txt") as out:
            for batch in batches:
                out.write("".join(f"{x}\n" for x in batch.column("id").to_pylist()).encode())
        if fail == index:
            raise OSError("disk full")  # made up for the test

    fail = None
    write_parts(df, f"{tmp}/out", numbers)
    files = {f"part-{i}.txt": list(range(10 * i, 10 * i + 10)) for i in range(4)}
    read = lambda: {f: [int(x) for x in open(f"{tmp}/out/{f}")] for f in os.listdir(f"{tmp}/out")}
    assert read() == files
    with pytest.raises(Exception, match="part-0.txt"):  # files are there already
        write_parts(df, f"{tmp}/out", numbers)
    assert read() == files
    fail = 2
    with pytest.raises(Exception, match="disk full"):
        write_parts(df, f"{tmp}/other", numbers)
    assert not os.path.exists(f"{tmp}/other") or os.listdir(f"{tmp}/other") == []


def test_order_revenue(spark, base):
    from tests.test_changes import snapshot_brute_force
    con = connect(base)
    country = dict(con.execute("SELECT DISTINCT member_id, country_code FROM members").fetchall())
    names = dict(con.execute("SELECT code, name FROM countries").fetchall())
    found = defaultdict(lambda: [0, set(), []])
    for name, _, fields in snapshot_brute_force(spark, base):
        if name == "t_order":
            f = dict(fields)
            member = int(f["member_id"]) if (f.get("member_id") or "").isdigit() else None
            own = found[country.get(member)]
            own[0] += 1
            own[1] |= {member} - {None}
            own[2] += [float(f["amount"])] if f.get("amount") else []
    want = [(c, names.get(c), n, len(b), sum(a) if a else None) for c, (n, b, a) in found.items()]
    same_rows(rows_of(orders.order_revenue_by_country(spark, base)), want)


def test_bucketed_tables_join_without_a_shuffle(spark, sf001, tmp):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp}/shop'")
    orders.save_order_tables(spark, sf001, "shop", buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.sql("SELECT * FROM shop.orders JOIN shop.members USING (member_id)")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.sql("DROP DATABASE shop CASCADE")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def _events(spark, base):
    parsed = parse_messages(table(spark, base, "activity_msgs")).where("reason IS NULL")
    return [r for r in parsed.withColumn("at", event_timestamp(parsed["event_time"])).collect() if r["at"]]


def test_campaign_reach(spark, base):
    counts, users, first = Counter(), defaultdict(set), {}
    for r in _events(spark, base):
        key = (r["at"].date(), "北京市" if r.longitude >= 100 else "深圳市", r.aid)
        counts[key] += 1
        users[key].add(r.uid)
        first[r.aid, r.uid] = min(key[0], first.get((r.aid, r.uid), key[0]))
    want = [(*k, n, len(users[k]), sum(first[k[2], u] == k[0] for u in users[k])) for k, n in counts.items()]
    same_rows(rows_of(audience.activity_campaign_reach(spark, base)), want)


def test_failing_service_is_closed_and_changes_no_report(spark, sf001, tmp):
    class Service(audience.LongitudeService):
        """Notes in a file when it is opened and closed; fails for some places if told to."""

        def __init__(self, fails):
            self.fails = fails

        def note(self, what):
            with open(f"{tmp}/log", "a") as log:
                log.write(what)

        def __enter__(self):
            self.note("<")
            return self

        def __exit__(self, *error):
            self.note(">")

        def city(self, longitude):
            if self.fails and longitude < 100:
                raise ConnectionError("service gone")
            return super().city(longitude)

    audience.activity_campaign_reach(spark, sf001, lambda: Service(False), view="reach")
    published = rows_of(spark.newSession().table("global_temp.reach"))
    with pytest.raises(Exception, match="service gone"):
        audience.activity_campaign_reach(spark, sf001, lambda: Service(True), view="reach")
    same_rows(rows_of(spark.newSession().table("global_temp.reach")), published)
    log = open(f"{tmp}/log").read()
    assert log.count("<") == log.count(">") >= 2


def test_hot_ranking(spark, base):
    clicks = defaultdict(Counter)
    for r in _events(spark, base):
        if r.event_type == 2:
            last = r["at"].replace(minute=r["at"].minute // 5 * 5, second=0)
            for back in range(12):
                clicks[last - timedelta(minutes=5 * back)][r.aid] += 1
    want = [(start, start + timedelta(hours=1), rank, aid, n) for start, own in clicks.items()
            for rank, (aid, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:10], 1)]
    same_rows(rows_of(audience.activity_hot_ranking(spark, base)), want)
