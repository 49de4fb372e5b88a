"""Row histories, delivery audits, click-through, incidents and the city report, each against
SQL or a plain loop over the same rows."""

import datetime as dt
import json

import pytest

from eddy.plans import access, activity, changes, feeds, streams, words
from eddy.sources.tables import table
from tests.oracle import check, connect, rows_of, same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001, odd):
    return odd if request.param == "odd" else sf001


def test_feed_delivery(spark, base):
    check(feeds.feed_delivery_audit(spark, base), base, feeds.FEED_DELIVERY_SQL)


@pytest.mark.parametrize("held", [access.LOOKUP_STRETCHES, 3])
def test_city_report(spark, base, monkeypatch, held):
    monkeypatch.setattr(access, "LOOKUP_STRETCHES", held)
    check(access.city_access_report(spark, base), base, access.CITY_ACCESS_REPORT_SQL)


def test_row_history_against_a_loop(spark, base):
    changed = changes.row_images(changes.parse_changes(table(spark, base, "change_msgs")).where(
        "reason is null")).where("id is not null").collect()
    changed.sort(key=lambda r: (r.es_ms, r.kafka_partition, r.kafka_offset, r.row_no))
    versions = {}
    for r in changed:
        at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.es_ms)
        own = versions.setdefault((r.table_name, r.id), [])
        if own and own[-1][4] is None:
            own[-1][4] = at
        if r.op != "DELETE":
            own.append([r.table_name, r.id, len(own) + 1, at, None, tuple(sorted(r.fields.items()))])
    same_rows(rows_of(changes.change_row_history(spark, base)),
              [tuple(v) for own in versions.values() for v in own])


def test_row_history_goes_on_after_a_delete(spark, tmp):
    def message(i, op, **row):
        return (0, i, dt.datetime(2024, 1, 1), json.dumps(
            {"table": "t", "type": op, "es": 1000 * i, "data": [{"id": 7, **row}]}))
    rows = [message(1, "INSERT", a=None), message(2, "DELETE"), message(3, "UPDATE", a=1),
            message(4, "UPDATE", a=1)]
    spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                "value string").write.parquet(f"{tmp}/change_msgs.parquet")
    found = changes.change_row_history(spark, tmp).orderBy("version").collect()
    assert [(r.version, r.valid_from.second, r.valid_to and r.valid_to.second) for r in found] == [
        (1, 1, 2), (2, 3, 4), (3, 4, None)]
    assert found[0].fields == {"id": "7", "a": None}


CLICK_THROUGH = r"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
    string_split(value, ',') AS f FROM activity_msgs),
e AS (SELECT kafka_partition, kafka_offset, f[1] AS uid, f[2] AS aid, f[4] AS kind,
    try_strptime(replace(f[3], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS done_at FROM m
  WHERE len(f) >= 6 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[4], '-?[0-9]+')
    AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?')),
x AS (SELECT *, EXISTS (SELECT 1 FROM e c WHERE c.kind = '2' AND c.uid = s.uid AND c.aid = s.aid
    AND c.done_at BETWEEN s.done_at AND s.done_at + INTERVAL 30 MINUTE) AS clicked
  FROM e s WHERE s.kind = '1' AND s.done_at IS NOT NULL)
SELECT date_trunc('hour', done_at) AS window_start, date_trunc('hour', done_at) + INTERVAL 1 HOUR, aid,
  count(*), count(*) FILTER (clicked), count(*) FILTER (clicked) / count(*)
FROM x GROUP BY ALL"""


def test_click_through(spark, base):
    check(streams.activity_click_through_hourly(spark, base), base, CLICK_THROUGH)


def _incidents(base):
    found, open_runs = [], {}
    for seq, sensor, at, heat in connect(base).execute(
            "SELECT DISTINCT ON (seq) seq, sensor_id, ts_ms, temperature FROM readings "
            "WHERE temperature >= 10 AND NOT isnan(temperature) ORDER BY seq").fetchall():
        if heat > 11:
            open_runs.setdefault(sensor, []).append((seq, at, heat))
        elif run := open_runs.pop(sensor, None):
            seqs, times, heats = zip(*run)
            found.append((sensor, seqs[0], seqs[-1], *(
                dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)
                for t in (min(times), max(times))), len(run), max(heats)))
    return found


def test_high_incidents(spark, base):
    same_rows(rows_of(streams.sensor_high_incidents(spark, base)), _incidents(base))


def test_rules_coverage(spark, base):
    con = connect(base)
    rules = con.execute("SELECT rule_no, province, city, seg_start, seg_end FROM ip_ranges ORDER BY rule_no").fetchall()
    visits = [int(f[1]) for (line,) in con.execute("SELECT line FROM access_log").fetchall()
              if len(f := line.split("|")) > 1 and f[1].isascii() and f[1].isdigit() and int(f[1]) < 2**32]
    bounds = sorted({x for r in rules for x in (r[3], r[4] + 1)})
    decided, seen = {}, {}
    for a, b in zip(bounds, bounds[1:]):
        owner = next((r[0] for r in rules if r[3] <= a <= r[4]), None)
        decided[owner] = decided.get(owner, 0) + b - a
    for x in visits:
        owner = next((r[0] for r in rules if r[3] <= x <= r[4]), None)
        seen[owner] = seen.get(owner, 0) + 1
    same_rows(rows_of(access.ip_rules_coverage(spark, base)),
              [(n, p, c, max(e - s + 1, 0), decided.get(n, 0), seen.get(n, 0)) for n, p, c, s, e in rules])


def test_outages(spark, base):
    check(streams.sensor_outages(spark, base), base, streams.SENSOR_OUTAGES_SQL)


def test_poison_restart_counts_every_line_once(spark, base):
    check(streams.word_count_poison_restart(spark, base), base, streams.WORD_COUNT_STREAM_SQL)


def test_enriched_events_of_the_stream(spark, base):
    check(streams.activity_enrich(spark, base), base, activity.ACTIVITY_ENRICH_SQL)


def test_failing_resolver_gives_an_empty_city(spark, sf001):
    def resolver(longitude):
        raise OSError("no answer")
    assert {r.city for r in streams.activity_enrich(spark, sf001, resolver).collect()} == {""}


def test_running_totals_of_the_stream(spark, base):
    check(streams.word_running_totals(spark, base), base, words.WORD_RUNNING_TOTALS_SQL)
