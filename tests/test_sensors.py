import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy import reports
from eddy.plans import sensors
from tests.oracle import check

NAMES = ["sensor_running_sum", "sensor_running_max", "sensor_running_min_avg",
         "sensor_running_peak", "sensor_count_window", "sensor_count_window_all",
         "sensor_geometric_mean", "geometric_mean_of_range", "sensor_daily_stats",
         "sensor_high_alerts_per_minute", "top_sensors_by_peak", "sensor_sliding_by_sensor",
         "sensor_sliding_all", "sensor_late_readings", "sensor_tumbling_event_time",
         "sensor_sessions_event_time", "sensor_alerts", "sensor_readings_validated"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    check(getattr(sensors, name)(spark, base), base, getattr(sensors, name.upper() + "_SQL"))


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_block_size_does_not_change_running_results(spark, odd, block):
    r = spark.read.parquet(f"{odd}/readings.parquet")
    base = sorted(map(tuple, sensors.sensor_running_min_avg_of(r).collect()))
    small = sorted(map(tuple, sensors.sensor_running_min_avg_of(r, block_size=block).collect()))
    assert len(base) == len(small)
    for a, b in zip(base, small):
        assert a[:3] == b[:3]
        assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) < 1e-9
    cw = sorted(map(tuple, sensors.sensor_count_window_of(r, ["sensor_id"]).collect()))
    cw_small = sorted(map(tuple, sensors.sensor_count_window_of(r, ["sensor_id"], block_size=block).collect()))
    assert [x[:4] for x in cw] == [x[:4] for x in cw_small]


def test_late_readings_are_reported(spark, sf001):
    sensors.sensor_tumbling_event_time(spark, sf001).collect()
    dropped = reports.report("sensor_tumbling_event_time")["dropped_late"]
    assert dropped == sensors.sensor_late_readings(spark, sf001).count() > 0


def test_fail_fast_validation(spark, sf001):
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    with pytest.raises(Exception, match="failed validation"):
        sensors.validate_readings(r, fail_fast=True).collect()


def test_quarantine_reasons(spark, sf001, tmp):
    good = sensors.sensor_readings_validated(spark, sf001, quarantine_path=f"{tmp}/q")
    bad = spark.read.parquet(f"{tmp}/q")
    assert {r[0] for r in bad.select("reason").distinct().collect()} == {"null", "below absolute zero"}
    n = spark.read.parquet(f"{sf001}/readings.parquet").dropDuplicates(["seq"]).count()
    assert good.count() + bad.count() == n


def test_alert_branches_are_selectable(spark, sf001):
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    high = sensors.alerts_of(r, branches=("high",))
    low = sensors.alerts_of(r, branches=("low",))
    both = sensors.alerts_of(r)
    assert high.count() + low.count() == both.count()
    assert {x[0] for x in high.select("tag").distinct().collect()} == {"high"}


def _kept_windows(rows):
    """Windows of the readings that are not late, by a plain loop over (seq, shard, sensor, at, heat)."""
    rows = sorted(set(rows))
    shards, newest, windows = {r[1] for r in rows}, {}, {}
    for _, shard, sensor, at, heat in rows:
        start = at // 5000 * 5000
        late = len(newest) == len(shards) and start + 5000 <= min(newest.values()) - 3000
        if not late:
            own = windows.setdefault((sensor, start), [])
            own.append(heat)
        newest[shard] = max(at, newest.get(shard, at))
    return {k: (len(v), round(sum(x or 0 for x in v), 6)) for k, v in windows.items()}


def _windows(df):
    return {(r.sensor_id, round(r.window_start.timestamp() * 1000)): (r.n, round(r.temp_sum or 0, 6))
            for r in df.collect()}


def test_partitioned_watermark_equals_a_loop(spark, sf001, odd):
    for base in (sf001, odd):
        rows = spark.read.parquet(f"{base}/readings.parquet").select(
            "seq", "shard", "sensor_id", "ts_ms", F.nanvl("temperature", F.lit(None))).collect()
        got = sensors.sensor_tumbling_partitioned_watermark(spark, base)
        assert {k: v[0] for k, v in _windows(got).items()} == {
            k: v[0] for k, v in _kept_windows(map(tuple, rows)).items()}


def test_partitioned_watermark_takes_any_number_of_partitions(spark):
    draw = random.Random(9)
    rows = [(i, i % 5000, f"s{i % 3}", 20 * i - (400_000 if i > 10_000 and i % 7 == 0 else draw.randint(0, 900)), 1.0) for i in range(12_000)]
    df = spark.createDataFrame([*rows, rows[7]], "seq long, shard int, sensor_id string, ts_ms long, temperature double")
    marked = sensors.mark_late_partitioned(df, "shard", 5000, 3000, block_size=900)
    got = marked.where("NOT late").selectExpr("sensor_id", "window_end_ms - 5000 AS start").collect()
    want = {k: n for k, (n, _) in _kept_windows(rows).items()}
    assert 0 < len(got) < 12_000 and Counter(map(tuple, got)) == want


def test_geometric_mean_sql_name(spark):
    from eddy.functions.aggregates import register_geometric_mean
    register_geometric_mean(spark, "geo_mean")
    got = spark.sql("SELECT geo_mean(CAST(id AS DOUBLE)) FROM range(1, 11)").first()[0]
    assert abs(got - 4.528728688116765) < 1e-12
    got = spark.sql("SELECT geo_mean(CAST(id AS DOUBLE)) FROM range(1, 200)").first()[0]
    assert abs(got - 74.53169502473975) < 1e-9


@pytest.mark.parametrize("block_rows", [300, 4000, 1 << 20])
def test_sessions_do_not_depend_on_block_size(spark, odd, block_rows):
    from tests.oracle import check
    r = spark.read.parquet(f"{odd}/readings.parquet").select(*sensors.READING)
    check(sensors.sessions_of(r, ["sensor_id"], 5000, block_rows=block_rows), odd,
          sensors.SENSOR_SESSIONS_EVENT_TIME_SQL)


def test_geometric_mean_job_and_sql_name_agree(spark, sf001):
    from tests.oracle import rows_of, same_rows
    job = rows_of(sensors.sensor_geometric_mean(spark, sf001).select("sensor_id", "geo_mean"))
    spark.read.parquet(f"{sf001}/readings.parquet").dropDuplicates(["seq"]).createOrReplaceTempView("r")
    # a grouped pandas aggregate cannot share its SELECT with built-in aggregates
    by_sql = rows_of(spark.sql("SELECT sensor_id, geo_mean(temperature) FROM r GROUP BY sensor_id"))
    same_rows(job, by_sql)


def test_reducer_folds_in_arrival_order(spark, sf001):
    got = {r.seq: r.reduced for r in sensors.sensor_running_reduce(spark, sf001).collect()}
    rows = sorted({(r.seq, r.sensor_id, r.temperature) for r in
                   spark.read.parquet(f"{sf001}/readings.parquet").collect()
                   if r.temperature is not None and r.temperature >= 10})
    last = {}
    for seq, sensor, t in rows:
        last[sensor] = 0.8 * last[sensor] + 0.2 * t if sensor in last else t
        assert abs(got.pop(seq) - last[sensor]) < 1e-9
    assert not got
