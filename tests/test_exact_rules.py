"""Inputs that are nearly valid, very large or awkward, made up for these tests."""

import json
import time

from pyspark.sql import functions as F

from eddy.functions import text
from eddy.operators.enrich import resolve
from eddy.plans import changes, members, orders
from tests.oracle import check


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("12 ",)], "t string")
    got = df.select(text.int_text(F.col("t")), text.decimal_text(F.col("t")),
                    text.ipv4_number(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(12, 12.0, 12)] + [(None,) * 3] * 3


def test_integers_are_read_in_one_pass(spark):
    texts = {"-0": 0, "-007": -7, "0" * 60 + "5": 5, "2147483647": 2**31 - 1, "-2147483648": -2**31,
             "2147483648": None, "4294967297": None, "9" * 60: None, "+5": None, "--1": None, "-": None,
             "1.0": None, "1e2": None, " 1": None, "٣": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", text.int_text(F.col("t")).alias("n"))
    assert dict(found.collect()) == texts
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "decimal" not in plan


def test_a_message_is_one_whole_object(spark):
    ok = '{"table":"t","type":"INSERT","es":1'
    values = [ok + "}", ok + "} x", ok + "},{}", ok + "} {}", ok + ',"es":2}', "[]", None, ok, "",
              ok + '},"end"']
    msgs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    got = {r.kafka_offset: r.reason for r in changes.parse_changes(msgs).collect()}
    assert got == {i: None if i in (0, 4) else "not_json" for i in range(len(values))}


def test_before_images_follow_the_new_rows(spark, tmp):
    value = json.dumps({"table": "t", "type": "UPDATE", "es": 1, "data": [{"id": "1", "a": "x"}],
                        "old": [{"a": "w"}, {"a": "v"}]})
    spark.createDataFrame([(0, 1, None, value)], "kafka_partition int, kafka_offset long, "
                          "kafka_ts timestamp, value string").write.parquet(f"{tmp}/change_msgs.parquet")
    got = changes.change_before_images(spark, tmp).collect()
    assert [(r.before, r.after) for r in got] == [({"id": "1", "a": "w"}, {"id": "1", "a": "x"})]


def _members(spark, tmp, rows):
    spark.createDataFrame(rows, "member_id long, name string, age int, country_code string, "
                          "tags array<string>, balance double, signup_ts timestamp_ntz"
                          ).write.parquet(f"{tmp}/members.parquet")
    spark.createDataFrame([("de", "Germany")], "code string, name string"
                          ).write.parquet(f"{tmp}/countries.parquet")


def test_large_balances_capital_sigmas_and_null_columns(spark, tmp):
    balances = [1e27, 2.675, 2.665, 1e-20, -1e300, None]
    _members(spark, tmp, [(i, n, None, None, None, b, None) for i, (b, n) in enumerate(
        zip(balances, ["ΑΣ", "ας", "ασ", "b", "a", None]))])
    got = {r.member_id: r.balance for r in members.members_clean(spark, tmp).collect()}
    assert got == {0: 1e27, 1: 2.68, 2: 2.66, 3: 0.0, 4: -1e300, 5: None}
    order = [r.member_id for r in members.members_sorted_by_name(spark, tmp).collect()]
    assert order == [0, 2, 1, 3, 4, 5]
    members.members_export_files(spark, tmp, f"{tmp}/out")
    lines = spark.read.text(f"{tmp}/out/json").collect()
    assert len(lines) == 6 and all(len(json.loads(r[0])) == 7 for r in lines)


def test_samples_do_not_depend_on_file_splits(spark, sf001):
    draw = lambda: sorted(members.members_sample(spark, sf001).collect(), key=str)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = draw()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        assert draw() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stalled_calls_do_not_use_up_the_time_of_others(spark):
    def city(key):
        if key.startswith("stall"):
            time.sleep(30)
        return key.upper()
    df = spark.createDataFrame([("stall1",), ("stall2",), ("a",), ("b",), ("c",), ("d",)], "k string")
    got = resolve(df.coalesce(1), ["k"], city, "city", concurrency=2, timeout_s=1.0).collect()
    assert {r.k: r.city for r in got} == {"stall1": "", "stall2": "", "a": "A", "b": "B", "c": "C", "d": "D"}


def test_running_cities_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        check(orders.running_cities(spark, base), base, orders.RUNNING_CITIES_SQL)
