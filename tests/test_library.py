import contextlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eddy.functions.maps import merge_attributes
from eddy.functions.udfs import flat_map, map_with_resource, register_scalar, running_reduce
from eddy.operators.parse import explode_chars, parse_delimited, tokenize
from eddy.operators.running import running_concat, running_max, running_sum
from eddy.operators.transforms import co_map, share_view, sql
from eddy.sources.files import read_csv, read_json, read_lines


def test_parse_delimited_modes(spark):
    # made-up sensor lines: a good one, a short one, a non-numeric one, extra fields
    lines = spark.createDataFrame([("s1,1593270588681,10.6",), ("s2,15",), ("s3,x,1.0",),
                                   ("s4,5,2.5,extra",)], "value string")
    schema = [("id", "string"), ("ts", "bigint"), ("temperature", "double")]
    dropped = parse_delimited(lines, "value", schema, on_error="drop").collect()
    assert [tuple(r) for r in dropped] == [("s1", 1593270588681, 10.6), ("s4", 5, 2.5)]
    nulled = parse_delimited(lines, "value", schema, on_error="null").collect()
    assert [tuple(r) for r in nulled][1:3] == [("s2", 15, None), ("s3", None, 1.0)]
    with pytest.raises(Exception, match="unparsable"):
        parse_delimited(lines, "value", schema).collect()
    piped = spark.createDataFrame([("a|1",)], "value string")
    assert parse_delimited(piped, "value", [("k", "string"), ("n", "int")], sep="|").first() == ("a", 1)


def test_tokenize_empties(spark):
    df = spark.createDataFrame([("a  b ",)], "line string")
    words = lambda mode: [r[0] for r in tokenize(df, "line", " ", mode).collect()]
    assert words("drop") == ["a", "b"]
    assert words("keep") == ["a", "", "b", ""]
    assert words("drop_trailing") == ["a", "", "b"]


def test_explode_chars_keeps_code_points(spark):
    df = spark.createDataFrame([("Ab\U0001F600é",)], "w string")
    assert [r[0] for r in explode_chars(df, "w").collect()] == ["A", "b", "\U0001F600", "e", "́"]


def test_regional_orders_running_forms(spark):
    # the regional-orders example: four orders in province 四川 in arrival order
    rows = [(1, "四川", "成都", 2000.0), (2, "四川", "眉山", 1000.0), (3, "四川", "成都", 3000.0),
            (4, "四川", "眉山", 2000.0)]
    df = spark.createDataFrame(rows, "seq bigint, province string, city string, amount double")
    for block in (1, 2, 100):
        b = F.floor(F.col("seq") / block)
        c = running_concat(df, ["province"], "city", ["seq"], b).orderBy("seq").collect()
        assert [r["running_concat"] for r in c] == ["成都", "成都,眉山", "成都,眉山,成都", "成都,眉山,成都,眉山"]
        s = running_sum(df, ["province"], "amount", ["seq"], b).orderBy("seq").collect()
        assert [r["running_sum"] for r in s] == [2000.0, 3000.0, 6000.0, 8000.0]
        m = running_max(df, ["province", "city"], "amount", ["seq"], b).orderBy("seq").collect()
        assert [r["running_max"] for r in m] == [2000.0, 1000.0, 3000.0, 2000.0]


def test_sensor_fixture_peaks_and_tags(spark):
    from eddy.plans.sensors import alerts_of, sensor_running_peak_of
    rows = [(1, "sensor#1", 1593270588681, 10.6), (2, "sensor#1", 1593270588682, 10.1),
            (3, "sensor#2", 1593270588183, 12.7), (4, "sensor#2", 1593270588084, 11.4),
            (5, "sensor#3", 1593270588485, 14.2), (6, "sensor#3", 1593270588286, 12.5),
            (7, "sensor#1", 1593270588987, 10.9), (8, "sensor#2", 1593270588988, 9.0)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts_ms bigint, temperature double")
    peaks = {r.seq: (r.peak_ts % 1000, r.peak_temp) for r in sensor_running_peak_of(df).collect()}
    assert peaks == {1: (681, 10.6), 2: (682, 10.6), 3: (183, 12.7), 4: (183, 12.7),
                     5: (485, 14.2), 6: (485, 14.2), 7: (987, 10.9)}
    tags = {r.seq: r.tag for r in alerts_of(df).collect()}
    assert tags == {1: "low", 2: "low", 3: "high", 4: "high", 5: "high", 6: "high", 7: "low"}


def test_count_window_fixtures(spark):
    from eddy.operators.running import count_windows
    ungrouped = spark.createDataFrame([(i, i) for i in range(1, 6)], "seq bigint, value int")
    got = count_windows(ungrouped, [], ["seq"], 3, F.floor(F.col("seq") / 2), [F.sum("value").alias("s")])
    assert [r.s for r in got.collect()] == [6]
    keyed = [("hadoop", 1), ("scala", 1), ("flink", 1), ("hadoop", 2), ("hadoop", 3), ("flink", 2),
             ("scala", 2), ("scala", 3), ("flink", 4)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(keyed)], "seq bigint, key string, value int")
    got = count_windows(df, ["key"], ["seq"], 3, F.floor(F.col("seq") / 4), [F.sum("value").alias("s")])
    assert sorted((r.key, r.s) for r in got.collect()) == [("flink", 7), ("hadoop", 6), ("scala", 6)]


def test_merge_attributes(spark):
    df = spark.createDataFrame([({"a": "1", "b": "2"}, {"b": "9", "c": "3"}), ({"a": "1"}, None)],
                               "base map<string,string>, patch map<string,string>")
    got = [r[0] for r in df.select(merge_attributes(F.col("base"), F.col("patch"), drop=("a",))).collect()]
    assert got == [{"b": "9", "c": "3"}, {}]


def test_user_functions(spark):
    def doubled(s: pd.Series) -> pd.Series:
        return s * 2

    register_scalar(spark, "doubled", doubled, "long")
    assert spark.sql("SELECT doubled(id) FROM range(3)").collect() == [(0,), (2,), (4,)]
    df = spark.createDataFrame([("a b",), ("c",)], "line string")
    flat = flat_map(df, lambda rec: [(w,) for w in rec["line"].split(" ")], "word string")
    assert sorted(r[0] for r in flat.collect()) == ["a", "b", "c"]

    class Resource(contextlib.AbstractContextManager):
        def __enter__(self):
            self.prefix = "opened:"
            return self

        def __exit__(self, *exc):
            return False

    mapped = map_with_resource(df, Resource, lambda res, pdf: pdf.assign(line=res.prefix + pdf["line"]),
                               "line string")
    assert sorted(r[0] for r in mapped.collect()) == ["opened:a b", "opened:c"]


def test_running_reduce_is_ordered(spark):
    rows = [(k, i, str(i)) for k in ("x", "y") for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq int, v string")
    # a non-commutative reducer: newest value first
    got = running_reduce(df, ["k"], ["seq"], "v", lambda acc, x: x + acc, "acc", "string")
    assert {(r.k, r.seq): r.acc for r in got.collect()}[("y", 4)] == "43210"


def test_sql_views_co_map_and_sources(spark, tmp):
    left = spark.createDataFrame([("s1", 12.0)], "id string, temperature double")
    right = spark.createDataFrame([(3,)], "code int")
    both = co_map(left, right, [F.col("id").alias("label"), F.col("temperature").alias("v")],
                  [F.col("code").cast("string").alias("label"), F.lit(None).cast("double").alias("v")])
    assert both.count() == 2
    assert sql(spark, "SELECT count(*) FROM t WHERE v > 10", t=both).first()[0] == 1
    name = share_view(both, "shared_both")
    assert spark.newSession().table(name).count() == 2
    with open(f"{tmp}/p.csv", "w", encoding="utf-8") as f:
        f.write("1,ann,20\n2,bo,31\n")
    assert read_csv(spark, f"{tmp}/p.csv", ["id", "name", "age"]).where("age > 25").first()["name"] == "bo"
    with open(f"{tmp}/p.json", "w", encoding="utf-8") as f:
        f.write('{"name":"ann","age":20}\n{"name":"bo","age":31}\n')
    assert read_json(spark, f"{tmp}/p.json", "name string, age int").count() == 2
    assert [r[0] for r in read_lines(spark, f"{tmp}/p.csv").collect()] == ["1,ann,20", "2,bo,31"]
