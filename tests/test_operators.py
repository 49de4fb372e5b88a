from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eddy.functions.text import double_text, int_text, ipv4_number
from eddy.operators.blocks import block_cuts, with_block
from eddy.operators.ranges import first_match_segments, range_join, range_lookup
from eddy.operators.running import Agg, count_windows, running

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ranges_st = st.lists(st.tuples(st.integers(0, 300), st.integers(0, 300)), min_size=1, max_size=25)
points_st = st.lists(st.one_of(st.none(), st.integers(-5, 320)), min_size=1, max_size=60)


@SETTINGS
@given(ranges=ranges_st, points=points_st)
def test_binned_range_join_equals_brute_force(spark, ranges, points):
    r = spark.createDataFrame([(i, lo, hi, f"c{i % 4}") for i, (lo, hi) in enumerate(ranges)],
                              "rule_no int, lo bigint, hi bigint, city string")
    p = spark.createDataFrame([(i, x) for i, x in enumerate(points)], "pid int, x bigint")
    got = sorted((row.pid, row.rule_no) for row in range_join(p, r, "x", "lo", "hi").collect())
    exp = sorted((i, j) for i, x in enumerate(points) if x is not None
                 for j, (lo, hi) in enumerate(ranges) if lo <= x <= hi)
    assert got == exp


@SETTINGS
@given(ranges=ranges_st, points=points_st)
def test_range_lookup_takes_lowest_priority(spark, ranges, points):
    r = spark.createDataFrame([(i, lo, hi, f"c{i}") for i, (lo, hi) in enumerate(ranges)],
                              "rule_no int, lo bigint, hi bigint, city string")
    # repeated points must survive: each point row appears twice
    p = spark.createDataFrame([(x,) for x in points] * 2, "x bigint")
    got = sorted(((row.x, row.city) for row in
                  range_lookup(p, r, "x", "lo", "hi", "rule_no", ["city"], on_miss="null").collect()),
                 key=repr)
    exp = []
    for x in points * 2:
        hits = [j for j, (lo, hi) in enumerate(ranges) if x is not None and lo <= x <= hi]
        exp.append((x, f"c{min(hits)}" if hits else None))
    assert got == sorted(exp, key=repr)


@SETTINGS
@given(ranges=ranges_st, block_rows=st.integers(1, 8))
def test_segments_keep_the_first_range_of_every_number(spark, ranges, block_rows):
    ranges = [*ranges, (-2**40, 2**40)]  # one range covers everything, and comes last
    r = spark.createDataFrame([(i, lo, hi, None if i % 3 else f"c{i}") for i, (lo, hi) in enumerate(ranges)],
                              "rule_no int, lo bigint, hi bigint, city string")
    got = sorted(map(tuple, first_match_segments(r, "lo", "hi", "rule_no", ["city"], block_rows).collect()))
    assert all(a[1] < b[0] for a, b in zip(got, got[1:]))
    assert got[0][0] == -2**40 and got[-1][1] == 2**40
    owner = {x: (i, c) for lo, hi, i, c in got for x in range(max(lo, -1), min(hi, 301) + 1)}
    for x in range(-1, 302):
        first = min(i for i, (lo, hi) in enumerate(ranges) if lo <= x <= hi)
        assert owner[x] == (first, None if first % 3 else f"c{first}")


def test_blocks_have_even_sizes(spark):
    df = spark.range(10_000).selectExpr("id", "CAST(pow(id / 1000, 5) AS BIGINT) AS at", "timestamp_micros(id * id) AS t")
    for order in ("id", "at", "t"):
        blocks = with_block(df, order, block_cuts(df, order, 1000)).groupBy("_blk").agg(
            F.count("*").alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")).orderBy("_blk").collect()
        assert all(a.hi < b.lo for a, b in zip(blocks, blocks[1:]))
        assert order == "at" or (len(blocks) == 10 and max(b.n for b in blocks) <= 1100)


rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]),
                             st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
                   min_size=1, max_size=80)


@SETTINGS
@given(rows=rows_st, block=st.integers(1, 9))
def test_blockwise_running_equals_plain_window(spark, rows, block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "seq bigint, k string, v double")
    out = running(df, ["k"], ["seq"], [Agg("s", "sum", "v"), Agg("c", "count", "v"),
                                        Agg("n", "rows"), Agg("lo", "min", "v"),
                                        Agg("hi", "max", "v"), Agg("f", "first", "v")],
                  F.floor(F.col("seq") / block))
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("seq", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"),
                    F.count(F.lit(1)).over(w).alias("n"), F.min("v").over(w).alias("lo"),
                    F.max("v").over(w).alias("hi"), F.first("v").over(w).alias("f"))
    got = {r.seq: r for r in out.collect()}
    for r in ref.collect():
        g = got[r.seq]
        assert (g.c, g.n, g.lo, g.hi, g.f) == (r.c, r.n, r.lo, r.hi, r.f)
        assert (g.s is None and r.s is None) or abs(g.s - r.s) < 1e-9


@SETTINGS
@given(rows=rows_st, block=st.integers(1, 9))
def test_exclusive_frame_and_count_windows(spark, rows, block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                               "seq bigint, k string, v double")
    out = running(df, [], ["seq"], [Agg("m", "max", "seq")], F.floor(F.col("seq") / block),
                  frame="exclusive")
    assert all((r.m is None) == (r.seq == 0) and (r.m is None or r.m == r.seq - 1)
               for r in out.collect())
    wins = count_windows(df, ["k"], ["seq"], 3, F.floor(F.col("seq") / block),
                         [F.count(F.lit(1)).alias("size")])
    per_key = {}
    for i, (k, _v) in enumerate(rows):
        per_key.setdefault(k, []).append(i)
    exp = sorted((k, n // 3 + 1, s[n], s[n + 2]) for k, s in per_key.items()
                 for n in range(0, len(s) - len(s) % 3, 3))
    got = sorted((r.k, r.window_no, r.first_seq, r.last_seq) for r in wins.collect())
    assert got == exp


def test_double_text_matches_shortest_repr(spark):
    values = [24.0, 10.6, -999.0, 1e7, 12345678.9, 1e-4, -0.00123, 1e22, 0.0, 123.456, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]

    def expected(v):
        if v is None:
            return None
        from decimal import Decimal
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"

    assert got == [expected(v) for v in values]


def test_number_checks(spark):
    df = spark.createDataFrame([(s,) for s in ["0", "4294967295", "4294967296", "00012", "-1",
                                                " 1", "1.0", "", None, "2147483648",
                                                "-2147483648"]], "s string")
    got = [tuple(r) for r in df.select(ipv4_number(F.col("s")), int_text(F.col("s"))).collect()]
    assert got == [(0, 0), (4294967295, None), (None, None), (12, 12), (None, -1), (None, None),
                   (None, None), (None, None), (None, None), (2147483648, None),
                   (None, -2147483648)]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=st.characters(blacklist_characters="\n", blacklist_categories=("Cs",)),
                              max_size=12), max_size=30),
       tail=st.text(alphabet="ab", max_size=5), chunk=st.integers(1, 40), cut=st.integers(0, 200))
def test_tail_reader_delivers_each_complete_line_once(tmp_path_factory, lines, tail, chunk, cut):
    from eddy.sources.tail import TailReader
    folder = tmp_path_factory.mktemp("tail")
    data = "".join(f"{x}\n" for x in lines).encode("utf-8")
    path = folder / "f.txt"
    path.write_bytes(data[: min(cut, len(data))])
    reader = TailReader({"path": str(folder), "chunkBytes": str(chunk)})
    got, start = [], {}
    for _ in range(2):  # before and after the rest of the file arrives
        end = reader.latestOffset()
        for part in reader.partitions(start, end):
            got.extend(line for _f, _o, line in reader.read(part))
        start = end
        path.write_bytes(data + tail.encode("utf-8"))
    assert got == lines


def test_range_join_bins_follow_each_range_size(spark):
    from eddy.operators.ranges import _BIN, _SIZE, range_join
    ranges = spark.range(20_000).selectExpr("id * 3 AS lo", "id * 3 AS hi").union(
        spark.createDataFrame([(0, 4_000_000_000)], "lo long, hi long"))
    points = spark.createDataFrame([(0,), (1,), (59_997,), (4_000_000_001,), (None,)], "p long")
    found = range_join(points, ranges, "p", "lo", "hi")
    assert sorted(r.p for r in found.collect()) == [0, 0, 1, 59_997, 59_997]
    assert found.columns == ["p", "lo", "hi"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert _BIN in plan and _SIZE in plan
