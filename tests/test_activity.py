import pytest

from eddy.plans import activity
from tests.oracle import check

NAMES = ["activity_bad_messages", "activity_enrich", "activity_running_count",
         "user_activity_trail", "activity_daily_slices", "activity_hourly_by_city"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    check(getattr(activity, name)(spark, base), base, getattr(activity, name.upper() + "_SQL"))


def test_counts_match(spark, sf001):
    check(activity.activity_counts(spark, sf001), sf001, activity.ACTIVITY_COUNTS_SQL)


def test_parse_reasons_on_made_up_messages(spark, tmp):
    # made-up activity messages covering each rule
    values = ["u1,A1,2024-05-06 00:00:01,1,101.5,39.9", None, "", "u1,A1,2024-05-06,1,101",
              ",A1,t,1,1,1", "u1,,t,1,1,1", "u1,A1,t,click,1,1", "u1 , A1 , t , 1 , 1 , 1",
              "u1,A1,t,99999999999,1,1", "u1,A1,t,-7,1,1,extra", "u1,A1,t,1,1e5,1"]
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    got = {r["kafka_offset"]: r["reason"] for r in activity.parse_messages(df).collect()}
    assert got == {0: None, 1: "empty", 2: "empty", 3: "too_few_fields", 4: "empty_id",
                   5: "empty_id", 6: "bad_number", 7: "bad_number", 8: "bad_number",
                   9: None, 10: "bad_number"}


def test_lookup_marks_missing_and_null_names(spark):
    from eddy.operators.enrich import lookup
    facts = spark.createDataFrame([("A1",), ("A2",), ("A9",)], "aid string")
    dim = spark.createDataFrame([("A1", "b"), ("A1", "a"), ("A2", None)], "aid string, name string")
    got = dict(lookup(facts, dim, "aid", "name", "activity_name").collect())
    assert got == {"A1": "a", "A2": None, "A9": "NotFound"}


def test_resolver_errors_fall_back(spark):
    from eddy.operators.enrich import resolve

    def flaky(lon):
        if lon < 0:
            raise RuntimeError("service down")  # made-up failure for the test
        return "北京市" if lon >= 100 else "深圳市"

    df = spark.createDataFrame([(101.0,), (99.0,), (-1.0,), (101.0,)], "longitude double")
    got = sorted(tuple(r) for r in resolve(df, ["longitude"], flaky, "city").collect())
    assert got == [(-1.0, ""), (99.0, "深圳市"), (101.0, "北京市"), (101.0, "北京市")]


def test_rows_take_their_answers_without_a_shuffle(spark):
    from eddy.operators.enrich import resolve

    def place(name, longitude):
        return None if name == "" else f"{name} {longitude}"

    rows = [(1, "a", 1.5), (2, "a", 1.5), (2, "a", 1.5), (3, None, 1.5), (4, "a", None), (5, None, None),
            (6, "", 2.5)]
    df = spark.createDataFrame(rows, "id int, name string, longitude double")
    found = resolve(df, ["name", "longitude"], place, "city")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert sorted((r.id, r.city) for r in found.where("id < 6").collect()) == [
        (1, "a 1.5"), (2, "a 1.5"), (2, "a 1.5"), (3, "None 1.5"), (4, "a nan"), (5, "None nan")]
    assert found.where("id = 6").first().city is None
    assert resolve(df.limit(0), ["name"], place, "city").count() == 0


def test_enrichment_through_executor_resolver(spark, sf001):
    check(activity.activity_enrich_resolver(spark, sf001), sf001, activity.ACTIVITY_ENRICH_SQL)


def test_slow_resolver_calls_time_out_to_the_fallback(spark):
    import time

    from eddy.operators.enrich import resolve

    def slow(lon):
        if lon == 1.0:
            time.sleep(2.0)  # a made-up stalled call
        return "北京市"

    df = spark.createDataFrame([(1.0,), (200.0,)], "longitude double")
    got = dict(resolve(df, ["longitude"], slow, "city", timeout_s=0.3).collect())
    assert got == {1.0: "", 200.0: "北京市"}


def test_a_dead_resolver_holds_a_bounded_number_of_threads():
    import threading

    from eddy.operators.enrich import _Calls

    back, called = threading.Event(), []

    def dead(key):
        called.append(key)
        back.wait(60)  # a made-up service that does not answer
        return key.upper()

    calls = _Calls(dead, "", concurrency=4, timeout_s=0.1, threads=6, fail=False)
    for _ in range(3):
        assert calls.answers([(k,) for k in "abcdefghijkl"]) == [""] * 12
    assert len(called) == 6
    back.set()
    assert calls.answers([("x",), ("y",)]) == ["X", "Y"]


def test_resolver_calls_share_threads_that_end_with_the_task():
    import threading

    from eddy.operators.enrich import _Calls

    callers = set()

    def place(key):
        callers.add(threading.current_thread())
        return key * 2

    calls = _Calls(place, 0, concurrency=4, timeout_s=5.0, threads=6, fail=False)
    for _ in range(3):
        assert calls.answers([(k,) for k in range(200)]) == [2 * k for k in range(200)]
    assert len(callers) <= 4
    calls.close()
    for caller in callers:
        caller.join(5)
    assert not any(caller.is_alive() for caller in callers)


def test_a_resolver_can_fail_the_job(spark):
    import time

    import pytest

    from eddy.operators.enrich import resolve

    def broken(key):
        if key == "late":
            time.sleep(5)  # a made-up stalled call
        raise RuntimeError("service down")

    for key, message in (("a", "service down"), ("late", "no answer from the resolver")):
        df = spark.createDataFrame([(key,)], "k string")
        with pytest.raises(Exception, match=message):
            resolve(df, ["k"], broken, "city", timeout_s=1.0, on_error="fail").collect()
