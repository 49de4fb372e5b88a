"""Checks on executed plans: the shapes that keep the jobs scalable."""

import pytest

from eddy.operators import sizing
from eddy.plans import access, activity, members, sensors, words
from eddy.sources.tables import table_stream
from tests.oracle import rows_of


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_binned_range_join_has_no_nested_loop(spark, sf001):
    plan = executed(access.visits_by_city(spark, sf001))
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    plain = executed(access.visits_by_city_plain(spark, sf001))
    assert "NestedLoopJoin" in plain


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed(access.visits_by_city(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan or "[line#" in plan
    assert "log_id" not in plan.split("access_log.parquet")[0].split("FileScan parquet")[-1]


@pytest.mark.parametrize("job", [access.visits_by_city, sensors.sensor_running_sum,
                                 sensors.sensor_sessions_event_time, members.members_clean,
                                 activity.activity_enrich, words.word_running_totals,
                                 activity.activity_running_count],
                         ids=lambda j: j.__name__)
def test_relational_jobs_stay_on_the_jvm(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for python_stage in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_stage not in plan


@pytest.mark.parametrize("job", [sensors.sensor_running_sum, sensors.sensor_count_window,
                                 sensors.sensor_sessions_event_time, activity.activity_running_count,
                                 words.word_running_totals],
                         ids=lambda j: j.__name__)
def test_no_single_partition_window_over_facts(spark, sf001, job):
    assert "SinglePartition" not in executed(job(spark, sf001))


def test_results_do_not_depend_on_partition_count(spark, odd):
    base = rows_of(sensors.sensor_count_window(spark, odd))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(sensors.sensor_count_window(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = rows_of(sensors.sensor_count_window(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(base) == sorted(three) == sorted(many)


def test_first_match_lookup_has_no_nested_loop(spark, sf001):
    plan = executed(access.visits_by_city_first_match(spark, sf001))
    assert "NestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    sensors.sensor_running_min_avg, sensors.sensor_sessions_event_time, sensors.sensor_sliding_by_sensor,
], ids=lambda j: j.__name__)
def test_tasks_grow_with_the_rows(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    tasks = -(-sensors.readings(spark, sf001).count() // 500)
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan


def test_streams_shuffle_the_fields_in_use_instead_of_the_text(spark, odd, capsys):
    activity.parse_messages(table_stream(spark, odd, "activity_msgs")).select("uid").explain()
    shuffled = capsys.readouterr().out.split("Exchange")[1].splitlines()[1]
    assert "AS uid" in shuffled and ", value#" not in shuffled
