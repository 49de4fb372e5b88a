import json

import pytest

from eddy.plans import changes
from tests.oracle import check, same_rows


@pytest.mark.parametrize("name", ["change_bad_messages", "change_counts_by_table_type"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    check(getattr(changes, name)(spark, base), base, getattr(changes, name.upper() + "_SQL"))


def _messages(spark, base):
    """Distinct messages decoded with Python's json module, the brute-force reference."""
    rows = spark.read.parquet(f"{base}/change_msgs.parquet").dropDuplicates(
        ["kafka_partition", "kafka_offset"]).collect()
    out = []
    for r in rows:
        try:
            v = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            v = None
        out.append((r, v if isinstance(v, dict) else None))
    return out


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return json.dumps(x) if isinstance(x, (dict, list)) else str(x)


def _valid(v):
    return (v is not None and isinstance(v.get("table"), str) and isinstance(v.get("type"), str)
            and isinstance(v.get("es"), (int, float)) and not isinstance(v.get("es"), bool))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flattened_rows_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    exp = []
    for r, v in _messages(spark, base):
        if v is None or v.get("type") not in changes.ROW_OPS or not isinstance(v.get("data"), list):
            continue
        for i, e in enumerate(v["data"], 1):
            fields = {k: _text(x) for k, x in e.items()} if isinstance(e, dict) else None
            rid = fields.get("id") if fields else None
            exp.append((r["kafka_partition"], r["kafka_offset"], i, v.get("database"),
                        v.get("table"), v.get("type"),
                        int(rid) if rid is not None and rid.lstrip("-").isdigit() else None,
                        tuple(sorted(fields.items())) if fields is not None else None))
    got = [(r[0], r[1], r[2], r[3], r[4], r[5], r[7],
            tuple(sorted(r[8].items())) if r[8] is not None else None)
           for r in changes.change_rows_flattened(spark, base).collect()]
    same_rows(got, exp)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_before_images_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    exp = []
    for r, v in _messages(spark, base):
        if not _valid(v) or v["type"] != "UPDATE" or not isinstance(v.get("data"), list):
            continue
        old = v.get("old") if isinstance(v.get("old"), list) else []
        for i, e in enumerate(v["data"]):
            after = {k: _text(x) for k, x in e.items()}
            o = old[i] if i < len(old) and isinstance(old[i], dict) else {}
            before = {**after, **{k: _text(x) for k, x in o.items()}}
            rid = after.get("id")
            exp.append((r["kafka_partition"], r["kafka_offset"], i + 1, v["table"],
                        int(rid) if rid is not None and rid.isdigit() else None,
                        tuple(sorted(before.items())), tuple(sorted(after.items()))))
    got = [(r[0], r[1], r[2], r[3], r[4], tuple(sorted(r[5].items())), tuple(sorted(r[6].items())))
           for r in changes.change_before_images(spark, base).collect()]
    same_rows(got, exp)


def snapshot_brute_force(spark, base):
    changes_by_key = {}
    for r, v in _messages(spark, base):
        if not _valid(v) or v["type"] not in changes.ROW_OPS or not isinstance(v.get("data"), list):
            continue
        for i, e in enumerate(v["data"], 1):
            fields = {k: _text(x) for k, x in e.items()}
            rid = fields.get("id")
            rid = int(rid) if rid is not None and rid.lstrip("-").isdigit() else None
            order = (v["es"], r["kafka_partition"], r["kafka_offset"], i)
            key = (v["table"], rid)
            if key not in changes_by_key or changes_by_key[key][0] < order:
                changes_by_key[key] = (order, v["type"], fields)
    return [(t, i, tuple(sorted(f.items()))) for (t, i), (_o, op, f) in changes_by_key.items()
            if op != "DELETE"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    got = [(r[0], r[1], tuple(sorted(r[2].items())))
           for r in changes.change_apply_snapshot(spark, base).collect()]
    same_rows(got, snapshot_brute_force(spark, base))


def test_bad_message_reasons_on_made_up_values(spark):
    # made-up change messages: heartbeat, truncated, non-object, wrong field types
    values = ['{"table":"t","type":"INSERT","es":1,"data":[{"id":"1"}]}', "heartbeat",
              '{"table":"t","type":"INS', "[1,2]", '{"table":1,"type":"INSERT","es":1}',
              '{"table":"t","type":"INSERT","es":"1"}', None]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    got = {r["kafka_offset"]: r["reason"] for r in changes.parse_changes(df).collect()}
    assert got == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "missing_fields",
                   5: "missing_fields", 6: "not_json"}
