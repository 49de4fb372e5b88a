import math

import pytest
from pyspark.sql import functions as F

from eddy.plans import members
from tests.oracle import check, connect, rows_of

SQL_CASES = [
    (members.members_clean, members.MEMBERS_CLEAN_SQL),
    (members.member_codes_difference, members.MEMBER_CODES_DIFFERENCE_SQL),
    (members.members_collected_by_country, members.MEMBERS_COLLECTED_BY_COUNTRY_SQL),
    (members.member_tags_reshape, members.MEMBER_TAGS_RESHAPE_SQL),
    (members.member_age_filter,
     "SELECT member_id, name, age FROM members WHERE age <= 20"),
    (members.member_country_left_join,
     "SELECT m.member_id, m.name, m.country_code, c.name FROM members m "
     "LEFT JOIN countries c ON m.country_code = c.code"),
    (members.member_country_inner_join,
     "SELECT m.member_id, m.name, m.country_code, c.name FROM members m "
     "JOIN countries c ON m.country_code = c.code"),
    (members.members_distinct, "SELECT DISTINCT * FROM members"),
    (members.member_codes_intersect,
     "SELECT DISTINCT country_code FROM members WHERE country_code IN (SELECT code FROM countries)"),
    (members.members_average_age,
     "SELECT avg(age), count(age) FROM members"),
]

ORDERED = [
    (members.members_sorted,
     "SELECT member_id, name, age FROM members ORDER BY age DESC NULLS LAST, member_id"),
    (members.members_count_by_country,
     "SELECT country_code, count(*) FROM members GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    check(job(spark, base), base, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_is_part_of_the_result(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of(job(spark, base))
    exp = connect(base).execute(sql).fetchall()
    # rows tied on every sort key may come in any order; compare the sort keys in order
    # and the rows as a multiset
    keyed = {members.members_sorted: lambda r: (r[2], r[0]), members.members_count_by_country: lambda r: r}
    key = keyed[job]
    assert [key(r) for r in got] == [key(tuple(r)) for r in exp]
    assert sorted(map(repr, got)) == sorted(repr(tuple(r)) for r in exp)


def test_sorted_by_lower_name(spark, odd):
    got = members.members_sorted_by_name(spark, odd).collect()
    keys = [(r["name"].lower() if r["name"] is not None else None, r["member_id"]) for r in got]
    named = [k for k in keys if k[0] is not None]
    assert named == sorted(named, key=lambda k: (k[0], -k[1]), reverse=True)
    assert all(k[0] is None for k in keys[len(named):])


def test_samples_are_reproducible_and_bounded(spark, sf001):
    a = rows_of(members.members_sample(spark, sf001))
    b = rows_of(members.members_sample(spark, sf001))
    assert a == b
    n = spark.read.parquet(f"{sf001}/members.parquet").count()
    assert abs(len(a) - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1


def test_stratified_sample_keeps_only_known_codes(spark, sf001):
    s = members.members_sample_by_country(spark, sf001)
    m = spark.read.parquet(f"{sf001}/members.parquet")
    codes = {r[0] for r in spark.read.parquet(f"{sf001}/countries.parquet").select("code").collect()}
    got = {r[0]: r[1] for r in s.groupBy("country_code").count().collect()}
    sizes = {r[0]: r[1] for r in m.groupBy("country_code").count().collect()}
    assert set(got) <= codes
    for code, n in sizes.items():
        if code in codes:
            assert abs(got.get(code, 0) - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1
    assert rows_of(s) == rows_of(members.members_sample_by_country(spark, sf001))


def test_clean_rounds_half_even_on_decimal_text(spark, tmp):
    # made-up members with awkward balances, names and codes
    rows = [(1, "  ann   lee ", 30, " US", ["x"], 2.675, None),
            (2, "", 0, "zz", [], 2.665, None),
            (3, None, 121, None, None, None, None)]
    schema = ("member_id bigint, name string, age int, country_code string, tags array<string>, "
              "balance double, signup_ts timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp}/members.parquet")
    spark.createDataFrame([("us", "United States")], "code string, name string").write.parquet(
        f"{tmp}/countries.parquet")
    got = {r["member_id"]: tuple(r) for r in members.members_clean(spark, tmp).collect()}
    assert got[1] == (1, "ann lee", 30, "us", "United States", 2.68)
    assert got[2] == (2, None, None, "zz", "Unknown", 2.66)
    assert got[3] == (3, None, None, None, "Unknown", None)


def test_exports_replace_earlier_files(spark, sf001, tmp):
    first = members.members_export_files(spark, sf001, out_dir=tmp).count()
    again = members.members_export_files(spark, sf001, out_dir=tmp)
    n = spark.read.parquet(f"{sf001}/members.parquet").count()
    assert first == again.count() == n
    assert spark.read.json(f"{tmp}/json").count() == n
    assert spark.read.option("header", "true").csv(f"{tmp}/csv").count() == n
    line = again.where(F.col("line").startswith("")).first()["line"]
    assert "," in line
