import pytest
from pyspark.sql import functions as F

from eddy import reports
from eddy.plans import access
from tests.oracle import check, rows_of

CASES = [
    (access.visits_by_city, access.VISITS_BY_CITY_SQL, True),
    (access.visits_by_city_first_match, access.VISITS_BY_CITY_FIRST_MATCH_SQL, True),
    (access.visits_by_province_daily, access.VISITS_BY_PROVINCE_DAILY_SQL, False),
    (access.top_paths_per_city, access.TOP_PATHS_PER_CITY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    check(job(spark, base), base, sql, ordered)


def test_plain_and_binned_range_join_agree(spark, sf001):
    binned = rows_of(access.visits_by_city(spark, sf001))
    plain = rows_of(access.visits_by_city_plain(spark, sf001))
    assert binned == plain


def test_invalid_lines_are_reported(spark, sf001):
    df = access.visits_by_city(spark, sf001)
    df.collect()
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    parts = F.split("line", r"\|", -1)
    ok = (F.size(parts) >= 2) & F.get(parts, 1).rlike("^[0-9]+$")
    ok = ok & (F.get(parts, 1).try_cast("decimal(38,0)") <= 4294967295)
    expected = log.where(~F.coalesce(ok, F.lit(False))).count()
    assert reports.report("visits_by_city")["invalid_lines"] == expected


def test_first_match_reports_unmatched(spark, sf001):
    rows = access.visits_by_city_first_match(spark, sf001).collect()
    r = reports.report("visits_by_city_first_match")
    valid = spark.read.parquet(f"{sf001}/access_log.parquet").count() - r["invalid_lines"]
    assert sum(x["visit_cnt"] for x in rows) == valid - r["unmatched_lines"]


def test_parse_quarantine_holds_every_line_once(spark, sf001, tmp):
    good = access.access_log_parse_quarantine(spark, sf001, quarantine_path=f"{tmp}/q")
    bad = spark.read.parquet(f"{tmp}/q")
    ids = good.select("log_id").unionByName(bad.select("log_id"))
    total = spark.read.parquet(f"{sf001}/access_log.parquet").count()
    assert ids.count() == total == ids.distinct().count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "field_count", "bad_time", "bad_address", "bad_status", "bad_bytes"}
    assert good.schema.simpleString() == (
        "struct<log_id:bigint,ts:timestamp,address:bigint,method:string,url:string,"
        "status:int,bytes:bigint,agent:string>")


def test_parse_rules_on_made_up_lines(spark, tmp):
    # made-up log lines for the test
    lines = [(1, "20240506010203|3232261123|GET|/a?x=1|200|512|curl"),
             (2, "20240230010203|1|GET|/a|200|5|ua"),  # 30 February
             (3, "20240506010203|4294967296|GET|/a|200|5|ua"),
             (4, "20240506010203|10.2.3.4|GET|/a|200|5|ua"),
             (5, "20240506010203"),
             (6, " 20240506010203 |1|GET|/a|200|5|ua"),
             (7, "20240506010203|0|GET||200|0|"),
             (8, "20240506010203|1|GET|/a|2x0|5|ua")]
    spark.createDataFrame(lines, "log_id bigint, line string").write.parquet(f"{tmp}/access_log.parquet")
    got = {r["log_id"]: r for r in access.access_log_parse_quarantine(spark, tmp, f"{tmp}/q").collect()}
    assert sorted(got) == [1, 7]
    assert got[7]["url"] == "" and got[7]["agent"] == "" and got[7]["address"] == 0
    reasons = dict(spark.read.parquet(f"{tmp}/q").select("log_id", "reason").collect())
    assert reasons == {2: "bad_time", 3: "bad_address", 4: "bad_address", 5: "field_count",
                       6: "bad_time", 8: "bad_status"}


def test_url_params_and_reencode(spark, tmp):
    # made-up URLs with escapes, '+', raw CJK, stray '%', empty pieces and a fragment
    urls = ["/p?a=1&b=x+y&&c=%E4%B8%AD&d&e=%2&f=%zz#frag&g=2", "/none", "/q?k=v*~é&k=2?"]
    lines = [(i, f"20240506010203|1|GET|{u}|200|5|ua") for i, u in enumerate(urls)]
    spark.createDataFrame(lines, "log_id bigint, line string").write.parquet(f"{tmp}/access_log.parquet")
    params = [tuple(r) for r in access.url_query_params(spark, tmp).orderBy("log_id", "param_no").collect()]
    assert params == [
        (0, 1, "a", "1", "a=1"), (0, 2, "b", "x y", "b=x+y"), (0, 3, "c", "中", "c=%E4%B8%AD"),
        (0, 4, "d", None, "d"), (0, 5, "e", "%2", "e=%2"), (0, 6, "f", "%zz", "f=%zz"),
        (2, 1, "k", "v*~é", "k=v*~é"), (2, 2, "k", "2?", "k=2?")]
    queries = dict(access.url_query_reencode(spark, tmp).collect())
    assert queries == {0: "a=1&b=x+y&c=%E4%B8%AD&d&e=%252&f=%25zz",
                       2: "k=v%2A~%C3%A9&k=2%3F"}


def _query_pieces(url: str) -> list[str]:
    query = url.split("?", 1)[1].split("#", 1)[0]
    return [p for p in query.split("&") if p]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_url_jobs_match_python_codecs(spark, request, which):
    from urllib.parse import quote_plus, unquote_plus
    base = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{base}/access_log.parquet").collect()
    params, queries = [], []
    for r in lines:
        f = r["line"].split("|")
        if len(f) != 7 or "?" not in f[3]:
            continue
        pieces = _query_pieces(f[3])
        encoded = []
        for i, p in enumerate(pieces, 1):
            name, eq, value = p.partition("=")
            dn = unquote_plus(name, errors="replace")
            dv = unquote_plus(value, errors="replace") if eq else None
            params.append((r["log_id"], i, dn, dv, p))
            enc = quote_plus(dn, safe="-_.~")
            encoded.append(enc + "=" + quote_plus(dv, safe="-_.~") if eq else enc)
        queries.append((r["log_id"], "&".join(encoded)))
    from tests.oracle import same_rows
    same_rows(rows_of(access.url_query_params(spark, base)), params)
    same_rows(rows_of(access.url_query_reencode(spark, base)), queries)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_quarantine_matches_python(spark, request, which, tmp):
    import datetime as dt
    import re
    base = request.getfixturevalue(which)
    good = []
    for r in spark.read.parquet(f"{base}/access_log.parquet").collect():
        f = r["line"].split("|")
        if len(f) != 7 or not re.fullmatch(r"[0-9]{14}", f[0]):
            continue
        try:
            ts = dt.datetime.strptime(f[0], "%Y%m%d%H%M%S")
        except ValueError:
            continue
        if not (re.fullmatch(r"[0-9]+", f[1]) and int(f[1]) <= 4294967295):
            continue
        if not (re.fullmatch(r"[0-9]+", f[4]) and re.fullmatch(r"[0-9]+", f[5])):
            continue
        good.append((r["log_id"], ts, int(f[1]), f[2], f[3], int(f[4]), int(f[5]), f[6]))
    from tests.oracle import same_rows
    same_rows(rows_of(access.access_log_parse_quarantine(spark, base, f"{tmp}/q")), good)
