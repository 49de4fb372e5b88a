import pytest

from eddy.plans import words
from tests.oracle import check, rows_of

NAMES = ["word_count_daily_file", "char_frequencies", "word_counts_by_5s_window",
         "word_running_totals"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    check(getattr(words, name)(spark, base), base, getattr(words, name.upper() + "_SQL"))


def test_daily_file_holds_ranked_rows(spark, sf001, tmp):
    import datetime as dt
    import glob
    day = dt.date(2024, 5, 7)
    ranked = rows_of(words.word_count_daily_file(spark, sf001, out_dir=tmp, run_date=day))
    words.word_count_daily_file(spark, sf001, out_dir=tmp, run_date=day)  # rerun replaces
    files = glob.glob(f"{tmp}/2024-05-07/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        lines = f.read().split("\n")[:-1]
    assert lines == [f"{w}\t{c}" for w, c in ranked]
    assert [c for _, c in ranked] == sorted((c for _, c in ranked), reverse=True)


def test_words_keep_tabs_case_and_forms(spark):
    from pyspark.sql import functions as F

    from eddy.functions.text import words as split_words
    df = spark.createDataFrame([("  Fen fen\tFEN  café café ",)], "line string")
    got = df.select(split_words(F.col("line"))).first()[0]
    assert got == ["Fen", "fen\tFEN", "café", "café"]
