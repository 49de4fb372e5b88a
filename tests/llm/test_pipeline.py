"""Stages of the corpus pipeline on documents whose ids repeat or are missing."""

import corpus_pipeline
from eddy.llm import language


def test_one_row_of_each_group_of_near_copies_is_kept(spark):
    one, two, three = ("a text about rain", "another one on snow", "the last is of wind and sun")
    rows = [(5, one), (5, one), (None, one), (7, one), (None, two), (None, two),
            (7, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(5, one), (None, two), (7, three)], key=str)


def test_language_is_judged_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", lambda name: name)
    monkeypatch.setattr(language, "read_pieces", lambda path: list("abcdefghijklmnopqrstuvwxyz"))
    rows = [(i, "aba abba baab", "x") for i in range(8)] + [(i, "yzy zyyz yzzy", "y") for i in range(8)]
    rows += [(None, "abab", None), (None, "123", None), (1, "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows[:-2], key=str)
