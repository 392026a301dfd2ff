"""The pipeline on small and odd tables: what each stage keeps and returns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, rows = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= rows or name == "source mixing"
        rows = docs.count()
    windows = corpus_pipeline.pack(spark, docs, folder)
    assert windows.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert windows.where("start = 0").count() == rows


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_wrong_languages_are_corrected(spark):
    english, german = "the weather was nice and we went there with them", "das Wetter war schön und wir sind mit ihnen dorthin gegangen"
    rows = [(i, f"{english if i % 2 else german} {i}", "en" if i % 2 else "de", "s", 60) for i in range(40)]
    rows += [(40, english, "de", "s", 60), (41, german, None, "s", 60), (42, "12 34", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert got == {i: "en" if i % 2 else "de" for i in range(40)} | {40: "en", 41: "de"}


def test_one_copy_stays_whatever_the_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 3 + [(2, texts[2]), (None, texts[2]), (3, texts[2])] + [(2, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == texts
