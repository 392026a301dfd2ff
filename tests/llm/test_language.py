"""Language identification: accuracy on held-out texts, and odd rows."""

import os

from pyspark.sql import functions as F

from revshift.llm.language import document_languages, held_out, train, with_language


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    got = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right, rows = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95


def test_labels_of_other_rows_and_odd_texts(spark):
    english, german = "the quick brown fox jumps over the lazy dog ", "der schnelle braune Fuchs springt über den faulen Hund "
    rows = [(i, (english, german)[i % 2] * 3, ("en", "de")[i % 2]) for i in range(40)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "123 !? \n", "de"), (103, "ü" * 3_000_000, None), (None, "the dog", None), (104, german, "en"), (104, german, "en")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, lang_pred string, score int")
    model = train(frame.where("doc_id < 40").where(~held_out()))
    got = with_language(frame, model).where("score >= 0").collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and model.languages == ["de", "en"]
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and found[100].score == 0
    assert found[103].lang_pred == "de" and found[None].lang_pred == "en" and found[104].lang_pred == "de"
    assert all(found[i].lang_pred == found[i].lang and 0.5 < found[i].score <= 1 for i in range(40))


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in with_language(frame, train(frame)).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert with_language(frame.limit(0), train(frame)).count() == 0
