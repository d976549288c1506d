"""Held-out accuracy and odd rows of language identification."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language.language_report(spark, sf001).collect() if r.held_out]
    assert len(rows) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.98


def test_odd_rows(spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 1), (3, "12 ... 🙂", 1), (4, "the thing and the other thing", 1), (None, "the and " * 50000, 1),
         (4, "the thing and the other thing", 1), (5, "漢字", 1)], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in language.identify(spark, docs, model).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[1].score == 0
    assert rows[4].lang_pred == "en" and rows[None].lang_pred == "en" and not rows[5].accepted and rows[5].lang_pred != "und"
    kept = language.keep_known(spark, docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 4]
    assert language.identify(spark, docs.limit(0), model).count() == 0


@pytest.mark.parametrize("unknown", ["de", "es", "fr"])
def test_rejects_a_language_left_out_of_training(spark, sf001, unknown):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    taught = (F.col("lang") != unknown) & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
    model = language.train(docs.where(taught))
    letters = docs.where("text rlike '[A-Za-z]'")
    rows = letters.join(language.identify(spark, letters, model), "doc_id").select("lang", "accepted").collect()
    known = [r.accepted for r in rows if r.lang != unknown]
    left_out = [r.accepted for r in rows if r.lang == unknown]
    assert sum(known) >= 0.995 * len(known) and len(left_out) > 100 and sum(left_out) <= 0.03 * len(left_out)
    others = spark.createDataFrame([(1, "La casa è molto bella e il giardino è pieno di fiori che crescono in primavera."),
                                    (2, "Talo on hyvin kaunis ja puutarha on täynnä kukkia jotka kasvavat keväällä."),
                                    (3, "xkqj zvbw qpfh mzkd wqxv jjkz pqwx vbnm zxcq kjhg")], "doc_id long, text string")
    assert language.keep_known(spark, others, model).count() == 0


def test_model_depends_on_rows_not_on_their_files(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, other = language.train(docs), language.train(docs.repartition(5, "source"))
    assert one.languages == other.languages and np.allclose(one.centroids, other.centroids)


def test_long_texts_count_like_their_parts(monkeypatch):
    text = np.frombuffer("Wörter, and more words; 東京 x ".encode() * 50, np.uint8)
    whole = language._counts(text, np.array([0, len(text)]))
    monkeypatch.setattr(language, "CHUNK_BYTES", 37)
    assert (language._whole_counts(text, np.array([0, len(text)])) == whole).all()


def test_without_labelled_rows_nothing_is_known(spark):
    model = language.train(spark.createDataFrame([(None, "en"), ("x", None), ("123", "en")], "text string, lang string"))
    row = language.identify(spark, spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first()
    assert (row.lang_pred, row.accepted) == ("und", False)
