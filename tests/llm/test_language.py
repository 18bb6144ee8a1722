import os

from pyspark.sql import functions as F

from tidewater.llm.language import identify, train


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    got = identify(docs.where(held_out), train(docs.where(~held_out)))
    right, rows, least, most = got.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1)), F.min("score"), F.max("score")
    ).first()
    assert right > 0.97 and rows > 200 and 0 < least <= most <= 1


def test_odd_texts_and_clashing_columns(spark):
    rows = [("the of and", "en", 1), ("der die das", "de", 2), (None, "en", 3), ("x", None, 4), ("", "de", 5)]
    rows += [("123 ---", "en", 6), ("THE OF", "en", 7), ("the of and", "en", 1), ("der " * 40_000, "de", 8)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int")
    got = identify(docs, train(docs)).collect()
    assert len(got) == len(rows)
    assert {r.text: r.lang_pred for r in got if r.lang_pred != "und"}["THE OF"] == "en"
    assert {r.text for r in got if r.lang_pred == "und"} == {None, "", "123 ---"}
    assert {r.score for r in got if r.lang_pred == "und"} == {0.0}


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([("a text", None)], "text string, lang string")
    assert identify(docs, train(docs)).first().lang_pred == "und"
    assert identify(docs.limit(0), train(docs.limit(0))).count() == 0


def test_copies_of_a_text_count_once_in_training(spark):
    rows = [("the ship sails at noon", "en"), ("a cold wind from the north", "en"), ("das Schiff fährt am Mittag", "de")]
    once, often = (train(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 50))
    assert (once.weights == often.weights).all()
