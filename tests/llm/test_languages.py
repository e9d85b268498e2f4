"""Accuracy on documents kept out of fitting, and texts without a language."""

from pyspark.sql import functions as F

from gamepulse.llm import languages


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify_languages(docs, languages.fit(docs, ~held))
    right, low, high = (
        found.join(docs.where(held), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    )
    assert right > 0.97 and 0 <= low <= high <= 1


def test_odd_texts_and_labels(spark):
    # Made-up sentences; one language has no relatives, and some rows no label.
    rows = [(i, t, g) for i, (t, g) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), ("собака и кошка", "xx"), ("the end", None)] * 5)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "12 !? \n", "en"), (103, "собака", None), (None, "und der hund", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in languages.identify_languages(docs, languages.fit(docs, F.lit(True))).collect()}
    assert [got[i].lang_pred for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "xx", "de"]
    unseen = languages.identify_languages(docs, languages.fit(docs, F.lit(False)))
    assert {(r.lang_pred, r.score) for r in unseen.collect()} == {("und", 0.0)}


def test_texts_stay_when_no_document_has_a_label(spark):
    rows = [(1, "the cat", None), (2, "собака", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = languages.keep_identified(docs, languages.fit(docs, F.lit(True))).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == rows[:2]
