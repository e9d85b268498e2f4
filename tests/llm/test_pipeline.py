"""The pipeline on a small made-up corpus in which the fate of each document is known."""

import random

import corpus_pipeline
from gamepulse.llm.pieces import Vocabulary, decode_texts, default_vocabulary
from tests.llm.texts import prose


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    item, clean, other = prose(rng, 30), prose(rng, 200), prose(rng, 200)
    docs = [
        (1, clean, "en"),
        (2, clean.replace("gull", "tern", 1), "en"),
        (3, clean, None),
        (4, other, None),
        (5, f"{prose(rng, 50)} {item} {prose(rng, 50)}", "en"),
        (6, "123 456 !!", "en"),
        (7, None, "en"),
        # A made-up credential.
        (8, f"{prose(rng, 80)} token = 'abcdef0123456789abcd' {prose(rng, 80)}", "en"),
        (None, prose(rng, 120), "en"),
        (None, prose(rng, 120), "en"),
    ]
    docs.append(docs[3])
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, g, "s", len(t or "")) for i, t, g in docs], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = decode_texts(corpus_pipeline.run(spark, str(tmp_path)), Vocabulary(default_vocabulary())).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 0, 1, 4, 8]
    texts = {r.doc_id: r.text for r in got}
    assert texts[1] == clean and texts[4] == other
    assert "0123456789" not in texts[8] and texts[8].replace("[secret]", "").split()[:80] == docs[7][1].split()[:80]


def test_tables_without_labels_and_with_clashing_columns(spark, tmp_path):
    rng = random.Random(3)
    texts = [prose(rng, 100) for _ in range(4)]
    rows = [(i, t, i, "x") for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, id string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text, r._row, r.id) for r in docs.collect()) == sorted(rows[:4])
    assert {"lang", "n_chars"} < set(docs.columns)
