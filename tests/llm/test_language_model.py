"""Scores against counts made word by word, and the model against its base on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.llm import chunks
from gamepulse.llm.language_model import pack_codes, score_texts, unpack_codes
from tests.llm.texts import corpus


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + ["</s>"]


@pytest.mark.parametrize("chunk_bytes", [700, 1 << 20])
def test_base_scores_and_counts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(chunks, "SLICE_BYTES", 3 * chunk_bytes)
    rows = corpus(3)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, words string, chunk int")
    out = {r.doc_id: r for r in score_texts(docs, held).collect()}
    is_held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not is_held[i] for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        if i == 7 or i == rows[5][0]:
            continue
        row, own = out[i], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (is_held[i], len(own), n)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert row.score <= 0


def test_word_order_lowers_held_out_loss(spark):
    # Made-up texts in which every word fixes the next one.
    ring = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join((ring * 3)[i % 50 : i % 50 + 60])) for i in range(400)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    base, model = got.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert model > base / 5


def test_no_rows_and_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(docs.where("doc_id = 2"), F.lit(False)).count() == 0
    row = score_texts(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)


def test_pair_codes_keep_48_bits():
    codes = np.array([0, 1, (1 << 48) - 1, 1 << 40, (1 << 63) + 5], np.uint64)
    assert unpack_codes(np.frombuffer(pack_codes(codes), np.uint8)).tolist() == [0, 1, (1 << 48) - 1, 1 << 40, 5]
    assert unpack_codes(np.frombuffer(pack_codes(codes[:0]), np.uint8)).tolist() == []
