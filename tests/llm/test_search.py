"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gamepulse.llm import search
from gamepulse.llm.search import search_documents, top_documents
from tests.llm.texts import corpus, prose


def terms_of(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, k):
    counted = [(i, Counter(terms_of(t))) for i, t in docs if terms_of(t)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        rows = []
        for i, c in counted:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((1000000000 * c[w]) // (1000 * c[w] + 20 * m))
                for w in set(terms_of(text)) if c[w]
            )
            if score > 0:
                rows.append((-score, i is None, i))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(rows)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("ids,entries,block", [(int, 50, 300), (str, 1 << 20, 1 << 20)])
def test_matches_scoring_every_document(spark, monkeypatch, ids, entries, block):
    monkeypatch.setattr(search, "SEGMENT_ENTRIES", entries)
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "_FIRST_READ", 4)
    rng = random.Random(5)
    docs = [(None if i is None else ids(i), t) for i, t in corpus(5)] + [(ids(9000), "tide sun " * 40_000)]
    items = [(k, prose(rng, rng.choice([1, 4, 20]))) for k in range(12)]
    items += [(20, None), (21, "-- !"), (22, "unheard"), (23, docs[0][1]), (23, "reef reef"), (None, "漢字 É é")]
    kind = "long" if ids is int else "string"
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], f"doc_id {kind}, text string, rank int, item_id string").repartition(3)
    found = search_documents(table, spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"), k=7)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(docs, items, 7)


def test_intervals_settle_ties_and_short_lists():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size, k = int(rng.integers(1, 3000)), int(rng.integers(1, 30))
        lists, total = [], np.zeros(size, np.int64)
        for _ in range(rng.integers(0, 6)):
            docs = rng.permutation(size)[: rng.integers(0, size + 1)]
            values = np.sort(rng.integers(0, rng.choice([3, 1000]), len(docs)))[::-1]
            total[docs] += values
            lists.append((docs, values))
        want = sorted((-s, d) for d, s in enumerate(total.tolist()) if s > 0)[:k]
        best, scores = top_documents(lists, size, k)
        assert list(zip((-scores).tolist(), best.tolist(), strict=True)) == want


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    one = spark.createDataFrame([(1, "sun")], docs)
    assert search_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "sun")], items)).count() == 0
    assert search_documents(one, spark.createDataFrame([], items)).count() == 0
