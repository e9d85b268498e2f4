"""Passage removal against a direct reading of its definition."""

import re
from collections import defaultdict

import numpy as np
import pytest

from gamepulse.llm import chunks
from gamepulse.llm.passages import first_holders, remove_repeated_passages
from tests.llm.texts import corpus


def brute_force(rows, window):
    last = float("inf")
    split = [(last if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = defaultdict(lambda: last)
    for i, w in split:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first[key], i)
    out = []
    for (i, w), (given, _) in zip(split, rows, strict=True):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((given, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 20])
@pytest.mark.parametrize("window", [13, 3])
def test_matches_brute_force(spark, monkeypatch, chunk_bytes, window):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(chunks, "SLICE_BYTES", 4 * chunk_bytes)
    rows = corpus(window)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, chunk int, id string")
    got = [tuple(r) for r in remove_repeated_passages(docs, window=window).collect()]
    assert sorted(got, key=repr) == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_with_one_equal_hash_are_not_the_same():
    hashes, checks, ids = np.array([7, 7, 5, 7], np.uint64), np.array([1, 2, 1, 2], np.uint32), np.array([3, 9, 4, 8])
    assert first_holders(hashes, checks, ids).tolist() == [3, 8, 4, 8]
