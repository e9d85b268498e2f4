"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gamepulse.llm import chunks
from gamepulse.llm.phrases import find_collocations
from tests.llm.texts import corpus

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows, least, first):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:first])]
    return sorted(out)


def rows_of(seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["en", "en", "fr", None]), t) for _, t in corpus(seed)]
    rows += [("en", "tide and time wait for no man. Tide and time, time and Tide\x01 tide\x01 and\n" * 9), ("fr", "a\x01 b a b a b\x0ba a a a a a")] * 3
    return [*rows, ("en", "sun moon tide " * 3000)]


@pytest.mark.parametrize("chunk_bytes,first", [(400, 2000), (1 << 20, 5)])
def test_matches_brute_force(spark, monkeypatch, chunk_bytes, first):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(chunks, "SLICE_BYTES", 4 * chunk_bytes)
    rows = rows_of(first)
    docs = spark.createDataFrame([(i, t, lang, 1, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n int, phrase string")
    found = find_collocations(docs, least=6, first=first)
    assert found.columns == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 6, first)


def test_products_beyond_64_bits(spark, monkeypatch):
    from gamepulse.llm import phrases

    big = 3_000_000_000_000
    counted = [("en", "", 5 * big), ("en", "a", big + 7), ("en", "b", big + 1), ("en", "a b", big)]
    table = spark.createDataFrame(counted, "lang string, phrase string, f long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *a: table)
    [row] = find_collocations(table).collect()
    assert row.score == 1000 * big * 5 * big // ((big + 7) * (big + 1))


def test_empty_table_and_texts_without_words(spark):
    schema = "doc_id long, text string, lang string"
    assert find_collocations(spark.createDataFrame([], schema)).count() == 0
    assert find_collocations(spark.createDataFrame([(1, None, None), (2, "", "en"), (3, " ., ", "en")], schema), least=1).count() == 0
