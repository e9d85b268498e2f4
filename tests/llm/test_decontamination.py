"""Items found in documents against the exact containment of all pairs."""

import random
import re

from gamepulse.llm.decontamination import drop_contaminated, find_items
from tests.llm.texts import prose


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, k=5):
    words = words_of(text)
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


def ascii_upper(text):
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


def tables(spark):
    """Made-up items, and texts with whole, edited and partial copies of them."""
    rng = random.Random(1)
    items = [(i, prose(rng, rng.choice([5, 9, 16, 33, 70, 150]))) for i in range(40)] + [(90, "Reef, gull"), (91, None), (92, ""), (93, "sun moon tide sand"), (94, "unheard"), (95, "reef gull")]
    docs = []
    for i in range(150):
        parts = [prose(rng, rng.choice([0, 3, 200])), prose(rng, rng.choice([0, 3, 400]))]
        words = rng.choice(items[:40])[1].split()
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "edit"
        if i % 4:
            parts.insert(1, ascii_upper(" ".join(words[: len(words) if i % 5 else len(words) * 3 // 4])) + ". ")
        docs.append((i, "".join(parts), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, items[3][1], "x"), docs[1]]
    return (
        docs,
        items,
        spark.createDataFrame(docs, "doc_id long, text string, id string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def test_finds_what_all_pairs_find(spark):
    docs, items, docs_df, items_df = tables(spark)
    want, leaked = [], set()
    for d, text, _ in docs:
        for i, item in items:
            # An item of fewer than five words is one shingle of its own length.
            size = min(5, len(words_of(item)))
            if size and (q := shingles(item, size)) and len(q & shingles(text, size)) / len(q) >= 0.8 - 1e-9:
                want.append((d, i))
                leaked |= {d} if size >= 3 else set()
    assert len(want) > 60
    got = [(r.doc_id, r.item_id) for r in find_items(docs_df, items_df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = [tuple(r) for r in drop_contaminated(docs_df, items_df).collect()]
    assert sorted(kept, key=repr) == sorted((r for r in docs if r[0] not in leaked), key=repr)


def test_no_items_or_documents(spark):
    _, _, docs, items = tables(spark)
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_text_ids(spark):
    docs = spark.createDataFrame([("a", "the sun is a star of the sky")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "a star"), ("j", "sun is a star of")], "item_id string, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_items(docs, items).collect()) == [("a", "i"), ("a", "j")]
