"""The registered results over a folder of small tables: their columns and digests.

The personal data and credentials are made up for the test.
"""

import hashlib

import pytest

from gamepulse.llm import queries

MAIL = "write to jo.do@mail.example.org, ip 10.0.0.1 or +49 (30) 1234-567"
TEXTS = {
    1: "Sun moon tide reef " * 30,
    2: f"é {MAIL}",
    3: None,
    4: "",
    5: 'sun "api_key": "abcdefghijkl0123" reef, all rights reserved. Sun',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i == 4 else "en", "s") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, "a REEF in the sun"), (8, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data(spark, folder):
    found = queries.personal_data_spans(spark, folder)
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(TEXTS)
    at = {k: TEXTS[2].index(v) for k, v in {"email": "jo.do", "ip": "10.0", "phone": "+49"}.items()}
    spans = f"email:{at['email']}:{at['email'] + 22},ip:{at['ip']}:{at['ip'] + 8},phone:{at['phone']}:{len(TEXTS[2])}"
    assert tuple(rows[2])[1:6] == (1, 1, 0, 1, digest(spans)) and rows[2].spans.startswith(spans)
    for i in (1, 3, 4):
        assert tuple(rows[i])[1:] == (0, 0, 0, 0, digest(""), "")


def test_secrets(spark, folder):
    rows = {r.doc_id: r for r in queries.secret_spans(spark, folder).collect()}
    begin = TEXTS[5].index("api_key")
    assert tuple(rows[5])[:5] == (5, 1, 0, 0, digest(f"assign:{begin}:{begin + 27}"))
    assert tuple(rows[3])[1:] == (0, 0, 0, digest(""), "")


def test_licences(spark, folder):
    rows = {r.doc_id: r for r in queries.licence_notices(spark, folder).collect()}
    assert (rows[5].n_words, rows[5].n_base, rows[5].first_word, rows[5].last_word, rows[5].base_labels) == (9, 1, 5, 5, "reserved")
    assert (rows[3].n_words, rows[3].n_base, rows[3].first_word, rows[3].base_labels) == (0, 0, None, "")


def test_search(spark, folder):
    found = queries.benchmark_search(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found.collect()) == [(7, 1, 1), (7, 2, 5)]


def test_collocations(spark, folder):
    assert queries.collocations(spark, folder).count() == 0  # nothing occurs a hundred times


def test_passages(spark, folder):
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    assert (rows[1].n_words, rows[1].n_removed, rows[1].kept_sha256) == (120, 0, digest(TEXTS[1].strip()))
    assert (rows[3].n_words, rows[3].n_removed, rows[3].kept_sha256) == (0, 0, digest(""))
