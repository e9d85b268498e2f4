"""Encoding against SentencePiece's own search over the same scores, and exact round trips."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gamepulse.llm import pieces
from tests.llm.texts import corpus


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_vocabulary())


def texts():
    """Made-up texts with long stretches without spaces, odd characters and spaces in a row."""
    rng = random.Random(6)
    rows = [t for _, t in corpus(6)]
    rows += ["".join(rng.choice(["the", "ing", "q", "é", "漢", "x9", "==", "\n"]) for _ in range(n)) for n in (12, 40, 90, 700)]
    return [*rows, " ", "   a", "a   ", "▁", "\U0001f600\x00", "x" * 500, " " * 100]


def total(numbers, vocabulary):
    score = dict(zip(vocabulary.number.tolist(), vocabulary.score.tolist(), strict=True))
    return sum(score.get(int(i), float(vocabulary.unknown)) for i in numbers)


def test_as_good_as_sentencepiece(vocabulary):
    model_pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    model = model_pb.ModelProto()
    with open(pieces.default_vocabulary(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # search by scores, not by merges
    score = dict(zip(vocabulary.number.tolist(), vocabulary.score.tolist(), strict=True))
    for i, piece in enumerate(model.pieces):
        piece.score = score.get(i, 0)
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    given = [t for t in texts() if t and "▁" not in t and "\x00" not in t]
    numbers, offsets = pieces.encode(pa.array(given), vocabulary)
    for i, text in enumerate(given):
        own, other = numbers[offsets[i] : offsets[i + 1]], theirs.encode(text)
        assert total(own, vocabulary) >= total(other, vocabulary) - 1e-2, text
        assert abs(len(own) - len(other)) <= 0.02 * len(other) + 1


def test_scan_equals_steps_one_by_one():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 8, 13):
        matrices, state = rng.integers(-9, 0, (n, 4, 4)).astype(float), np.array([0, -1.0, -5, -2])
        got = pieces.scan(state, matrices)
        for k in range(n):
            assert np.array_equal(got[k], state)
            state = (state[:, None] + matrices[k]).max(0)


def test_round_trip(spark, vocabulary):
    rows = [*enumerate(texts()), (None, "sail"), (900, None), (901, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pieces int")
    encoded = pieces.encode_texts(docs, vocabulary)
    got = pieces.decode_texts(encoded, vocabulary).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(rows, key=repr)
    assert {r.doc_id: r.pieces for r in got if r.doc_id in (900, 901)} == {900: None, 901: []}
    assert pieces.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_long_stretches_take_little_memory(vocabulary):
    rng = random.Random(3)
    text = "".join(rng.choice(["the", "ing", "q", "漢", "x9", "\n"]) for _ in range(200_000))
    tracemalloc.start()
    numbers, _ = pieces.encode(pa.array([text]), vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * len(text.encode())
    assert b"".join(vocabulary.surface[i] for i in numbers)[1:].decode() == text


def test_groups_of_blocks_do_not_change_the_split(vocabulary, monkeypatch):
    given = pa.array(texts())
    whole = pieces.encode(given, vocabulary)
    monkeypatch.setattr(pieces, "GROUP", 3)
    parts = pieces.encode(given, vocabulary)
    assert np.array_equal(whole[1], parts[1])
    assert abs(total(whole[0], vocabulary) - total(parts[0], vocabulary)) < 1e-2
