"""Words and their hashes."""

import pyarrow as pa

from gamepulse.llm.words import SPACED, hash_words, split_words, word_array


def test_long_words_built_to_collide_differ():
    word = "ab"
    while len(word) < 1 << 12:
        word += word.translate({97: 98, 98: 97})
        other = word.translate({97: 98, 98: 97})
        a, b, c = hash_words(split_words(pa.array([f"{word} {other} {word}"]), SPACED))
        assert a != b and a == c


def test_word_array():
    texts = pa.array(["a bc  é", None, "", " x"])
    assert word_array(split_words(texts, SPACED)).to_pylist() == [b"a", b"bc", "é".encode(), b"x"]
