"""Licence notices in texts, found through an index of their rarest words.

Each notice is a template of words with a key phrase. The index maps the words of the key
phrases that are rarest in the corpus to the templates and places that have them. Where a
text has such words at the distances of a template, the key phrase must be there word for
word. The template's other words are looked for before and after it, in order; words may be
missing or added in between. A notice counts when enough of its words are there, or when the
licence's name stands next to its version, and the first number after the key phrase is
that version. Templates whose rare words a text lacks cost nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.words import ALPHANUMERIC, hash_words, pieces, split_words

#: Phrases whose every place is reported: label and words.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

#: Conditions of Creative Commons licences, and how they are written after "Attribution".
_CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
    "sa": ("sharealike", "share alike"),
}


def _creative_commons() -> Iterator[tuple[str, str, str]]:
    """Notices of the licences in short and long forms.

    A text under a licence with two conditions also has the label of the first one alone,
    and that of the base licence.
    """
    yield "cc-by", "creative commons attribution", "attribution"
    for conditions in (["nc"], ["nd"], ["sa"], ["nc", "nd"], ["nc", "sa"]):
        label, short = "-".join(["cc-by", *conditions]), " ".join(["cc by", *conditions])
        yield label, short, short
        for names in product(*(_CONDITIONS[c] for c in conditions)):
            long = " ".join(["attribution", *names])
            yield label, f"creative commons {long}", long


#: Licences of the GNU project: name, and versions.
_GNU = {
    "gpl": ("gnu general public license", ("2.0", "3.0")),
    "lgpl": ("gnu lesser general public license", ("2.1", "3.0")),
    "agpl": ("gnu affero general public license", ("3.0",)),
}


def _gnu() -> Iterator[tuple[str, str, str]]:
    """Notices of each version, in full and as "GPLv3"; texts leave out the last zero of a version."""
    for short, (name, versions) in _GNU.items():
        for version in versions:
            label, number = f"{short}-{version}", version.removesuffix(".0").replace(".", " ")
            yield label, f"licensed under the {name} version {number}", name
            yield label, f"{name} as published by the free software foundation either version {number}", f"{name} as published by"
            for brief in (f"{short}v{number}", f"{short} v{number}"):
                yield label, brief, brief


#: SPDX identifiers as words, by label; those of Creative Commons licences are found by their short forms.
_SPDX = {
    "agpl-3.0": "agpl 3 0",
    "apache-2.0": "apache 2 0",
    "cc0-1.0": "cc0 1 0",
    "gpl-2.0": "gpl 2 0",
    "gpl-3.0": "gpl 3 0",
    "isc": "isc",
    "lgpl-2.1": "lgpl 2 1",
    "lgpl-3.0": "lgpl 3 0",
    "mit": "mit",
    "mpl-2.0": "mpl 2 0",
    "unlicense": "unlicense",
}

#: Notices: label, words, and the key phrase among them that must be there.
NOTICES = (
    *_creative_commons(),
    *_gnu(),
    *((label, f"spdx license identifier {name}", name) for label, name in _SPDX.items()),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "bsd license", "bsd license"),
    ("bsd", "bsd 2 clause", "bsd 2 clause"),
    ("bsd", "bsd 3 clause", "bsd 3 clause"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: Share of a notice's words that must be found.
COVERAGE = 0.8
#: How many places missing and added words may shift a word of a notice.
SHIFT = 4
#: Words of each key phrase that are indexed, the rarest first.
INDEXED = 2


class _Template(NamedTuple):
    label: str
    key: np.ndarray  # words that must all be there
    before: np.ndarray  # other words, from the key outwards
    after: np.ndarray
    version: np.ndarray  # the digits after the key, if any
    phrase: bool


class _Index(NamedTuple):
    words: np.ndarray  # the indexed words, sorted
    bounds: np.ndarray  # the postings of word i are ``bounds[i]`` to ``bounds[i + 1]``
    template: np.ndarray
    place: np.ndarray  # of the word in the template's key phrase
    needed: np.ndarray  # indexed words of each template


def _hashes(text: str) -> np.ndarray:
    return hash_words(split_words(pa.array([text]), ALPHANUMERIC))


_DIGITS = _hashes("0 1 2 3 4 5 6 7 8 9")


def _vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hashes(t) for _, t, *_ in PHRASES + NOTICES]))


def document_frequencies(texts: DataFrame) -> dict[int, int]:
    """In how many texts each word of the templates occurs; the result has a row a word at most."""
    vocabulary = _vocabulary()

    def count(batches):
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"], ALPHANUMERIC, lower=True)
                hashes = hash_words(words)
                place = _places(hashes, vocabulary)
                at = vocabulary.searchsorted(hashes[place])
                doc = np.searchsorted(words.bounds, place, "right")
                n = np.bincount(np.unique(doc * len(vocabulary) + at) % len(vocabulary), minlength=len(vocabulary))
                yield pa.RecordBatch.from_pydict({"word": vocabulary.view(np.int64), "n": n})

    return {r.word % (1 << 64): r.n for r in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _places(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``hashes`` has one of a few sorted values."""
    table = np.zeros(1 << 16, bool)
    table[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
    likely = np.flatnonzero(table[(hashes & np.uint64(0xFFFF)).astype(np.uint16)])
    return likely[np.isin(hashes[likely], wanted)]


def _templates() -> list[_Template]:
    out = []
    for label, text, *key in PHRASES + NOTICES:
        words, inner = _hashes(text), _hashes(key[0] if key else text)
        begin = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(inner)], inner))
        after = words[begin + len(inner) :]
        out.append(_Template(label, inner, words[:begin][::-1], after, after[np.isin(after, _DIGITS)], not key))
    return out


def _index(templates: list[_Template], frequency: dict[int, int]) -> _Index:
    """Postings of the rarest words of each key phrase; other words of a notice may be missing."""
    postings, needed = [], []
    for number, t in enumerate(templates):
        rarest = sorted(range(len(t.key)), key=lambda i: frequency.get(int(t.key[i]), 0))[:INDEXED]
        postings += [(int(t.key[i]), number, i) for i in rarest]
        needed.append(len(rarest))
    word, template, place = (np.array(x, t) for x, t in zip(zip(*sorted(postings), strict=True), (np.uint64, int, int), strict=True))
    words, first = np.unique(word, return_index=True)
    return _Index(words, np.append(first, len(word)), template, place, np.array(needed))


def _candidates(hashes: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """Templates, and first words of their key phrases, for which all indexed words are in place."""
    found = _places(hashes, index.words)
    word = index.words.searchsorted(hashes[found])
    n = np.diff(index.bounds)[word]
    posting = np.arange(n.sum()) + np.repeat(index.bounds[word] - np.cumsum(n) + n, n)
    start = np.repeat(found, n) - index.place[posting]
    inside = start >= 0
    code, times = np.unique(index.template[posting][inside] * len(hashes) + start[inside], return_counts=True)
    template, start = np.divmod(code, max(len(hashes), 1))
    whole = times == index.needed[template]
    return template[whole], start[whole]


def _beside(hashes: np.ndarray, bounds: np.ndarray, begin: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The words at some steps from each of ``begin``; 0 outside its text."""
    doc = np.searchsorted(bounds, begin, "right")[:, None]
    at = begin[:, None] + steps
    inside = (at >= bounds[doc - 1]) & (at < bounds[doc])
    return np.where(inside, hashes[np.where(inside, at, 0)], np.uint64(0))


def _right_version(after: np.ndarray, version: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the first number in each row of words is ``version``, and whether it is so at once.

    A number that breaks off early, as in "version 2" for 2.0, is right too. At once means
    with one word before it at most, such as "version".
    """
    digit = np.isin(after, _DIGITS)
    first = digit.argmax(1)
    right = digit.any(1)
    for k, wanted in enumerate(version):
        at = np.minimum(first + k, after.shape[1] - 1)[:, None]
        own = np.take_along_axis(after, at, 1)[:, 0]
        right &= (own == wanted) | ((k > 0) & ~np.isin(own, _DIGITS))
    return right, right & (first <= 1)


def _in_order(words: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many of ``wanted`` each row of words has in order, at most :data:`SHIFT` from their places."""
    most = np.zeros((len(words), words.shape[1] + 1), int)
    for k, word in enumerate(wanted):
        near = slice(max(0, k - SHIFT), k + SHIFT + 1)
        longer = most[:, :-1][:, near] + (words[:, near] == word)
        most[:, 1:][:, near] = np.maximum(most[:, 1:][:, near], longer)
        np.maximum.accumulate(most, axis=1, out=most)
    return most[:, -1]


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of each text.

    Words are runs of digits, letters a-z (A-Z are lower-cased) and non-ASCII characters.
    Returns one row per input row: ``id_col``, ``n_words``, ``starts`` (first words of all
    places of :data:`PHRASES`, in order), ``phrases`` (their labels), ``labels`` (theirs and
    those of :data:`NOTICES`, sorted) and ``score``, the largest share of a template's words
    found (0 if none). A null text has no words. Texts of any length are searched whole, and
    repeated rows each have their own result; ids may be of any type, and other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    templates = _templates()
    index = _index(templates, document_frequencies(rows.select("text")))

    def scan(batches):
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"], ALPHANUMERIC, lower=True)
                hashes = hash_words(words)
                starts, phrases, labels = ([set() for _ in range(len(piece))] for _ in range(3))
                score = np.zeros(len(piece))
                candidate, first = _candidates(hashes, index)
                for number in np.unique(candidate):
                    t, start = templates[number], first[candidate == number]
                    inner = _beside(hashes, words.bounds, start, np.arange(len(t.key)))
                    start = start[(inner == t.key).all(1)]
                    before = _beside(hashes, words.bounds, start, -1 - np.arange(len(t.before) + SHIFT))
                    after = _beside(hashes, words.bounds, start, len(t.key) + np.arange(len(t.after) + SHIFT))
                    n = len(t.key) + _in_order(before, t.before) + _in_order(after, t.after)
                    share = n / (len(t.key) + len(t.before) + len(t.after))
                    counts = share >= COVERAGE
                    if len(t.version):
                        right, at_once = _right_version(after, t.version)
                        counts = (right & counts) | at_once
                    for i in np.flatnonzero(counts):
                        d = np.searchsorted(words.bounds, start[i], "right") - 1
                        labels[d].add(t.label)
                        score[d] = max(score[d], share[i])
                        if t.phrase:
                            starts[d].add(int(start[i] - words.bounds[d]))
                            phrases[d].add(t.label)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece["id"].combine_chunks(),
                        pa.array(np.diff(words.bounds), pa.int64()),
                        pa.array([sorted(x) for x in starts], pa.list_(pa.int64())),
                        pa.array([sorted(x) for x in phrases], pa.list_(pa.string())),
                        pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                        pa.array(score),
                    ],
                    ["id", "n_words", "starts", "phrases", "labels", "score"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, starts array<long>, phrases array<string>, labels array<string>, score double"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
