"""Language identification in two steps: the language family, then the language.

Texts are described by how often they have each hashed group of three bytes. Telling
distant languages apart is easy and telling close ones apart needs other features, so
the family is predicted first, and linear support vector machines for every pair of its
languages decide within it.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.words import pieces, text_bytes

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk pl cs sk bg sr hr sl be mk",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn ur mr pa ne gu",
}
#: About how many labelled texts a model is fitted on, in all.
SAMPLE_TEXTS = 2000
UNDETERMINED = "und"
_FEATURES = 4096
_STEPS = 300
#: Texts that are described at a time, as each takes a row of all features.
_TEXTS = 512
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


class Model(NamedTuple):
    """A linear separator for each pair of families, and for each pair of languages of one."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # features and a constant, by pair; positive for the first of a pair


def describe(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Square roots of the shares of hashed three-byte groups around a letter: rows of length one."""
    data, offsets = text_bytes(texts)
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    spaced = np.full(len(data) + n + 1, 0x20, np.uint32)
    at = np.arange(len(data)) + text + 1
    spaced[at] = _FOLD[data]
    letter = spaced[at] != 0x20
    at, text = at[letter], text[letter]
    code = ((spaced[at - 1] << np.uint32(16)) + (spaced[at] << np.uint32(8)) + spaced[at + 1]) * np.uint32(0x9E3779B1)
    counts = np.bincount(text * _FEATURES + (code >> np.uint32(20)), minlength=n * _FEATURES).reshape(n, _FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _separate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    x = np.concatenate([a, b])
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)
    y = np.repeat([1, -1], [len(a), len(b)]).astype(np.float32)
    share = np.where(y > 0, 0.5 / len(a), 0.5 / len(b)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    penalty = 1e-3
    for k in range(_STEPS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - (penalty * ahead - 2 * (share * y * slack) @ x) / (4 + penalty)
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w


def fit(docs: DataFrame, learn: Column, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Model:
    """A model of the languages of labelled texts for which ``learn`` holds.

    Each language gives an equal share of :data:`SAMPLE_TEXTS`, or all it has, picked by a
    hash of the id; whole texts are described on the executors.
    """
    rows = docs.where(learn).select(
        F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"), F.xxhash64(F.col(f"`{id_col}`"), F.lit(7)).alias("draw")
    ).where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    picked = F.lit(False)
    for lang, n in counts.items():
        one_in = max(1.0, n * len(counts) / SAMPLE_TEXTS)
        picked |= (F.col("lang") == lang) & (F.pmod("draw", F.lit(1 << 20)) < (1 << 20) / one_in)

    def features(batches):
        for batch in batches:
            for piece in pieces(batch, rows=_TEXTS):
                yield pa.RecordBatch.from_arrays(
                    [piece["lang"].combine_chunks(), pa.array([x.tobytes() for x in describe(piece["text"])], pa.binary())], ["lang", "features"]
                )

    sample = rows.where(picked).select("lang", "text").mapInArrow(features, "lang string, features binary").toArrow()
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, _FEATURES)
    langs = np.array(sample["lang"].to_pylist(), object)
    used = x.any(1)
    x, langs = x[used], langs[used]
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
    family = np.array([_FAMILY_OF.get(lang, lang) for lang in langs], object)
    pairs, weights = [], []
    for names, of in [(sorted(families), family), *((own, langs) for own in families.values())]:
        for a, b in combinations(names, 2):
            pairs.append((a, b))
            weights.append(_separate(x[of == a], x[of == b]))
    return Model(families, pairs, np.array(weights, np.float32).reshape(len(pairs), _FEATURES + 1).T)


def _vote(names: list[str], model: Model, first: int, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the name that wins most of its pairs, and the confidence in its closest one."""
    sums, least = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
    for k, (i, j) in enumerate(combinations(range(len(names)), 2), first):
        m = margins[:, k]
        for side, sign in ((i, 1), (j, -1)):
            sums[:, side] += np.where(sign * m > 0, 1, 0) + np.tanh(sign * m) / (4 * len(names))
            np.minimum(least[:, side], sign * m, out=least[:, side])
    best = sums.argmax(1)
    return best, 1 / (1 + np.exp(-3 * np.minimum(least[np.arange(len(best)), best], 20)))


def predict(texts: pa.ChunkedArray, model: Model) -> tuple[list[str], np.ndarray]:
    """Language and confidence (0 to 1) of each text."""
    x = describe(texts)
    margins = x @ model.weights[:-1] + model.weights[-1]
    names = sorted(model.families)
    family, sure = _vote(names, model, 0, margins)
    langs, first = np.full(len(x), UNDETERMINED, object), len(names) * (len(names) - 1) // 2
    for own_name, own in model.families.items():
        mine = np.flatnonzero(family == names.index(own_name))
        best, score = _vote(own, model, first, margins[mine])
        langs[mine] = np.array(own, object)[best]
        sure[mine] *= score
        first += len(own) * (len(own) - 1) // 2
    for i in np.flatnonzero(~_has_letter(texts)):
        langs[i], sure[i] = UNDETERMINED, 0.0
    return langs.tolist(), sure


def _has_letter(texts: pa.ChunkedArray) -> np.ndarray:
    data, offsets = text_bytes(texts)
    ascii_letters = np.append(0, np.cumsum((_FOLD[data] != 0x20) & (data < 0x80)))
    found = np.diff(ascii_letters[offsets]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
    return found


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for each row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model has seen no language.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def label(batches):
        for batch in batches:
            for piece in pieces(batch, rows=_TEXTS):
                langs, score = predict(piece["text"], model) if model.families else ([UNDETERMINED] * len(piece), np.zeros(len(piece)))
                yield pa.RecordBatch.from_arrays(
                    [piece["id"].combine_chunks(), pa.array(langs, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"]
                )

    return rows.mapInArrow(label, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language, which also fills in a missing label.

    If the model has seen no language, every text with a letter stays, with its label as it is.
    """

    def keep(batches):
        for batch in batches:
            for piece in pieces(batch, text_col, rows=_TEXTS):
                texts = piece[text_col]
                found = predict(texts, model)[0] if model.families else [None if x else UNDETERMINED for x in _has_letter(texts)]
                langs = pa.array(found, pa.string())
                place = piece.schema.get_field_index(lang_col)
                labelled = piece.set_column(place, lang_col, pc.coalesce(piece[lang_col], langs))
                yield from labelled.filter(pc.fill_null(pc.not_equal(langs, UNDETERMINED), True)).to_batches()

    return docs.mapInArrow(keep, docs.schema)
