"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

Mail and IP addresses, card numbers and international phone numbers have a form that tells
them by itself. Names, home addresses, dates of birth, numbers of documents and local phone
numbers only stand out by the words around them. A field learns these from a small labelled
table: it sees the shape of each word and its neighbours (``Xx``, ``000``), what stands
between them, whether a word is repeated, and those words that the table has often.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.chain_field import ChainField
from gamepulse.llm.words import ALPHANUMERIC, Words, pieces, split_words, text_bytes, word_array

#: Kinds that patterns find; the field's kinds are those of its labelled table.
PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = bytes(x for x in range(256) if not 0x30 <= x <= 0x39)

_CLASS = np.full(256, ord("x"), np.uint8)  # of letters; others as they are
_CLASS[0x30:0x3A], _CLASS[0x41:0x5B] = ord("0"), ord("X")
#: What may stand beside a word: these signs each for itself, all others alike, and nothing.
_SIGNS = b" ,.:;-/()[]@=\n\"'|"
_SIGN = np.ones(256, np.int32)
_SIGN[[*_SIGNS]] = np.arange(2, len(_SIGNS) + 2)
_N_SIGNS = len(_SIGNS) + 2
_TOGETHER = 1 << 17


def _emails(text: bytes) -> list[tuple[int, int]]:
    out, done, at = [], 0, text.find(b"@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            out.append((begin, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find(b"@", max(done, at + 1))
    return out


def _is_octet(digits: bytes) -> bool:
    digits = digits.lstrip(b"0")
    return len(digits) < 4 and int(digits or b"0") < 256


def _is_card(text: bytes) -> bool:
    digits = text.translate(None, _NO_DIGIT)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum((x - 48) * 2 - 9 * (x > 52) for x in digits[-2::-2])
    return (doubled + sum(x - 48 for x in digits[::-2])) % 10 == 0


def pattern_spans(text: bytes) -> list[tuple[int, int, str]]:
    """Begin, end (bytes, exclusive) and kind of all that has a telling form, by kind and place."""
    out = [(s, e, "email") for s, e in _emails(text)]
    out += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_is_octet(x) for x in m.groups())]
    out += [(*m.span(), "card") for m in _CARD.finditer(text) if _is_card(m[0])]
    out += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(m[0].translate(None, _NO_DIGIT)) <= 15]
    return out


def _read(texts: pa.Array | pa.ChunkedArray) -> tuple[Words, pa.Array, pa.Array]:
    """The words of texts, lower-cased, and their shapes: digits each, letters of one case as one sign."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    kind = _CLASS[text_bytes(texts)[0]]
    kept = np.ones(len(kind), bool)
    kept[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == ord("0"))
    kept[words.starts] = True
    inside = np.zeros(len(kind) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    kept &= np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(kept))[np.append(words.starts, len(kind))]
    shapes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(kind[kept])])
    return words, word_array(words), shapes


class Finder(NamedTuple):
    """A trained field, its kinds, and the words and shapes that it knows."""

    field: ChainField
    kinds: tuple[str, ...]
    words: pa.Array
    shapes: pa.Array

    def features(self, texts: pa.Array | pa.ChunkedArray):
        """The words of texts, and a function that gives the features of some of them."""
        words, names, shapes = _read(texts)
        known = [(pc.fill_null(pc.index_in(x, own), -1).to_numpy() + 1).astype(np.int32) for x, own in ((names, self.words), (shapes, self.shapes))]
        word, shape = known
        exact = names.dictionary_encode().indices.to_numpy()
        text = np.repeat(np.arange(len(words.bounds) - 1, dtype=np.int32), np.diff(words.bounds))
        signs = np.append(_SIGN[words.data], 0).astype(np.int32)
        before = np.where(words.starts > words.offsets[text], signs[words.starts - 1], 0)
        after = np.where(words.ends < words.offsets[text + 1], signs[words.ends], 0)

        def beside(values, at, step):
            place = np.clip(at + step, 0, len(text) - 1)
            return np.where((place == at + step) & (text[place] == text[at]), values[place], 0)

        def of(at):
            previous = beside(after, at, -1)
            near = [beside(word, at, step) for step in (-2, -1, 1, 2)] + [beside(shape, at, step) for step in (-1, 1)]
            repeated = np.maximum(beside(exact + 1, at, -1) == exact[at] + 1, beside(exact + 1, at, 1) == exact[at] + 1)
            return [word[at], shape[at], *near, near[1] * _N_SIGNS + previous, before[at] * _N_SIGNS + previous, after[at] * 2 + repeated]

        return words, of

    def spans(self, texts: pa.Array | pa.ChunkedArray) -> list[list[tuple[int, int, str]]]:
        """What the field finds in each text, in bytes."""
        out: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
        if not self.kinds:
            return out
        words, features = self.features(texts)
        n = len(words.starts)
        lead = np.empty(n, np.float32)
        for begin in range(0, n, _TOGETHER):
            score = self.field.score(features(np.arange(begin, min(n, begin + _TOGETHER))))
            lead[begin : begin + _TOGETHER] = score[:, 1:].max(1) - score[:, 0]
        at = np.flatnonzero(self.field.doubtful(lead, words.bounds))
        if not len(at):
            return out
        text = np.searchsorted(words.bounds, at, "right") - 1
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0)) + 1
        tags = self.field.best_tags(self.field.score(features(at)), np.append(0, cuts), np.append(cuts, len(at)))
        heads = set(np.append(0, cuts).tolist())
        for k in np.flatnonzero(tags).tolist():
            tag, own, base = int(tags[k]), out[text[k]], words.offsets[text[k]]
            end = int(words.ends[at[k]] - base)
            if tag % 2 == 0 and k not in heads and tags[k - 1] in (tag - 1, tag):
                own[-1] = (own[-1][0], end, own[-1][2])
            else:
                begin = int(words.starts[at[k]] - base)
                begin -= words.data[base + begin - 1 : base + end + 1].tobytes()[:: end - begin + 1] == b"()"  # (030) 1234
                own.append((begin, end, self.kinds[(tag - 1) // 2]))
        return out


def train(labelled: DataFrame, max_rows: int = 5000, least: int = 4) -> Finder:
    """A finder fitted on ``labelled``: ``text`` and ``spans`` of begin, end (in characters) and kind.

    The table must have at most ``max_rows`` rows, as it is fitted in one process. Words and
    shapes that it has fewer than ``least`` times are treated as unknown.
    """
    rows = [(r.text, r.spans or []) for r in labelled.where("text is not null").limit(max_rows + 1).collect()]
    if len(rows) > max_rows:
        raise ValueError(f"the labelled table has more than {max_rows} rows")
    kinds = tuple(sorted({s.kind for _, spans in rows for s in spans}))
    texts = pa.array([text for text, _ in rows], pa.string())
    known = []
    for values in _read(texts)[1:]:
        counts = pc.value_counts(values)
        known.append(counts.field("values").filter(pc.greater_equal(counts.field("counts"), least)).cast(pa.large_binary()))
    n_words, n_shapes = (len(x) + 1 for x in known)
    sizes = [n_words, n_shapes, *[n_words] * 4, *[n_shapes] * 2, n_words * _N_SIGNS, _N_SIGNS**2, _N_SIGNS * 2]
    finder = Finder(ChainField(sizes, 1 + 2 * len(kinds)), kinds, *known)
    words, features = finder.features(texts)
    if not len(words.starts) or not kinds:
        return finder
    tags = np.zeros(len(words.starts), np.int64)
    for i, (text, spans) in enumerate(rows):
        own = slice(words.bounds[i], words.bounds[i + 1])
        for span in spans:
            begin, end = (len(text[:x].encode()) + words.offsets[i] for x in (span.begin, span.end))
            at = words.bounds[i] + np.flatnonzero((words.ends[own] > begin) & (words.starts[own] < end))
            tags[at] = 2 + 2 * kinds.index(span.kind)
            tags[at[:1]] -= 1
    # Rows of one length: after a text comes outside text without any feature.
    lengths = np.diff(words.bounds)
    place = words.bounds[:-1, None] + np.arange(lengths.max() + 1)
    real = np.arange(lengths.max() + 1) < lengths[:, None]
    place = np.minimum(place, len(tags) - 1)
    finder.field.fit([np.where(real, f[place], 0) for f in features(np.arange(len(tags)))], np.where(real, tags[place], 0))
    return finder


def find_personal_data(docs: DataFrame, finder: Finder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for each row: begin, end (exclusive, in characters) and kind.

    Spans are sorted by kind, those of the patterns first, then by place. What the field
    finds is added unless it lies within a pattern's span. Null and empty texts have none;
    repeated rows are answered each; an empty table gives an empty one. Texts are read
    whole, however long, each by one task. Other columns are ignored, and ids may be of any type.
    """
    kinds = [*PATTERN_KINDS, *finder.kinds]
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches):
        for batch in batches:
            for piece in pieces(batch):
                data, offsets = text_bytes(piece["text"])
                data, rows = data.tobytes(), []
                for a, b, tagged in zip(offsets, offsets[1:], finder.spans(piece["text"]), strict=False):
                    text = data[a:b]
                    found = pattern_spans(text)
                    found += [x for x in tagged if not any(s <= x[0] and x[1] <= e for s, e, _ in found)]
                    if found and not text.isascii():
                        # Bytes that continue a character do not count.
                        at = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
                        found = [(int(at[s]), int(at[e]), kind) for s, e, kind in found]
                    found.sort(key=lambda x: (kinds.index(x[2]), x[0]))
                    rows.append([{"begin": s, "end": e, "kind": kind} for s, e, kind in found])
                yield pa.RecordBatch.from_arrays([piece["id"].combine_chunks(), pa.array(rows, span)], ["id", "spans"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    spans = T.ArrayType(T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))
    schema = T.StructType([rows.schema["id"], T.StructField("spans", spans)])
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
