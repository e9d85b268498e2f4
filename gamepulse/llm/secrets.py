"""Credentials in texts: fixed patterns, and a conditional random field for what they miss.

The field tags every word as the begin of a secret, inside one, or outside. It sees the
word's shape (length, kinds of characters), the words and shapes next to it, and what
kind of text it stands in. It is trained on words that the patterns mark, and then
recognises secrets by their surroundings and shape where no pattern applies.

Passwords are often shorter than the patterns ask for, or have signs at which a pattern
stops. So the value after a credential's name is found whole: by itself if it has a digit or
a sign and isn't plainly a date, link or call, and if the field tags it otherwise.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.words import SPACED, Words, hash_words, pieces, split_words, text_bytes

KINDS = ("assign", "access", "hex", "tagged")
#: About how many texts with a pattern, and as many without one, the field is trained on.
SAMPLE_TEXTS = 300
#: A word shorter than this is only tagged after a credential's name: it has too few characters to be a secret.
LEAST_LENGTH = 12
#: A value after a credential's name is tagged from this length on, after a password's with a digit or sign from the other.
LEAST_NAMED, LEAST_PASSWORD = 8, 4

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
#: A value in quotes, or up to white space, a quote or a separator before the next name and "=".
_NAMED = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*(?:"([^"\s]+)"|'([^'\s]+)'|["']?((?:[^\s"',;&]|[,;&](?![\w.-]+=))+))""", re.IGNORECASE
)
_TELLING = re.compile(rb"[0-9!@#%^*?~+]")
#: Dates and times, links, calls and placeholders have digits and signs, but are no secrets by themselves.
_PLAIN = re.compile(rb"[0-9]{1,4}([-/.:])[0-9]{1,2}(?:\1[0-9]{1,4})?(?:T[0-9:.]+Z?)?|[A-Za-z][A-Za-z0-9+.-]*://.*|[A-Za-z_.]+\(.*|[$]?[{<%].*")
#: Characters that continue a secret where a pattern stops.
_REST = re.compile(rb"[A-Za-z0-9!#$%*+@^_~-]+")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_HEX = np.zeros(256, bool)
_HEX[[*b"0123456789abcdef"]] = True
_ANY_PATTERN = r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"

# Character kinds by byte: digit, upper case, lower case, other ASCII sign, non-ASCII.
_KIND = np.full(256, 3, np.uint8)
_KIND[0x30:0x3A], _KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x80:] = 0, 1, 2, 4
_SHAPES, _NEIGHBOURS = 1 << 10, 1 << 11
_SEGMENT = 32
_STEPS = 60


def pattern_spans(texts: pa.ChunkedArray) -> list[list[tuple[int, int, str]]]:
    """Begin, end (bytes, exclusive) and kind of each text's matches, in order of the patterns."""
    runs = split_words(texts, _HEX)
    data, offsets = text_bytes(texts)
    data = data.tobytes()
    out: list[list[tuple[int, int, str]]] = []
    for i, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        text, spans = data[a:b], []
        low = text.lower()
        if any(k in low for k in _KEYWORDS):
            spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        if b"AKIA" in text:
            spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
        own = slice(runs.bounds[i], runs.bounds[i + 1])
        long = runs.ends[own] - runs.starts[own] >= 16
        spans += [(int(s - a), int(e - a), "hex") for s, e in zip(runs.starts[own][long], runs.ends[own][long], strict=True)]
        out.append(spans)
    return out


def named_values(words: Words) -> list[list[tuple[int, int, bool]]]:
    """Begin, end and whether it is surely secret, of each text's values after a credential's name."""
    data = words.data.tobytes()
    out: list[list[tuple[int, int, bool]]] = []
    for a, b in zip(words.offsets, words.offsets[1:], strict=False):
        text, values = data[a:b], []
        low = text.lower()
        for m in _NAMED.finditer(text) if any(k in low for k in _KEYWORDS) else ():
            value = m[m.lastindex]
            if m.lastindex == 3:
                value = value.rstrip(b",;&)]}>")
            telling = bool(_TELLING.search(value)) and not _PLAIN.fullmatch(value)
            if len(value) >= (LEAST_PASSWORD if telling and m[0][:5].lower() == b"passw" else LEAST_NAMED):
                begin = m.start(m.lastindex)
                values.append((begin, begin + len(value), telling))
        out.append(values)
    return out


def _shape(words: Words) -> np.ndarray:
    """Length class, share of digits and kinds of characters of each word, as one number."""
    kind = _KIND[words.data]
    length = words.ends - words.starts
    counts = []
    for k in range(5):
        total = np.append(0, np.cumsum(kind == k, dtype=np.int32))
        counts.append(total[words.ends] - total[words.starts])
    size = np.minimum(np.log2(length).astype(int), 7)
    digits = np.minimum(counts[0] * 4 // np.maximum(length, 1), 3)
    return size | digits << 3 | sum((c > 0).astype(int) << (5 + k) for k, c in enumerate(counts))


def features(words: Words) -> np.ndarray:
    """For each word the numbers of its features: one row a kind of feature."""
    shape = _shape(words)
    word = (hash_words(words) >> np.uint64(53)).astype(int)
    n = len(word)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))

    def beside(values, step):
        """The value of the word ``step`` places on in the same text, else 0."""
        out = np.zeros(n, int)
        to, at = (slice(0, n - step), slice(step, n)) if step > 0 else (slice(-step, n), slice(0, n + step))
        out[to] = np.where(text[at] == text[to], values[at], 0)
        return out

    # The kind of text: how long it is and how many of its words have digits or signs.
    marked = np.append(0, np.cumsum((shape >> 5 & 0b01001) > 0))
    size = np.diff(words.bounds)
    share = np.diff(marked[words.bounds]) * 7 // np.maximum(size, 1)
    file = (np.minimum(np.log2(size + 1).astype(int), 15) * 8 + share)[text]
    rows = [shape, beside(shape, -1), beside(shape, 1), beside(word, -1), beside(word, -2), beside(word, 1), file]
    starts = np.cumsum([0, *[_SHAPES] * 3, *[_NEIGHBOURS] * 3])
    return np.stack(rows) + starts[:, None]


_WEIGHTS = 3 * _SHAPES + 3 * _NEIGHBOURS + 128


class Field:
    """Weights of the features for outside, begin and inside (0 to 2), and of a tag after another."""

    def __init__(self):
        self.emit, self.follow = np.zeros((_WEIGHTS, 3)), np.zeros((3, 3))

    def fit(self, rows: np.ndarray, tags: np.ndarray) -> None:
        """Maximise the likelihood of tagged segments: features (kind, segment, place) and tags."""
        _, n, length = rows.shape
        flat, at = rows.reshape(len(rows), -1), np.arange(n)
        seen = np.zeros((_WEIGHTS, 3))
        for f in flat:
            np.add.at(seen, (f, tags.ravel()), 1)
        pairs = np.bincount((tags[:, :-1] * 3 + tags[:, 1:]).ravel(), minlength=9).reshape(3, 3)
        speed, speed_follow = np.full_like(self.emit, 1e-6), np.full((3, 3), 1e-6)
        for _ in range(_STEPS):
            score = self.emit[flat].sum(0).reshape(n, length, 3)
            local = np.exp(score - score.max(2, keepdims=True))
            step = np.exp(self.follow)
            ahead, back = np.empty_like(local), np.ones_like(local)
            ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
            for t in range(1, length):
                ahead[:, t] = (ahead[:, t - 1] @ step) * local[:, t]
                ahead[:, t] /= ahead[:, t].sum(1, keepdims=True)
            for t in range(length - 2, -1, -1):
                back[:, t] = (back[:, t + 1] * local[:, t + 1]) @ step.T
                back[:, t] /= back[:, t].sum(1, keepdims=True)
            tag = ahead * back
            tag /= tag.sum(2, keepdims=True)
            both = ahead[:, :-1, :, None] * step * (local[:, 1:] * back[:, 1:])[:, :, None, :]
            both /= both.sum((2, 3), keepdims=True)
            expected = np.stack([sum(np.bincount(f, tag[..., y].ravel(), _WEIGHTS) for f in flat) for y in range(3)], 1)
            for weights, gradient, memory in (
                (self.emit, seen - expected - 0.1 * self.emit, speed),
                (self.follow, pairs - both.sum((0, 1)) - 0.1 * self.follow, speed_follow),
            ):
                memory += gradient**2
                weights += 0.5 * gradient / np.sqrt(memory)

    def decode(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likeliest tags of all texts' words (Viterbi).

        A word whose own score for outside exceeds what any transition could make up for
        is outside on every best path, so only the runs between such words are searched.
        """
        score = self.emit[rows].sum(0)
        gain = 2 * (self.follow.max() - self.follow.min())
        open_ = score[:, 0] - score[:, 1:].max(1) <= gain
        head = open_.copy()
        head[1:] &= ~open_[:-1]
        firsts = bounds[:-1][bounds[:-1] < len(open_)]
        head[firsts] = open_[firsts]
        begin = np.flatnonzero(head)
        stop = np.append(np.flatnonzero(~open_ | head), len(open_))
        end = stop[np.searchsorted(stop, begin, "right")]
        tags = np.zeros(len(score), np.int8)
        order = np.argsort(begin - end, kind="stable")
        begin, length = begin[order], (end - begin)[order]
        best = np.zeros((len(begin), 3)) + self.follow[0]
        came = []
        for t in range(length.max(initial=0)):
            n = int(np.searchsorted(-length, -t, "left"))  # runs longer than t
            if t:
                paths = best[:n, :, None] + self.follow
                came.append(paths.argmax(1))
                best[:n] = paths.max(1)
            best[:n] += score[begin[:n] + t]
        # After a run comes an outside word or the end of the text.
        now = (best + self.follow[:, 0]).argmax(1)
        for t in range(length.max(initial=0) - 1, -1, -1):
            n = int(np.searchsorted(-length, -t, "left"))
            tags[begin[:n] + t] = now[:n]
            if t:
                now[:n] = came[t - 1][np.arange(n), now[:n]]
        return tags


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """A field fitted on what the patterns mark and on sure values, in a bounded sample of whole texts."""
    rows = docs.select(
        F.col(f"`{text_col}`").alias("text"),
        F.col(f"`{text_col}`").rlike(_ANY_PATTERN).alias("has"),
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.lit(3)), F.lit(1 << 20)).alias("draw"),
    ).where("text is not null")
    counts = {r.has: r["count"] for r in rows.groupBy("has").count().collect()}
    picked = F.lit(False)
    for has, n in counts.items():
        picked |= (F.col("has") == has) & (F.col("draw") < (1 << 20) * min(1, SAMPLE_TEXTS / n))

    def segments(batches):
        """Stretches of words around each marked word, and one from every text without any."""
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece["text"], SPACED)
                if not len(words.starts):
                    continue
                found, tags = features(words), np.zeros(len(words.starts), np.int8)
                for i, (spans, values) in enumerate(zip(pattern_spans(piece["text"]), named_values(words), strict=True)):
                    for s, e, kind in spans + [(s, e, "tagged") for s, e, sure in values if sure]:
                        # The value is a secret, not the name before it.
                        own = np.flatnonzero(
                            (words.ends[words.bounds[i] : words.bounds[i + 1]] > e - 1 + words.offsets[i] - (0 if kind == "assign" else e - s - 1))
                            & (words.starts[words.bounds[i] : words.bounds[i + 1]] < e + words.offsets[i])
                        ) + words.bounds[i]
                        tags[own[1:]] = 2
                        tags[own[:1]] = 1
                centres = np.append(np.flatnonzero(tags == 1), (words.bounds[:-1] + words.bounds[1:]) // 2)
                begins = np.unique(np.clip(centres - _SEGMENT // 2, 0, max(0, len(tags) - _SEGMENT)))
                at = np.minimum(begins[:, None] + np.arange(_SEGMENT), len(tags) - 1)
                yield pa.RecordBatch.from_pydict(
                    {"rows": [found[:, a].astype(np.int32).tobytes() for a in at], "tags": [tags[a].tobytes() for a in at]}
                )

    sample = rows.where(picked).select("text").mapInArrow(segments, "rows binary, tags binary").toArrow()
    field = Field()
    if len(sample):
        found = np.frombuffer(b"".join(sample["rows"].to_pylist()), np.int32).reshape(len(sample), 7, _SEGMENT)
        tags = np.frombuffer(b"".join(sample["tags"].to_pylist()), np.int8).reshape(len(sample), _SEGMENT).astype(int)
        field.fit(found.transpose(1, 0, 2), tags)
    return field


def find_spans(texts: pa.ChunkedArray, field: Field) -> list[list[tuple[int, int, str]]]:
    """Spans of patterns, and of secrets that no pattern covers whole, by begin and kind; in bytes."""
    out = pattern_spans(texts)
    words = split_words(texts, SPACED)
    values = named_values(words)

    def add(i, found):
        out[i] += [(s, e, "tagged") for s, e in found if not any(a <= s and e <= b for a, b, _ in out[i])]

    for i, own in enumerate(values):
        add(i, [(s, e) for s, e, sure in own if sure])
    if len(words.starts) and field.emit.any():
        tags = field.decode(features(words), words.bounds)
        for k in np.flatnonzero(tags):
            i = int(np.searchsorted(words.bounds, k, "right")) - 1
            s, e = int(words.starts[k] - words.offsets[i]), int(words.ends[k] - words.offsets[i])
            named = [(a, b) for a, b, _ in values[i] if s <= a < e]
            touched = [(a, b) for a, b, _ in out[i] if a < e and s < b]
            if named:
                add(i, named)
            elif touched:
                word = words.data[words.starts[k] : words.ends[k]].tobytes()
                runs = [(s + m.start(), s + m.end()) for m in _REST.finditer(word)]
                add(i, [(c, d) for c, d in runs if any(a < d and c < b for a, b in touched)])
            elif e - s >= LEAST_LENGTH:
                add(i, [(s, e)])
    return [sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]))) for spans in out]


def _in_characters(text: bytes, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    if text.isascii():
        return spans
    # Bytes that continue a character do not count.
    at = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    return [(int(at[s]), int(at[e]), kind) for s, e, kind in spans]


def find_secrets(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for each row: begin, end (exclusive, in characters) and kind.

    Kinds are those of the patterns, which are reported whatever the field says, and
    ``tagged`` for secrets that no pattern covers whole: values after a credential's name, and
    words that the field holds to be secret. A null text has none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def scan(batches):
        for batch in batches:
            for piece in pieces(batch):
                found = []
                for text, spans in zip(piece["text"], find_spans(piece["text"], field), strict=True):
                    spans = _in_characters(text.as_buffer().to_pybytes(), spans) if spans else []
                    found.append([{"begin": s, "end": e, "kind": kind} for s, e, kind in spans])
                yield pa.RecordBatch.from_arrays([piece["id"].combine_chunks(), pa.array(found, span)], ["id", "spans"])

    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    return rows.mapInArrow(scan, "id long, spans array<struct<begin: long, end: long, kind: string>>").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, field: Field, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret of a text replaced by ``mask``; all other text and columns stay."""

    def redact(batches):
        for batch in batches:
            for piece in pieces(batch, text_col):
                texts = []
                for value, spans in zip(piece[text_col], find_spans(piece[text_col], field), strict=True):
                    text = value.as_buffer().to_pybytes() if value.is_valid else None
                    for s, e in reversed(_merged(spans)):
                        text = text[:s] + mask.encode() + text[e:]
                    texts.append(text)
                place = piece.schema.get_field_index(text_col)
                yield from piece.set_column(place, text_col, pa.array(texts, pa.binary()).cast(pa.string())).to_batches()

    return docs.mapInArrow(redact, T.StructType(docs.schema.fields))


def _merged(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap joined."""
    out: list[tuple[int, int]] = []
    for s, e, _ in spans:
        if out and s < out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out
