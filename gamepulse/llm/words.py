"""Words of a text column as numpy arrays, cut and hashed without a loop per word.

Word classes are sets of UTF-8 bytes: every class used here is stated over ASCII
characters and treats all other characters alike, so byte and character classes agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words when only white space (space, tab to carriage return) separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes that belong to words made of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_BLOCK = 1 << 18
_LONG_WORD = 128
_ROOT = 0x9E3779B97F4A7C15
#: A code for each byte; a word's hash sums its bytes' codes times the powers UP of their places,
#: and DOWN moves it to the front, so equal words have one hash wherever they stand.
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


UP, DOWN = _powers(_ROOT, _BLOCK), _powers(pow(_ROOT, -1, 1 << 64), _BLOCK)


class Words(NamedTuple):
    """Words of some texts. The words of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray  # bytes of all texts (lower-cased if asked for)
    offsets: np.ndarray  # byte offset of each text, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes and their offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text, after lower-casing A-Z if asked for."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that any slice of bits is even."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same on every machine."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        begin = words.starts[i]
        j = max(i + 1, int(np.searchsorted(words.ends, begin + _BLOCK, "right")))
        span = int(words.ends[j - 1] - begin)
        up, down = (UP, DOWN) if span <= _BLOCK else (_powers(_ROOT, span), DOWN)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(BYTE_CODES[words.data[begin : begin + span]] * up[:span], out=sums[1:])
        s = words.starts[i:j] - begin
        out[i:j] = (sums[words.ends[i:j] - begin] - sums[s]) * down[s]
        i = j
    # Such sums can be made equal for long words that differ, so these are digested byte by byte.
    for i in np.flatnonzero(words.ends - words.starts >= _LONG_WORD):
        digest = blake2b(words.data[words.starts[i] : words.ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return mix(out)


def hash_ngrams(hashes: np.ndarray, n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash for each run of n consecutive words; it ignores text bounds. Another odd ``base`` gives other hashes."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    factors = _powers(base, n)
    out = np.full(len(hashes) - n + 1, np.uint64(n))
    for k in range(n):
        out += hashes[k : k + len(out)] * factors[k + 1]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = 2 << 20, rows: int = 1 << 20) -> Iterator[pa.Table]:
    """A batch in slices of about ``size`` bytes of text and at most ``rows`` texts; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin, done = 0, 0
    while begin < len(ends):
        end = min(begin + rows, max(begin + 1, int(np.searchsorted(ends, done + size, "right"))))
        yield pa.table(batch.slice(begin, end - begin))
        begin, done = end, ends[end - 1]


def word_array(words: Words) -> pa.LargeBinaryArray:
    """Every word as a value of its own, for exact comparison by Arrow."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    ends = np.cumsum(words.ends - words.starts)
    data = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.starts), [None, offsets, pa.py_buffer(data)])
