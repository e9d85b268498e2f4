"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. A count-min sketch first rules out the
windows that occur once (see :mod:`gamepulse.llm.repeats`). Only the others are grouped
exactly, for the smallest document id that has them. Windows are the same if two hashes of
their words agree, 96 bits in all: in 100 TB of text, less than one pair is expected to agree
by chance.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.chunks import arrays, deal, plan_layout, slice_cuts
from gamepulse.llm.repeats import estimate_repeated, maybe_repeated
from gamepulse.llm.words import SPACED, hash_ngrams, hash_words, split_words

_LAST = np.iinfo(np.int64).max
#: Base of the second hash.
_CHECK = 0xA0761D6478BD642F


def _windows(table: pa.Table, window: int):
    """A chunk in id order: the table, its words, ids, and hash, document and first word of each window, and a second hash."""
    ids = table["id"].fill_null(_LAST).to_numpy()
    order = np.argsort(ids, kind="stable")
    table, ids = table.take(pa.array(order)), ids[order]
    words = split_words(table["text"], SPACED)
    codes = hash_words(words)
    hashes, checks = hash_ngrams(codes, window), hash_ngrams(codes, window, _CHECK).astype(np.uint32)
    doc = np.repeat(np.arange(len(ids)), np.diff(words.bounds))[: len(hashes)]
    first = np.flatnonzero(np.arange(len(hashes)) + window <= words.bounds[doc + 1])
    return table, words, ids, hashes[first], doc[first], first, checks[first]


def first_holders(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest of the ``ids`` that stand beside the same hash and check."""
    order = np.lexsort((checks, hashes))
    h, c = hashes[order], checks[order]
    begin = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (c[1:] != c[:-1])))
    least = np.empty_like(ids)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], begin), np.diff(np.append(begin, len(ids))))
    return least


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13
) -> DataFrame:
    """Texts without the words of passages that start in a document with a smaller id.

    Words are separated by ASCII white space. A word goes if any window of ``window``
    words over it also occurs in a document with a smaller id, judged on the texts as
    given. Returns one row per input row: ``id_col``, ``n_words``, ``n_removed`` (long)
    and ``kept_text``, the words left joined by one space.

    A null text has no words; rows that share an id are not earlier than each other; a
    null id is later than all others. Other columns are ignored.
    """
    layout = plan_layout(docs, text_col)
    dealt = deal(docs, layout, id_col, text_col)

    def distinct(hashes):
        """Each distinct window's hash and first place, and whether it occurs more than once."""
        u, at, n = np.unique(hashes, return_index=True, return_counts=True)
        return u, at, n > 1

    def codes_of(table):
        u, _, many = distinct(_windows(table, window)[3])
        return u, many

    def send_windows(key, table, answers):
        _, _, ids, hashes, doc, _, checks = _windows(table, window)
        u, at, many = distinct(hashes)
        cuts, passed = slice_cuts(u, layout.slices), maybe_repeated(u, many, answers, layout.slices)
        rows = {"slice": [], "chunk": [], "hashes": [], "checks": [], "firsts": []}
        for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if (own := passed[a:b]).any():
                rows["slice"].append(k)
                rows["chunk"].append(key[0].as_py())
                rows["hashes"].append(u[a:b][own].tobytes())
                rows["checks"].append(checks[at[a:b][own]].tobytes())
                rows["firsts"].append(ids[doc[at[a:b][own]]].astype(np.int64).tobytes())
        return pa.table(rows, schema=sent)

    def find_first(key, table):
        hashes, firsts = arrays(table["hashes"], np.uint64), arrays(table["firsts"], np.int64)
        first = first_holders(np.concatenate(hashes), np.concatenate(arrays(table["checks"], np.uint32)), np.concatenate(firsts))
        rows = {"chunk": [], "hashes": [], "firsts": []}
        ends = np.cumsum([len(h) for h in hashes])
        for chunk, h, own, end in zip(table["chunk"].to_pylist(), hashes, firsts, ends, strict=True):
            least = first[end - len(h) : end]
            if (earlier := least < own).any():
                rows["chunk"].append(chunk)
                rows["hashes"].append(h[earlier].tobytes())
                rows["firsts"].append(least[earlier].tobytes())
        return pa.table(rows, schema=told)

    def cut(key, table, answers):
        table, words, ids, hashes, doc, begin, _ = _windows(table, window)
        u, at, place = np.unique(hashes, return_index=True, return_inverse=True)
        first = ids[doc[at]]
        for h, least in zip(arrays(answers["hashes"], np.uint64), arrays(answers["firsts"], np.int64), strict=True):
            first[np.searchsorted(u, h)] = least
        gone = begin[first[place] < ids[doc]]
        change = np.zeros(len(words.starts) + 1, np.int32)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        data, kept, removed = words.data.tobytes(), [], []
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
            own = data[words.offsets[i] : words.offsets[i + 1]].split()
            kept.append(b" ".join(compress(own, keep[a:b].tolist())))
            removed.append(int(b - a - keep[a:b].sum()))
        return pa.table(
            {"id": table["id"], "n_words": np.diff(words.bounds), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        )

    sent = pa.schema([("slice", pa.int64()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("checks", pa.binary()), ("firsts", pa.binary())])
    told = pa.schema([("chunk", pa.int64()), ("hashes", pa.binary()), ("firsts", pa.binary())])
    estimates = estimate_repeated(dealt, layout, codes_of)
    windows = dealt.groupBy("chunk").cogroup(estimates.groupBy("chunk")).applyInArrow(
        send_windows, "slice long, chunk long, hashes binary, checks binary, firsts binary"
    )
    firsts = windows.groupBy("slice").applyInArrow(find_first, "chunk long, hashes binary, firsts binary")
    out = dealt.groupBy("chunk").cogroup(firsts.repartition(layout.partitions, "chunk").groupBy("chunk")).applyInArrow(
        cut, "id long, n_words long, n_removed long, kept_text string"
    )
    return out.withColumnRenamed("id", id_col)
