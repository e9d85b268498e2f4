"""Short evaluation items found inside long documents.

MinHash estimates how alike two sets are, which says little when one is a passage of the
other. So items are put into classes by size, and for each class documents are read in
segments of twice to four times the size of its items: an item's passage then makes up a
good part of some segment. A segment and an item that agree in any of :data:`HASHES`
minimum hashes are a candidate; with 80% of an item in a document, all of them disagree
once in a million. Candidates are verified by the exact share of the item's word
shingles that the document has.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.words import ALPHANUMERIC, hash_ngrams, hash_words, pieces, split_words

HASHES = 64
#: Items are sent to the executors in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 4 << 20
_FACTORS = np.random.default_rng(8).integers(1 << 20, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


class ItemIndex(NamedTuple):
    """Minimum hashes of a block of items, by size class."""

    ids: pa.Array
    shingles: list[np.ndarray]
    #: for each class, log2 of its largest size, and for each hash the sorted minima and their items
    classes: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    #: for each number of words below that of a shingle, the sorted hashes of whole items and these
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return hash_words(words), words.bounds


def index_items(items: pa.Table, shingle: int, least_words: int = 1) -> ItemIndex:
    hashes, bounds = _hashes(items["text"])
    runs = hash_ngrams(hashes, shingle)
    sets, members, whole = [], {}, {}
    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        sets.append(np.unique(runs[a : max(a, b - shingle + 1)]))
        if b - a >= max(shingle, least_words):
            members.setdefault(int(b - a - shingle).bit_length(), []).append(i)
        elif b - a >= max(1, least_words):
            whole.setdefault(int(b - a), []).append((hash_ngrams(hashes[a:b], int(b - a))[0], i))
    short = {n: (np.array([h for h, _ in sorted(own)], np.uint64), np.array([i for _, i in sorted(own)])) for n, own in whole.items()}
    classes = {}
    for size, own in members.items():
        classes[size] = []
        for factor in _FACTORS:
            least = np.array([((sets[i] >> np.uint64(32)).astype(np.uint32) * factor).min() for i in own])
            order = np.argsort(least)
            classes[size].append((least[order], np.array(own)[order]))
    return ItemIndex(items["id"].combine_chunks(), sets, classes, short)


def _candidates(runs: np.ndarray, index: ItemIndex) -> set[tuple[int, int, int]]:
    """First and last shingle of a segment, and an item, that agree in a minimum hash."""
    found = set()
    low, high = min(index.classes), max(index.classes)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    padded = np.append(short, np.full(-len(short) % (1 << high), short[-1]))
    for k, factor in enumerate(_FACTORS):
        blocks = (padded * factor).reshape(-1, 1 << low).min(1)
        for size in range(low, high + 1):
            if size in index.classes:
                least, items = index.classes[size][k]
                segments = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                at = np.searchsorted(least, segments)
                at[at == len(least)] = 0
                for s in np.flatnonzero(least[at] == segments):
                    for j in range(at[s], np.searchsorted(least, segments[s], "right")):
                        found.add((int(s) << size, (int(s) + 2) << size, int(items[j])))
            if size < high:
                blocks = blocks.reshape(-1, 2).min(1)
    return found


def _short_items(hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """Texts and the items of a few words that stand in them word for word."""
    found = set()
    for n, (codes, items) in index.short.items():
        runs = hash_ngrams(hashes, n)
        first, last = np.searchsorted(codes, runs), np.searchsorted(codes, runs, "right")
        for at in np.flatnonzero(first < last):
            text = int(np.searchsorted(bounds, at, "right")) - 1
            if at + n <= bounds[text + 1]:
                found.update((text, int(item)) for item in items[first[at] : last[at]])
    return found


def match_items(texts: pa.ChunkedArray, index: ItemIndex, shingle: int, containment: float) -> list[tuple[int, int, float]]:
    """Text, item and share of the item's shingles in the text, for shares of ``containment`` or more."""
    hashes, bounds = _hashes(texts)
    runs = hash_ngrams(hashes, shingle)
    whole = [(i, item, 1.0) for i, item in sorted(_short_items(hashes, bounds, index))]
    if not len(runs) or not index.classes:
        return whole
    pairs = set()
    for a, b, item in _candidates(runs, index):
        first, last = np.searchsorted(bounds, a, "right") - 1, np.searchsorted(bounds, min(b, len(runs)) - 1, "right")
        pairs.update((i, item) for i in range(int(first), int(last)))
    out = []
    for i, item in sorted(pairs):
        own = runs[bounds[i] : max(bounds[i], bounds[i + 1] - shingle + 1)]
        share = float(np.isin(index.shingles[item], own).mean())
        if share >= containment - 1e-9:
            out.append((i, item, share))
    return out + whole


def _item_blocks(items: DataFrame, id_col: str, text_col: str, shingle: int, least_words: int = 1):
    """Indexes of all items, one block after the other."""
    rows = items.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((total + 1) / ITEM_BLOCK_BYTES)
    for k in range(blocks):
        yield index_items(rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).toArrow(), shingle, least_words)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    shingle: int = 5,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``item_col`` and ``containment`` for every item found in a document.

    Words are runs of letters and digits, lower-cased, so punctuation and case do not hide
    a copy. An item of fewer than ``shingle`` words is found where it stands word for word;
    one without words, or null, never. Repeated rows are reported each, texts are read whole, and ids
    may be of any type. Documents are read once for each block of items.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    types = [rows.schema["id"].dataType, items.schema[item_col].dataType, T.DoubleType()]
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(("doc", "item", "containment"), types, strict=True)])
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(items, item_col, text_col, shingle):

        def find(batches, index=index):
            for batch in batches:
                for piece in pieces(batch):
                    found = match_items(piece["text"], index, shingle, containment)
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece["id"].combine_chunks().take(pa.array([i for i, _, _ in found], pa.int64())),
                            index.ids.take(pa.array([j for _, j, _ in found], pa.int64())),
                            pa.array([s for _, _, s in found], pa.float64()),
                        ],
                        ["doc", "item", "containment"],
                    )

        out = out.union(rows.mapInArrow(find, schema))
    return out.toDF(id_col, item_col, "containment")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle: int = 5, text_col: str = "text", least_words: int = 3
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_items` finds nothing, without a shuffle.

    Items of fewer than ``least_words`` words are left aside: an answer such as "yes" stands in
    many texts that have nothing to do with it.
    """
    for index in _item_blocks(items, "item_id", "text", shingle, least_words):

        def keep(batches, index=index):
            for batch in batches:
                for piece in pieces(batch, text_col):
                    clean = np.ones(len(piece), bool)
                    clean[[i for i, _, _ in match_items(piece[text_col], index, shingle, containment)]] = False
                    yield from piece.filter(pa.array(clean)).to_batches()

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
