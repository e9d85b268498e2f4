"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

One minus the Jaccard similarity is a metric, so a pivot document splits a corpus into
regions by distance, and the triangle inequality tells which documents near a region's
border must also be looked at from the other side. Ordinary documents share next to
nothing, though: they all lie at distance one from any pivot, where the inequality rules
nothing out. So pivots are picked where documents are close to each other:

1. A document's shingles are cut into parts by hash, one more than two linked documents
   of its size can differ in, so that linked documents have a part in common.
2. Of the documents with a part in common, the one with most such company is the pivot,
   and the others belong to its region. A document near several pivots is in several
   regions, and any two linked documents meet in at least one.
3. Within a region, documents close to the pivot are linked through it. Each of the
   others becomes a pivot in turn, for those whose distance from the first pivot
   differs from its own by no more than the joining distance.

Links come out as a few edges for each document, never as all pairs of a group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.chunks import arrays, deal, plan_layout
from gamepulse.llm.repeats import estimate_repeated, maybe_repeated
from gamepulse.llm.words import SPACED, hash_ngrams, hash_words, mix, split_words
from gamepulse.operators.components import connected_components
from gamepulse.session import checkpoint_root, release_shuffles

#: Regions of more documents are joined in blocks, one task for each pair of blocks.
REGION_BLOCK = 2048
#: A text has many parts, and one that passes the sketch by chance costs its whole set.
SKETCH_DEPTH = 6
_SLACK = 1e-9


class _Sets(NamedTuple):
    size: np.ndarray  # shingles of each text
    name: np.ndarray  # code of each text's whole set; 0 if empty
    first: np.ndarray  # a text for each distinct set that isn't empty
    items: np.ndarray  # the shingles of these sets, sorted within each
    starts: np.ndarray


def shingle_sets(texts: pa.ChunkedArray, shingle: int) -> _Sets:
    """Distinct shingles of each text, and the distinct sets among them."""
    words = split_words(texts, SPACED, lower=True)
    hashes = hash_words(words)
    runs = hash_ngrams(hashes, shingle)
    sets = []
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        whole = b - a < shingle
        sets.append(hash_ngrams(hashes[a:b], max(b - a, 1)) if whole else np.unique(runs[a : b - shingle + 1]))
    size = np.array([len(s) for s in sets], np.int64)
    name = np.array([s.sum(dtype=np.uint64) if len(s) else 0 for s in sets], np.uint64)
    name = np.where(size > 0, mix(name + size.astype(np.uint64)) | np.uint64(1), np.uint64(0))
    first = np.unique(name, return_index=True)[1]
    first = first[size[first] > 0]
    items = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in first)])
    return _Sets(size, name, first, items, np.cumsum(np.append(0, size[first])))


def _classes(largest: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size classes: first size of each, shingles in which two linked sets can differ if the
    smaller is of the class, and the number of parts.

    Linked sets are of one class or of neighbouring ones.
    """
    edges = [1]
    while edges[-1] <= largest:
        edges.append(int(edges[-1] / similarity + _SLACK) + 1)
    first = np.array(edges)
    top = np.append(first[1:], int(first[-1] / similarity + _SLACK) + 1) - 1
    differ = np.floor((top + np.floor(top / similarity + _SLACK)) * (1 - similarity) / (1 + similarity) + _SLACK).astype(int)
    # Some parts more than needed, because parts that are empty on both sides prove nothing.
    return first, differ, differ + 1 + -(-differ * 3 // 20)


def signatures(sets: _Sets, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the parts of each distinct set, the place of the set they belong to, and how
    many codes of the same size class the set has in common with any similar one, at least.
    """
    size = np.diff(sets.starts)
    if not len(size):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, differ, parts = _classes(int(size.max()), similarity)
    own = np.searchsorted(first, size, "right") - 1
    of = np.repeat(np.arange(len(size)), size)
    codes, owners, needs = [], [], []
    for kind in (own, own - 1):
        n = np.where(kind >= 0, parts[kind], 0)
        begin = np.cumsum(np.append(0, n))
        used = n[of] > 0
        part = begin[of] + (((sets.items >> np.uint64(32)) * n[of].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(begin[-1], np.uint64)
        filled, at = np.unique(part[used], return_index=True)
        if len(filled):
            total[filled] = np.add.reduceat(mix(sets.items[used]), at)
        owner = np.repeat(np.arange(len(size)), n)
        empty = np.ones(begin[-1], bool)
        empty[filled] = False
        # Equal parts may all be empty only if a set has this many empty ones.
        equal = n - np.where(kind >= 0, differ[kind], 0)
        blank = np.bincount(owner[empty], minlength=len(size))
        spare = blank >= equal
        keep = ~empty | spare[owner]
        place = (np.arange(begin[-1]) - begin[owner]).astype(np.uint64)
        codes.append(mix(mix(total) + place * np.uint64(0xD6E8FEB86659FD93) + kind[owner].astype(np.uint64))[keep])
        owners.append(owner[keep])
        # What a set with spare empty parts has in common with another may be empty in all but one.
        needs.append(np.where(spare, 1, equal - blank)[owner[keep]])
    return np.concatenate(codes), np.concatenate(owners), np.concatenate(needs)


def telling_parts(codes: np.ndarray, owner: np.ndarray, need: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """Places of the codes that are enough to bring similar sets together.

    Two similar sets have ``need`` passed codes of one class in common. So a set with fewer has
    no similar one, and of the others' codes, in order, the last ``need - 1`` can be left out:
    the first code that two sets have in common is never among them.
    """
    at = np.flatnonzero(passed)
    if not len(at):
        return at
    # The codes of one class stand together, and the classes of a set follow each other by kind.
    group = np.cumsum(np.append(0, (owner[1:] != owner[:-1]) | (need[1:] != need[:-1])))[at]
    at = at[np.lexsort((codes[at], group))]
    size = np.bincount(group)
    rank = np.arange(len(at)) - (np.cumsum(size) - size)[group]
    return at[rank + need[at] <= size[group]]


def join_region(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Edges between sets of a region that connect exactly what its links connect."""
    size = np.array([len(s) for s in sets])
    items, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    starts = np.cumsum(np.append(0, size))
    # The set whose shingles most others share is the best first pivot.
    centre = int(np.argmax(np.add.reduceat(count[items], starts[:-1]) / size))

    def similar(i, order):
        """Similarity of set i to those listed in ``order``."""
        mark = np.zeros(len(count), np.int64)
        mark[items[starts[i] : starts[i + 1]]] = 1
        n = size[order]
        flat = np.arange(n.sum()) + np.repeat(starts[order] - np.cumsum(n) + n, n)
        common = np.add.reduceat(mark[items[flat]], np.cumsum(n) - n)
        return common / (size[i] + n - common), common

    def linked(i, order):
        _, common = similar(i, order)
        return common >= similarity * (size[i] + size[order] - common) - _SLACK

    every = np.arange(len(sets))
    distance = 1 - similar(centre, every)[0]
    near = linked(centre, every)
    group = np.where(near, centre, every)
    edges = [(centre, int(i)) for i in np.flatnonzero(near) if i != centre]
    window = 1 - similarity + _SLACK
    for i in np.flatnonzero(~near):
        others = np.flatnonzero((group != group[i]) & (np.abs(distance - distance[i]) <= window))
        if not len(others):
            continue
        found = others[linked(i, others)]
        for g, j in zip(*np.unique(group[found], return_index=True), strict=True):
            edges.append((int(i), int(found[j])))
            group[group == g] = group[i]
    return edges


def link_near_copies(
    docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents connected by links between near copies.

    Two documents are linked when the Jaccard similarity of their sets of ``shingle``
    consecutive words is at least ``similarity``; A-Z are lower-cased and ASCII white space
    separates words. Returns one row per input row: ``id_col``, ``n_shingles`` (long) and
    ``component_id``, the smallest id that links lead to, its own included.

    A text of fewer words is one shingle. A text without words, or null, is linked with
    nothing. A row with a null id is linked like others but never names a component.
    """
    checkpoint_root(docs.sparkSession)
    with release_shuffles(docs.sparkSession):
        described, groups = _described_groups(docs, similarity, shingle, id_col, text_col)
    rows = described.select("id", "n_shingles", "name").join(groups, "name", "left").withColumn(
        "component", F.coalesce("component", "name")
    )
    smallest = rows.groupBy("component").agg(F.min("id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("smallest", "id").alias("component_id")
    )


def _described_groups(docs: DataFrame, similarity: float, shingle: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The checkpointed ``id``, ``n_shingles`` and set ``name`` of each row, and the ``component`` of linked names."""
    layout = plan_layout(docs, text_col)
    dealt = deal(docs, layout, id_col, text_col)

    def codes_of(table):
        codes, n = np.unique(signatures(shingle_sets(table["text"], shingle), similarity)[0], return_counts=True)
        return codes, n > 1

    def describe(key, table, answers):
        """Each text's set; for one text of each set with company, its parts and shingles too."""
        sets = shingle_sets(table["text"], shingle)
        codes, owner, need = signatures(sets, similarity)
        distinct, place, n = np.unique(codes, return_inverse=True, return_counts=True)
        passed = maybe_repeated(distinct, n > 1, answers, layout.slices)[place]
        kept = telling_parts(codes, owner, need, passed)
        codes, owner = codes[kept].view(np.int64), owner[kept]
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(len(sets.first) + 1))
        parts, items = [None] * len(table), [None] * len(table)
        for k, i in enumerate(sets.first):
            if cuts[k] < cuts[k + 1]:
                parts[i] = codes[order[cuts[k] : cuts[k + 1]]]
                items[i] = sets.items[sets.starts[k] : sets.starts[k + 1]].tobytes()
        return pa.table(
            {
                "id": table["id"],
                "n_shingles": sets.size,
                "name": pa.array(sets.name.view(np.int64), mask=sets.size == 0),
                "parts": pa.array(parts, pa.list_(pa.int64())),
                "items": pa.array(items, pa.binary()),
            }
        )

    def join(key, table):
        names = table["name"].to_pylist()
        edges = join_region(arrays(table["items"], np.uint64), similarity) if len(names) > 1 else []
        return pa.table({"a": pa.array([names[i] for i, _ in edges], pa.int64()), "b": pa.array([names[j] for _, j in edges], pa.int64())})

    described = (
        dealt.groupBy("chunk")
        .cogroup(estimate_repeated(dealt, layout, codes_of, SKETCH_DEPTH).groupBy("chunk"))
        .applyInArrow(describe, "id long, n_shingles long, name long, parts array<long>, items binary")
        .checkpoint()
    )
    shared = described.select("name", F.explode("parts").alias("part")).distinct()
    company = shared.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("name")).alias("members"))
    # Near copies have many parts in common; one part for the same company is enough.
    company = company.where("n > 1").groupBy("n", "members").agg(F.min("part").alias("part")).select("part", "n")
    shared = shared.join(company, "part")
    weight = shared.groupBy("name").agg(F.sum("n").alias("weight"))
    pivots = shared.join(weight, "name").groupBy("part").agg(F.max(F.struct("weight", "name"))["name"].alias("pivot"))
    regions = shared.join(pivots, "part").select("pivot", "name").distinct()

    blocks = regions.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / REGION_BLOCK).alias("blocks"))
    block, other = F.pmod(F.xxhash64("name"), F.col("blocks")), F.col("other")
    tasks = (
        regions.join(blocks, "pivot")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", "name", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))
    )
    items = described.where("items is not null").groupBy("name").agg(F.first("items").alias("items"))
    edges = tasks.join(items, "name").groupBy("pivot", "low", "high").applyInArrow(join, "a long, b long")

    return described, connected_components(edges).toDF("name", "component")


def keep_one_of_each(
    docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id.

    Rows without words are near copies of nothing and stay, except for repeated rows.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")))
    groups = link_near_copies(rows, similarity, shingle, row, text_col).select(row, F.col("component_id").alias("group"))
    ids = rows.select(row, F.col(f"`{id_col}`").alias("id")).distinct()
    first = F.struct(F.col("id").isNull(), "id", row)
    kept = groups.distinct().join(ids, row).groupBy("group").agg(F.min(first)[row].alias(row)).select(row)
    return rows.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
