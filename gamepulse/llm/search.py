"""Ranked search: the documents that score highest for each query by the words they share.

The documents are first indexed in segments. A segment holds, for every query word, which of
its documents have it and how often. A search reads each word's list from the highest
contribution down, and keeps for every document the score that is certain and the most it
could still reach (no random access). It ends once nothing that is still open could change
the first ``k``. Segments are searched on their own, and their best rows are ranked
together.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.llm.words import ALPHANUMERIC, pieces, split_words, word_array
from gamepulse.session import checkpoint_root

#: A segment is closed at so many entries, one for each document and query word in it.
SEGMENT_ENTRIES = 1 << 21
SEGMENT_ROWS = 1 << 18
#: Text of the queries that are searched at a time; more are searched in turn.
BLOCK_BYTES = 4 << 20
_FIRST_READ = 256


def _find_terms(texts: pa.ChunkedArray, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words; and text, term and count of every term found."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    found = pc.fill_null(pc.index_in(word_array(words), terms), -1).to_numpy()
    lengths = np.diff(words.bounds)
    at = np.flatnonzero(found >= 0)
    text = np.repeat(np.arange(len(lengths)), lengths)[at]
    codes, counts = np.unique(text * len(terms) + found[at], return_counts=True)
    return lengths, codes // len(terms), codes % len(terms), counts


def _segment(ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """One segment; its documents are numbered by ascending id, nulls last."""
    ids = pa.concat_arrays(ids)
    order = pc.sort_indices(ids).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    starts = np.cumsum([0, *(len(p[0]) for p in parts)])
    docs = np.concatenate([place[p[1] + s] for p, s in zip(parts, starts, strict=False)])
    lengths = np.concatenate([p[0] for p in parts])[order]
    columns = [lengths.astype(np.int64), docs.astype(np.int32), *(np.concatenate([p[k] for p in parts]).astype(np.int32) for k in (2, 3))]
    offsets = pa.array([0, len(ids)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(offsets, ids.take(pa.array(order))), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
        ["ids", "lengths", "docs", "terms", "counts"],
    )


def _index(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Segments of ``docs`` (``id``, ``text``) for the given words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            for piece in pieces(batch):
                ids.append(piece["id"].combine_chunks())
                parts.append(_find_terms(piece["text"], terms))
                if sum(len(p[1]) for p in parts) >= SEGMENT_ENTRIES or sum(map(len, ids)) >= SEGMENT_ROWS:
                    yield _segment(ids, parts)
                    ids, parts = [], []
        if parts:
            yield _segment(ids, parts)

    binary = [T.StructField(name, T.BinaryType()) for name in ("lengths", "docs", "terms", "counts")]
    return docs.mapInArrow(build, T.StructType([T.StructField("ids", T.ArrayType(docs.schema["id"].dataType)), *binary]))


def _arrays(segment: dict) -> tuple[np.ndarray, ...]:
    types = {"lengths": np.int64, "docs": np.int32, "terms": np.int32, "counts": np.int32}
    return tuple(np.frombuffer(segment[name], dtype) for name, dtype in types.items())


def _statistics(segments: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with words, their words in all, and in how many documents each term is."""

    def add_up(batches):
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for segment in batch.select(["lengths", "docs", "terms", "counts"]).to_pylist():
                lengths, _, terms, _ = _arrays(segment)
                total[:2] += np.count_nonzero(lengths), lengths.sum()
                total[2:] += np.bincount(terms, minlength=n_terms)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": own, "total": total[own]})

    added = segments.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(n_terms + 2, np.int64)
    total[added["place"].to_numpy()] = added["total"].to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def top_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0, and these; equal sums by smaller number.

    Each list has distinct documents (numbers below ``size``) and their values, highest
    first, and is only read in this order. A document's sum lies between what was read of it
    and that plus the next value of every list in which it was not met yet.
    """
    lower = np.zeros(size, np.int64)
    done, step = 0, _FIRST_READ
    while True:
        for docs, values in lists:
            lower[docs[done : done + step]] += values[done : done + step]
        done += step
        step *= 4
        ahead = [int(values[done]) if done < len(values) else 0 for _, values in lists]
        least = max(1, int(np.partition(lower, size - k)[size - k])) if size > k else 1
        if any(ahead):
            upper = lower + sum(ahead)
            for (docs, _), value in zip(lists, ahead, strict=True):
                if value:
                    upper[docs[:done]] -= value
            if ((upper >= least) & (upper > lower)).any():
                continue
        best = np.flatnonzero(lower >= least)
        best = best[np.argsort(-lower[best], kind="stable")][:k]
        return best, lower[best]


def _search(segments: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The best rows of every segment for each item, given as its terms' numbers."""

    def rank(batches):
        for batch in batches:
            for row in range(len(batch)):
                lengths, docs, terms, counts = _arrays(batch.select(["lengths", "docs", "terms", "counts"]).slice(row, 1).to_pylist()[0])
                norm = 50 + 50 * lengths * documents // max(words, 1)
                counts = counts.astype(np.int64)
                values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[docs]))
                order = np.lexsort((-values, terms))
                docs, values = docs[order], values[order]
                ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))
                ids = batch["ids"].slice(row, 1).flatten()
                found = [
                    top_documents([(docs[ends[t] : ends[t + 1]], values[ends[t] : ends[t + 1]]) for t in item], len(lengths), k)
                    for item in items
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.arange(len(items)), [len(best) for best, _ in found])),
                        ids.take(pa.array(np.concatenate([best for best, _ in found]))),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    ["item", "id", "score"],
                )

    own_id = segments.schema["ids"].dataType.elementType
    fields = [T.StructField("item", T.LongType()), T.StructField("id", own_id), T.StructField("score", T.LongType())]
    best = segments.mapInArrow(rank, T.StructType(fields))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """For each row of ``queries`` the ``k`` documents with the highest score above 0 (all, if fewer).

    Words are runs of letters and digits (every non-ASCII character counts as a letter),
    A-Z lower-cased. A shared word adds ``w * ((1000000000 * tf) div (1000 * tf + 20 * m))``:
    ``tf`` is its number in the document, ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))`` falls
    with the number of documents ``df`` that have it out of all ``N`` with words, and
    ``m = 50 + (50 * n * N) div L`` grows with the document's ``n`` words, ``L`` being those
    of all documents. A query's repeated words count once.

    Returns ``query_id``, ``rank`` (int, from 1), ``id`` and ``score`` (long); equal scores
    are ranked by ascending id, a null id last. Ids may be of any type that sorts. Null and empty texts
    neither match nor count; a query without words, and empty tables, give no rows; repeated
    rows of either table are ranked each for itself. Texts are read whole; columns not named
    are ignored. The rows lie below ``spark.checkpoint.dir``.

    Queries are held in memory ``BLOCK_BYTES`` of text at a time, and each block reads the
    documents once.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/search-{uuid.uuid4().hex}"
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    queries = queries.select(F.col(f"`{query_id_col}`").alias("query_id"), F.col(f"`{query_text_col}`").alias("text")).where("text is not null")
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    in_block = F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks))
    query_id = queries.schema["query_id"]
    for block in range(blocks):
        own = queries.where(in_block == block).toArrow()
        words = split_words(own["text"], ALPHANUMERIC, lower=True)
        encoded = word_array(words).dictionary_encode()
        numbers, terms = encoded.indices.to_numpy(), encoded.dictionary
        items = [np.unique(numbers[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]

        _index(docs, terms).write.parquet(f"{folder}/index-{block}")
        segments = spark.read.parquet(f"{folder}/index-{block}")
        documents, total, having = _statistics(segments, len(terms))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in having], np.int64)
        ids = own.select(["query_id"]).append_column("item", pa.array(np.arange(len(own))))
        named = spark.createDataFrame(ids, T.StructType([query_id, T.StructField("item", T.LongType())]))
        found = _search(segments, items, weights, documents, total, k)
        found.join(named, "item").select("query_id", "rank", "id", "score").write.mode("append").parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")
