"""Documents dealt into chunks of a few megabytes, and corpus-wide lookups for them.

Counting something over all documents and using the counts on each document is,
done row by row, a shuffle of every word with its document. Here a task first
reduces a whole chunk of documents to its distinct codes. Codes are sent to the
*slice* of the code range they fall in, packed into one binary value per chunk and
slice; a slice adds up what all chunks sent and answers each chunk in the same order.
So a word, passage or text that fills a third of the corpus costs one code a chunk,
no task holds more than one slice or a few chunks, and both numbers grow with the corpus.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
SLICE_BYTES = 16 << 20


class Layout(NamedTuple):
    """How many chunks and slices a corpus needs, and shuffle partitions for them."""

    chunks: int
    slices: int
    partitions: int


def plan_layout(docs: DataFrame, text: str) -> Layout:
    """Sizes from the total length of the texts."""
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    slices = math.ceil((total + 1) / SLICE_BYTES)
    return Layout(math.ceil((total + 1) / CHUNK_BYTES), slices, max(slices, 1))


def deal(docs: DataFrame, layout: Layout, id_col: str, text_col: str, **more) -> DataFrame:
    """``chunk``, ``id``, ``text`` and the columns of ``more``, dealt out by chunk.

    Copies of a text with ids of their own go to different chunks.
    """
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    return docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(layout.chunks)).alias("chunk"),
        key.alias("id"),
        text.alias("text"),
        *(c.alias(name) for name, c in more.items()),
    ).repartition(layout.partitions, "chunk")


def slice_cuts(codes: np.ndarray, slices: int) -> np.ndarray:
    """Where each slice's codes begin and end in sorted 64-bit codes."""
    edges = [(k << 64) // slices for k in range(1, slices)]
    return np.concatenate([[0], np.searchsorted(codes, np.array(edges, np.uint64)), [len(codes)]]).astype(int)


def arrays(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """The arrays packed in a binary column."""
    return [np.frombuffer(x.as_buffer(), dtype) if x.is_valid else np.zeros(0, dtype) for x in column]
