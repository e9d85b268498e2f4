"""Exact search for the vectors with the largest inner products.

Vectors are read in order of falling length and turned onto the corpus's principal axes,
where their first coordinates hold most of the product. The rest of a product is at most
the product of the lengths that remain (Cauchy-Schwarz), so most vectors are ruled out
after the first coordinates, and a whole block once its lengths are too small. Products
of those left are computed in whole numbers, so ties are exact.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import checkpoint_root

#: Queries answered in one pass over the vectors.
QUERY_BLOCK = 4096
_ROWS = 512
#: Below any product.
_NONE = -(1 << 62)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    n = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(n), width), np.int64)
    out[np.arange(width) < n[:, None]] = column.flatten().to_numpy()
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of the vectors by falling share of their squared length, from a summed product matrix."""

    def products(batches):
        for batch in batches:
            x = _matrix(batch["vector"], width).astype(float)
            yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "total": (x.T @ x).ravel()})

    rows = vectors.select("vector").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    square = np.zeros(width * width)
    for r in rows.collect():
        square[r.cell] = r.total
    return np.linalg.eigh(square.reshape(width, width))[1][:, ::-1]


class _Best:
    """The best products so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.queries, self.axes = ids, queries, axes
        self.head = max(1, queries.shape[1] // 4)
        turned = queries @ axes
        self.length = np.linalg.norm(turned, axis=1)
        self.first, self.rest = turned[:, : self.head], np.linalg.norm(turned[:, self.head :], axis=1)
        self.score, self.found = np.full((len(ids), k), _NONE), np.zeros((len(ids), k), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        least = self.score[:, -1].astype(float)
        turned = vectors @ self.axes
        # Bounds are in floating point; the slack is far above their rounding error.
        slack = 1e-6 * (1 + self.length * np.linalg.norm(turned, axis=1).max())
        if not (self.length * np.linalg.norm(turned, axis=1).max() + slack >= least).any():
            return
        bound = self.first @ turned[:, : self.head].T
        bound += np.outer(self.rest, np.linalg.norm(turned[:, self.head :], axis=1))
        q, v = np.nonzero((bound + slack[:, None] >= least[:, None]) & (self.ids[:, None] != ids))
        if not len(q):
            return
        score = np.concatenate([np.einsum("ij,ij->i", self.queries[a], vectors[b]) for a, b in _parts(q, v)])
        keep = score >= self.score[q, -1]
        q, v, score = q[keep], v[keep], score[keep]
        cuts = np.searchsorted(q, np.arange(len(self.ids) + 1))
        for i in np.unique(q):
            own = slice(cuts[i], cuts[i + 1])
            scores, found = np.append(self.score[i], score[own]), np.append(self.found[i], ids[v[own]])
            best = np.lexsort((found, -scores))[: self.score.shape[1]]
            self.score[i], self.found[i] = scores[best], found[best]


def _parts(q: np.ndarray, v: np.ndarray, size: int = 1 << 17):
    return ((q[i : i + size], v[i : i + size]) for i in range(0, len(q), size))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, or all if fewer.

    Both tables have ``id`` (long) and ``vector`` (array of long, without nulls; null vectors
    take no part, shorter ones count as ending in zeros). A query is not matched with rows of
    its own id, and repeated query ids are answered once. Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``; ties go to the smaller id.
    """
    vectors = vectors.where("id is not null and vector is not null").select("id", "vector")
    queries = queries.where("id is not null and vector is not null").select("id", "vector").dropDuplicates(["id"])
    width = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    queries = queries.withColumn("vector", F.slice("vector", 1, width))
    axes = principal_axes(vectors, width)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double"))
    by_length = vectors.sortWithinPartitions(length.desc())
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    spark = queries.sparkSession
    folder = f"{checkpoint_root(spark)}/top-products-{uuid.uuid4().hex}"
    spark.createDataFrame([], "query_id long, id long, score long").write.parquet(folder)
    if blocks > 1:
        by_length = by_length.checkpoint()
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        ids, wanted = asked["id"].to_numpy(), _matrix(asked["vector"], width)

        def search(batches, ids=ids, wanted=wanted):
            best = _Best(ids, wanted, axes, k)
            for batch in batches:
                own, x = batch["id"].to_numpy(), _matrix(batch["vector"], width)
                for i in range(0, len(own), _ROWS):
                    best.add(own[i : i + _ROWS], x[i : i + _ROWS])
            q, rank = np.nonzero(best.score > _NONE)
            yield pa.RecordBatch.from_pydict({"query_id": ids[q], "id": best.found[q, rank], "score": best.score[q, rank]})

        # Written at once, so that the next block's queries take the place of these in memory.
        by_length.mapInArrow(search, "query_id long, id long, score long").write.mode("append").parquet(folder)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
