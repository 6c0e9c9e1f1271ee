"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Every vector gets one long hash string per tree: the signs of random projections. A tree is the
sorted array of these strings. A query descends to the rows with the longest common prefix and
then goes up one bit at a time in all trees together until enough candidates share its prefix.
Candidates are scored by their exact inner product.

Inner products are not angles, so vectors get one more component that brings all of them to the
length of the longest; queries have 0 there. Then the largest product is the smallest angle.

The table is searched in blocks of rows, each with a forest of its own, and queries in blocks too.
A query is compared with a fixed share of every block, so large tables are searched as thoroughly as
small ones and a query's work grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import stage_table

NEIGHBOURS = 20
TREES, HASH_BITS = 12, 32
#: Rows that a query is compared with at least, before those met in several trees are counted once.
CANDIDATES = 60_000
#: Share of the rows that each tree supplies at least.
TREE_SHARE = 0.1
QUERY_BLOCK, ROW_BLOCK = 20_000, 20_000

_FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of rows with an id and a finite vector that is not zero."""
    x = F.col("embedding").cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    good = F.coalesce(F.forall(x, finite) & F.exists(x, lambda v: v != 0), F.lit(False))
    return vectors.where(F.col("vec_id").isNotNull() & good).select("vec_id", x.alias("embedding"))


def _hashes(points: np.ndarray) -> np.ndarray:
    """One hash string of ``HASH_BITS`` bits per tree and row, as numbers."""
    planes = np.random.default_rng(0).standard_normal((points.shape[1], TREES * HASH_BITS))
    bits = (points @ planes > 0).reshape(len(points), TREES, HASH_BITS)
    return (bits @ (1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64))).T


class Forest:
    """Sorted hash strings of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        hashes = _hashes(np.column_stack([vectors, rest]))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share its longest prefixes, ``wanted`` over all trees."""
        hashes = _hashes(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((TREES, len(queries)), np.int64)
        high = np.full_like(low, len(self.ids))
        open_ = np.ones(len(queries), bool)
        for rest in range(HASH_BITS):
            prefix = hashes >> rest << rest
            a = np.stack([np.searchsorted(s, p) for s, p in zip(self.sorted, prefix)])
            b = np.stack([np.searchsorted(s, p + (1 << rest)) for s, p in zip(self.sorted, prefix)])
            enough = open_ & ((b - a).sum(axis=0) >= wanted)
            low[:, enough], high[:, enough] = a[:, enough], b[:, enough]
            open_ &= ~enough
            if not open_.any():
                break
        for q in range(len(queries)):
            met = np.zeros(len(self.ids), bool)
            for tree in range(TREES):
                met[self.order[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(met)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, wanted: int) -> pd.DataFrame:
        """The ``k`` best candidates of each query other than itself; ties go to smaller ids."""
        found = []
        for query_id, query, rows in zip(ids, queries, self.candidates(queries, wanted)):
            rows = rows[self.ids[rows] != query_id]
            scores = self.vectors[rows] @ query
            if len(rows) > k:
                least = np.partition(scores, len(rows) - k)[len(rows) - k]
                rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": self.ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query is no neighbour of its own id. Rows with a
    null, zero or non-finite vector, or without an id, take no part, nor do vectors whose length
    differs from the queries'. Repeated rows count once. Output: ``query_id, rank, vec_id, score``.
    Queries reach the tasks in blocks of ``QUERY_BLOCK``, so no more than a block is held at once.
    """
    spark = vectors.sparkSession
    rows = stage_table(usable_vectors(vectors).distinct().repartition("vec_id"), "vectors")
    asked = usable_vectors(queries).distinct()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    candidates = max(candidates, math.ceil(TREE_SHARE * TREES * total))
    n_asked = asked.count()
    blocks = -(-n_asked // QUERY_BLOCK)
    found = spark.createDataFrame([], _FOUND)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        for size, same in part.groupby(part["embedding"].map(len)):
            sent = spark.sparkContext.broadcast((same["vec_id"].to_numpy(), np.stack(same["embedding"].to_numpy())))

            def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
                held: list[pd.DataFrame] = []

                def answer() -> pd.DataFrame:
                    rows = pd.concat(held)
                    forest = Forest(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()), longest)
                    return forest.search(*sent.value, k, -(-candidates * len(rows) // total))

                for batch in batches:
                    held.append(batch)
                    if sum(map(len, held)) >= ROW_BLOCK:
                        yield answer()
                        held.clear()
                if sum(map(len, held)):
                    yield answer()

            found = found.union(rows.where(F.size("embedding") == size).mapInPandas(search, _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
