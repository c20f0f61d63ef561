"""Nearest neighbours by cosine through randomly rotated one-bit codes.

A vector of unit length is rotated at random and only the signs of its
coordinates are kept, with one correction: the inner product of the vector
and its code.  Codes and correction estimate the cosine to any query, with an
error that the dimension bounds.  Only vectors whose bound reaches the best
found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_PASS = 4096
QUERY_GROUP = 256
NEIGHBOURS = "query_id long, vec_id long, score double"


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def random_rotation(dimension: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


class Codes:
    """Packed signs of rotated unit vectors, and what corrects their estimates."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray, spread: float):
        dimension = vectors.shape[1]
        rotated = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation
        self.packed = np.packbits(rotated > 0, axis=1)
        self.fit = np.abs(rotated).sum(axis=1) / np.sqrt(dimension)
        self.error = spread * np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / np.sqrt(max(dimension - 1, 1))

    def estimate(self, tables: np.ndarray) -> np.ndarray:
        """Estimated cosine of each vector with each query of ``tables``."""
        total = np.zeros((len(self.packed), tables.shape[2]), dtype=np.float32)
        for place, table in enumerate(tables):
            total += table[self.packed[:, place]]
        return total / self.fit[:, None].astype(np.float32)


def byte_tables(queries: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """For each byte of a code and each value of it, its part of the inner product with each query."""
    dimension = queries.shape[1]
    rotated = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ rotation / np.sqrt(dimension)
    rotated = np.pad(rotated, ((0, 0), (0, -dimension % 8))).reshape(len(queries), -1, 8)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    return np.einsum("vb,qpb->pvq", signs, rotated).astype(np.float32)


class Best:
    """The k best candidates of each query so far; ties go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.query = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)
        self.worst = np.full(n_queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.append(self.query, query), np.append(self.ids, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.worst[query[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.query, self.ids, self.score = query[keep], ids[keep], score[keep]


def _search(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, tables: list[np.ndarray], spread: float) -> None:
    codes = Codes(vectors, rotation, spread)
    for group, table in enumerate(tables):
        first = group * QUERY_GROUP
        estimate = codes.estimate(table)
        estimate[ids[:, None] == query_ids[None, first : first + QUERY_GROUP]] = -np.inf
        low = estimate - codes.error[:, None]
        worst = best.worst[first : first + QUERY_GROUP]
        if len(ids) > best.k:
            worst = np.maximum(worst, -np.partition(-low, best.k - 1, axis=0)[best.k - 1])
        row, query = np.nonzero((estimate + codes.error[:, None] >= worst - 1e-6) & (estimate > -np.inf))
        for at in range(0, len(row), 1 << 17):
            r, q = row[at : at + (1 << 17)], query[at : at + (1 << 17)] + first
            best.add(q, ids[r], cosines(vectors[r], queries[q]))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, spread: float = 3.0, queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query vector.

    Both tables hold ``vec_id`` and ``embedding``.  Vectors that are NULL,
    empty, zero, or hold a NULL or a value that is not finite take no part.
    Vectors are compared with queries of their own dimension, and not with the
    query of their own id.  Returns query_id, rank (from 1), vec_id and score,
    the cosine in double precision; ties go to the smaller vec_id.

    ``spread`` scales the error bound in standard deviations.  Queries travel
    to the tasks in blocks of about ``queries_per_pass``, one pass over the
    vectors for each block.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(valid) for t in (vectors, queries))
    spark = vectors.sparkSession
    passes = max(1, -(-queries.count() // queries_per_pass))
    found = spark.createDataFrame([], NEIGHBOURS)
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toPandas()
        by_dimension = {d: (g["vec_id"].to_numpy(), np.stack(g["embedding"])) for d, g in block.groupby(block["embedding"].map(len))}
        shared = spark.sparkContext.broadcast(by_dimension)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            state = {}
            for dimension, (query_ids, points) in shared.value.items():
                rotation = random_rotation(dimension)
                tables = [byte_tables(points[i : i + QUERY_GROUP], rotation) for i in range(0, len(points), QUERY_GROUP)]
                state[dimension] = (Best(len(points), k), query_ids, points, rotation, tables)
            for batch in batches:
                lengths = batch["embedding"].map(len)
                for dimension, (best, query_ids, points, rotation, tables) in state.items():
                    if len(same := batch[lengths == dimension]):
                        _search(best, query_ids, points, same["vec_id"].to_numpy(), np.stack(same["embedding"]), rotation, tables, spread)
            for best, query_ids, *_ in state.values():
                yield pd.DataFrame({"query_id": query_ids[best.query], "vec_id": best.ids, "score": best.score})

        found = found.union(vectors.mapInPandas(search, NEIGHBOURS))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
