"""Exact top-k inner products with a table of distances to pivots.

By the triangle inequality, |d(q, p) - d(x, p)| for any pivot p is at most d(q, x). The largest of
these over many pivots bounds the distance from below, hence the inner product from above. A query
evaluates candidates from the highest bound down and stops once no bound reaches its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
BLOCK = 4096
#: Scores are integers: a bound this much below a score cannot reach it, whatever was rounded.
_SLACK = 0.5
_FIRST_STEP = 64
_BLOCK_SCHEMA = "{0}_ids binary, {0}_vectors binary, {0}_pivots binary"


class Block(NamedTuple):
    """Vectors with their ids, squared lengths and distances to the pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    pivots: np.ndarray

    @classmethod
    def read(cls, ids: bytes, vectors: bytes, pivots: bytes) -> Block:
        """A block as packed by `_blocks`."""
        names = np.frombuffer(ids, np.int64)
        rows = np.frombuffer(vectors, np.int64).reshape(len(names), -1)
        return cls(names, rows, (rows * rows).sum(1), np.frombuffer(pivots, np.float64).reshape(len(names), -1))


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot; pivots of another length tell nothing."""
    squares = [((vectors - p) ** 2).sum(1) if len(p) == vectors.shape[1] else np.zeros(len(vectors)) for p in pivots]
    return np.sqrt(np.array(squares, np.float64).reshape(len(pivots), len(vectors))).T


def search(queries: Block, block: Block, k: int, best: dict[int, tuple[np.ndarray, np.ndarray]]) -> int:
    """Updates each query's best scores and ids with a block; returns how many products it computed."""
    computed = 0
    for query, vector, square, pivots in zip(*queries, strict=True):
        scores, ids = best.get(int(query), (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        nearest = np.abs(block.pivots - pivots).max(1, initial=0.0)
        bounds = (square + block.squares - nearest**2) / 2 + _SLACK
        bounds[block.ids == query] = -np.inf
        if len(scores) == k:
            chosen = np.flatnonzero(bounds >= scores[-1])
        else:
            chosen = np.flatnonzero(bounds > -np.inf)
        chosen = chosen[np.argsort(-bounds[chosen], kind="stable")]
        at, step = 0, _FIRST_STEP
        while at < len(chosen) and (len(scores) < k or bounds[chosen[at]] >= scores[-1]):
            part = chosen[at : at + step]
            at, step, computed = at + step, step * 2, computed + len(part)
            scores = np.concatenate([scores, block.vectors[part] @ vector])
            ids = np.concatenate([ids, block.ids[part]])
            order = np.lexsort((ids, -scores))
            if len(set(ids[order[:k]].tolist())) < min(k, len(order)):  # repeated rows take one rank
                order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
            scores, ids = scores[order[:k]], ids[order[:k]]
        best[int(query)] = scores, ids
    return computed


def integer_vectors(
    rows: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding", also: tuple[str, ...] = ()
) -> DataFrame:
    """vec_id, floor(scale * x) of each component as `vector`, and the columns `also`.

    Rows with a null or non-finite value are left out.
    """
    whole = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(~whole)
    integers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col(vec_id).alias("vec_id"), integers.alias("vector"), *also)


def _blocks(rows: DataFrame, pivots: np.ndarray | list[np.ndarray], side: str) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            flat, ends = batch.column(1).flatten().to_numpy(), np.cumsum(lengths)
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                for chosen in np.split(same, range(BLOCK, len(same), BLOCK)):
                    vectors = flat[(ends[chosen] - length)[:, None] + np.arange(length)]
                    columns = ids[chosen], vectors, pivot_distances(vectors, pivots)
                    yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    schema = _BLOCK_SCHEMA.format(side)
    names = [c.split()[0] for c in schema.split(", ")]
    return rows.mapInArrow(packed, schema)


def top_products(vectors: DataFrame, is_query: str, k: int = 10, n_pivots: int = PIVOTS) -> DataFrame:
    """The k rows with the highest inner product for each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and an integer array `vector`; `is_query` is a condition on vec_id. A row is
    no candidate for its own vec_id; equal scores go to the smaller vec_id. Rows that share a vec_id
    take one rank, with their highest score. Vectors of different lengths are not compared. Queries and candidates meet as blocks of thousands of rows; the number
    of pairs of blocks grows with queries times rows, as an exact search over all rows must.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    pivots = [np.array(r.vector, np.int64) for r in chosen]
    queries = _blocks(vectors.filter(is_query).distinct(), pivots, "query")
    candidates = _blocks(vectors, pivots, "row")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                left, right = Block.read(*row[:3]), Block.read(*row[3:])
                if left.vectors.shape[1] == right.vectors.shape[1]:
                    search(left, right, k, found)
        for query, (scores, ids) in found.items():
            columns = [np.full(len(ids), query), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    merged = queries.crossJoin(candidates).mapInArrow(best, "query_id long, vec_id long, score long")
    merged = merged.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
