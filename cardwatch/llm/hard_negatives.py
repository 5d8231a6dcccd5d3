"""Hard negatives for contrastive training, found through summaries of vector segments.

A vector is cut into segments, and each segment's mean and deviation are stored. For one segment of two
vectors, the inner product is the product of the means times the length, give or take at most the
product of the deviations. Summed over the segments, that bounds the score. More and shorter segments
narrow the bounds for the rows still in question, and only the last ones are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

BLOCK = 4096
#: Segments of a vector at each step of refinement.
LEVELS = (2, 8, 24)
#: Scores are whole numbers: bounds this much wider hold whatever was rounded.
_SLACK = 0.5
_FIELDS = ("ids", "labels", "vectors", "ranges", "summaries")


def segment_summaries(vectors: np.ndarray) -> np.ndarray:
    """Means, each times the root of its segment's length, and deviations, of all levels side by side."""
    columns = []
    for n in LEVELS:
        parts = [vectors[:, part] for part in np.array_split(np.arange(vectors.shape[1]), n) if len(part)]
        columns += [[p.sum(1) / np.sqrt(p.shape[1]) for p in parts], [p.std(1) * np.sqrt(p.shape[1]) for p in parts]]
    return np.concatenate([np.array(c) for c in columns]).T


class Block(NamedTuple):
    """Rows of one vector length; `ranges` holds pairs of least and largest score that a row asks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    ranges: np.ndarray
    summaries: np.ndarray

    @classmethod
    def read(cls, packed: list[bytes]) -> Block:
        """A block as packed by `_blocks`; small whole numbers become floats, whose products are exact and faster."""
        n = len(packed[0]) // 8
        ids, labels, vectors, ranges = (np.frombuffer(c, np.int64) for c in packed[:4])
        vectors = vectors.reshape(n, -1)
        if vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2**50:
            vectors = vectors.astype(np.float64)
        return cls(ids, labels, vectors, ranges.reshape(n, -1, 2), np.frombuffer(packed[4]).reshape(n, -1))


def _products(table: np.ndarray, vector: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen rows' products with a vector; many rows are not copied out first."""
    return (table @ vector)[chosen] if 4 * len(chosen) > len(table) else table[chosen] @ vector


def wanted_scores(anchor: int, anchors: Block, rows: Block, chosen: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the `chosen` rows that can be among the k best in any of the anchor's ranges, with exact scores.

    `floors` holds, for each range, a score that rows must reach to matter.
    """
    ranges, summary, at = anchors.ranges[anchor], anchors.summaries[anchor], 0
    for level in LEVELS:
        n = min(level, rows.vectors.shape[1])
        middle, spread = (_products(rows.summaries[:, a : a + n], summary[a : a + n], chosen) for a in (at, at + n))
        at, spread = at + 2 * n, spread + _SLACK
        least, most, needed = middle - spread, middle + spread, np.zeros(len(chosen), bool)
        for (low, high), floor in zip(ranges, floors, strict=True):
            sure = least[(least >= low) & (most <= high)]
            if len(sure) >= k:
                floor = max(floor, np.partition(sure, -k)[-k])
            needed |= (most >= max(low, floor)) & (least <= high)
        chosen = chosen[needed]
    return chosen, _products(rows.vectors, anchors.vectors[anchor], chosen).astype(np.int64)


def _blocks(rows: DataFrame, side: str) -> DataFrame:
    names = [f"{side}_{field}" for field in _FIELDS]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            sizes = [batch.column(c).value_lengths().to_numpy() for c in ("vector", "ranges")]
            flat = [batch.column(c).flatten().to_numpy() for c in ("vector", "ranges")]
            ends = [np.cumsum(s) for s in sizes]
            shapes, kind = np.unique(np.stack(sizes, 1), axis=0, return_inverse=True)
            for i, shape in enumerate(shapes):
                same = np.flatnonzero(kind == i)
                for part in np.split(same, range(BLOCK, len(same), BLOCK)):
                    vectors, ranges = (f[(e[part] - n)[:, None] + np.arange(n)] for f, e, n in zip(flat, ends, shape))
                    columns = ids[part], labels[part], vectors, ranges, segment_summaries(vectors)
                    yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    columns = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", "ranges")
    return columns.mapInArrow(packed, ", ".join(f"{n} binary" for n in names))


def _best_in_ranges(anchors: DataFrame, n_blocks: int, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows in each of each anchor's ranges: anchor_id, place (of the range), vec_id, score, rank.

    Anchors and rows meet as blocks of thousands; a task passes on its k best for each range.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                asked, block = Block.read(pair[: len(_FIELDS)]), Block.read(pair[len(_FIELDS) :])
                if asked.vectors.shape[1] != block.vectors.shape[1]:
                    continue
                for i, (anchor, label) in enumerate(zip(asked.ids.tolist(), asked.labels.tolist(), strict=True)):
                    chosen = np.flatnonzero((block.ids != anchor) & ((block.labels == label) == same_label))
                    known = [found.get((anchor, place), nothing) for place in range(len(asked.ranges[i]))]
                    floors = np.array([s[-1] if len(s) == k else -np.inf for s, _ in known])
                    chosen, scores = wanted_scores(i, asked, block, chosen, floors, k)
                    for place, (low, high) in enumerate(asked.ranges[i]):
                        inside = (scores >= low) & (scores <= high)
                        all_scores = np.concatenate([known[place][0], scores[inside]])
                        ids = np.concatenate([known[place][1], block.ids[chosen[inside]]])
                        order = np.lexsort((ids, -all_scores))[:k]
                        found[anchor, place] = all_scores[order], ids[order]
        for (anchor, place), (scores, ids) in found.items():
            columns = np.full(len(ids), anchor), np.full(len(ids), place), ids, scores
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "vec_id", "score"])

    # Few full blocks of anchors, so that rows are read and compared in few tasks each.
    asked = _blocks(anchors.repartition(n_blocks), "anchor")
    pairs = asked.crossJoin(_blocks(rows, "row"))
    merged = pairs.mapInArrow(best, "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least_pct: int = 30, most_pct: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score in between.

    `vectors` has vec_id, label and an integer array `vector`; `is_anchor` is a condition on vec_id. Scores
    are inner products with the anchor; the higher comes first, then the smaller vec_id. An anchor's
    positives are the first other rows of its label. Negatives score from `least_pct` to `most_pct` percent
    of the positive's score, bounds included, so a positive with a negative score has none. Rows without
    vec_id, label or vector take no part; of rows that share a vec_id, the one with the largest label, then
    vector, counts. Vectors of different lengths are not compared.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    told = vectors.filter("vec_id is not null and label is not null and size(vector) > 0")
    rows = told.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = rows.withColumn("ranges", F.array().cast("array<long>"))
    anything = F.array(F.lit(-(1 << 62)), F.lit(1 << 62))
    anchors, n_blocks = rows.filter(is_anchor), 1 + vectors.filter(is_anchor).count() // BLOCK
    closest = _best_in_ranges(anchors.withColumn("ranges", anything), n_blocks, rows, positives, same_label=True).checkpoint()

    def bound(score: Column, pct: int, up: bool) -> Column:
        return F.ceil(score * pct / F.lit(100).cast("decimal(3,0)")) if up else F.floor(score * pct / F.lit(100).cast("decimal(3,0)"))

    ranges = F.flatten(F.transform("scores", lambda s: F.array(bound(s["score"], least_pct, True), bound(s["score"], most_pct, False))))
    asked = closest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    asked = asked.select(F.col("anchor_id").alias("vec_id"), ranges.cast("array<long>").alias("ranges"))
    found = _best_in_ranges(anchors.drop("ranges").join(asked, "vec_id"), n_blocks, rows, negatives, same_label=False)
    chosen = closest.select("anchor_id", F.col("rank") - 1, F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen.toDF("anchor_id", "place", "positive_id", "positive_score"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
