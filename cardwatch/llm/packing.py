"""Packs documents into training sequences by best-fit decreasing.

Best-fit decreasing looks at lengths only, and there are no more lengths than tokens in a sequence.
So the whole corpus is packed as one: Spark counts pieces by length, the plan is made from those few
counts, and each piece finds its place in the plan by its rank among the pieces of its length. The
plan handles all pieces of a length and all bins with equal room together.
"""

from __future__ import annotations

import zlib
from collections import Counter, deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encode_rows
from cardwatch.session import ensure_checkpoint_dir


class RoomTree:
    """Segment tree over the free room of open bins; finds the least room that still fits."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)

    def mark(self, room: int, is_open: bool) -> None:
        """Says whether any open bin has exactly this much room."""
        node = room + self._leaves
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least room of an open bin that is `size` or more, or None."""
        node = size + self._leaves
        while not self._open[node]:
            while node % 2:  # a right child: what is larger lies beyond its parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts so many pieces of each length.

    Each row covers consecutive ranks of one length: length, first rank, first bin, pieces for each
    bin, and the first one's offset within the bin.
    """
    tree = RoomTree(capacity)
    bins: dict[int, deque[tuple[int, int]]] = {}  # by room: first bin and number of bins
    runs, opened = [], 0

    def leave(room: int, first: int, n: int) -> None:
        bins.setdefault(room, deque()).append((first, n))
        tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, n = opened, -(-(total - rank) // (capacity // length))
                opened += n
            else:
                first, n = bins[room].popleft()
                if not bins[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(n, (total - rank) // each)
            runs.append((length, rank, first, each, capacity - room))
            rank += full * each
            if full:
                leave(room - full // full * each * length, first, full)
            if full < n and rank < total:  # the last pieces of this length share one more bin
                leave(room - (total - rank) * length, first + full, 1)
                rank, full = total, full + 1
            if full < n:
                leave(room, first + full, n - full)
    return np.array(runs, np.int64).reshape(-1, 5)


def cut(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of each document's ids: doc_id, piece, start, length, ids_crc32.

    Only documents of more than `capacity` ids are cut. `part` and `rank` number the pieces of one
    length within a task.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for rows, (ids, offsets) in encode_rows(batches, tokenizer_json, end_id, text):
            data, out = memoryview(ids.astype("<u4").tobytes()), []
            for doc, a, b in zip(rows.column(doc_id).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                for piece, start in enumerate(range(a, b, capacity)):
                    end = min(b, start + capacity)
                    out.append((doc, piece, start - a, end - start, zlib.crc32(data[4 * start : 4 * end]), part, seen[end - start]))
                    seen[end - start] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int32() if c.endswith(" int") else pa.int64() for c in schema.split(", ")]
    return docs.select(doc_id, text).mapInArrow(pieces, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Packs every document into sequences of at most `capacity` ids: one row for each piece.

    A document is the ids of its text (null: none) and `end_id`, so no piece is empty. Repeated rows
    and rows without a doc_id are packed like any other; an empty table gives no rows.
    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut(docs, tokenizer_json, end_id, capacity, doc_id, text).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan(histogram, capacity)
    keys = runs[:, 0] * -(1 << 40) + runs[:, 1]  # ascending: longest first, then by rank

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = length.to_numpy(), rank.to_numpy()
        _, begin, first, each, offset = runs[np.searchsorted(keys, size * -(1 << 40) + rank, "right") - 1].T
        nth = rank - begin
        columns = first + nth // each, offset + nth % each * size
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
