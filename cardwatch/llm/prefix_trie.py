"""The trie of conversation prefixes, from sorted conversations and range minima.

Sorted by their turns, the conversations that share a prefix stand together. Each one's number of
turns in common with the one before it tells where a prefix begins and ends: a sparse table of range
minima lets every prefix search its first and last member by itself. Sorted conversations are
handled in blocks of bounded size. A prefix whose members reach over a block's edge leaves one piece in
each block; only those few pieces are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

#: Bytes of the digest that stands for a turn's role and text.
TURN = 16
#: Most turns in a block, but for a single longer conversation.
BLOCK_TURNS = 1 << 18
SALTS = 32
NO_ENDS = hashlib.sha256().hexdigest()
_PIECES = (
    "key binary, conv_id long, depth long, parent_conv_id long, parent_key binary, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>"
)
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row for each conv_id of a table of turns (conv_id, turn, role, text), with its ordered `turns`.

    Of each turn only a digest of role and text and the text's length in code points are kept. A null
    role or text counts as empty. Turns are ordered by number, null first; equal numbers by role, then
    by digest. Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", role.alias("role"), F.unhex(F.substring(told, 1, 2 * TURN)).alias("digest"), F.length(text).alias("n_chars"))
    ordered = rows.filter("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["n_chars"])).alias("turns"))


def common_turns(left: bytes, right: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n = min(len(left), len(right)) // TURN
    differ = (np.frombuffer(left, np.int64, 2 * n) != np.frombuffer(right, np.int64, 2 * n)).reshape(n, 2).any(1)
    return int(differ.argmax()) if differ.any() else n


class RangeMinima:
    """Sparse table: the least of any run of values from two overlapping runs of a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def least(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of each non-empty run [first, end)."""
        level = np.frexp(end - first)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for j in np.unique(level):
            at = level == j
            out[at] = np.minimum(self.levels[j][first[at]], self.levels[j][end[at] - (1 << j)])
        return out

    def first_member(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row that shares `depth` turns with `row`; values are turns shared with the row before."""
        first = row.copy()
        for j in reversed(range(len(self.levels))):
            further = first >= 1 << j
            further[further] = self.levels[j][first[further] - (1 << j) + 1] >= depth[further]
            first[further] -= 1 << j
        return first

    def end_of_members(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The row after the last one that shares `depth` turns with `row`."""
        end = row + 1
        for j in reversed(range(len(self.levels))):
            further = end + (1 << j) <= len(self.levels[0])
            further[further] = self.levels[j][end[further]] >= depth[further]
            end[further] += 1 << j
        return end


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of a path's prefixes of 0 to `depth` turns."""
    running, keys = hashlib.sha256(), []
    for at in range(depth + 1):
        keys.append(running.digest()[:TURN])
        running.update(path[at * TURN : (at + 1) * TURN])
    return keys


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class Block(NamedTuple):
    """Consecutive conversations in sorted order: ids, turn digests one after another, lengths of turns."""

    ids: np.ndarray
    paths: list[bytes]
    chars: np.ndarray

    def nodes(self, before: int, after: int) -> pa.RecordBatch:
        """One row for each distinct prefix in the block.

        `before` and `after` are the turns shared by the first row with the row before the block and by
        the last row with the row after it; -1 where there is none.
        """
        n, size = len(self.ids), np.array([len(p) // TURN for p in self.paths], np.int64)
        starts, total = _sums(size)[:-1], int(size.sum())
        digests = np.frombuffer(b"".join(self.paths), np.int64).reshape(total, 2)
        conv = np.repeat(np.arange(n), size)
        at = np.arange(total) - starts[conv]
        same = (conv > 0) & (at < size[conv - 1])
        same[same] = (digests[same] == digests[(starts[conv - 1] + at)[same]]).all(1)
        shared = size.copy()
        np.minimum.at(shared, conv[~same], at[~same])
        shared[0] = -1
        minima, ids = RangeMinima(shared), RangeMinima(self.ids)

        # A conversation's prefixes longer than what it shares with the one before it are new.
        new = size - shared
        offsets = _sums(new)[:-1]
        row = np.repeat(np.arange(n), new)
        depth = np.arange(len(row)) - offsets[row] + shared[row] + 1
        end = minima.end_of_members(row, depth)
        holder = minima.first_member(row, depth - 1)
        parent = np.where(depth > 0, offsets[holder] + depth - shared[holder] - 2, -1)
        least = ids.least(row, end)

        told = shared.copy()
        told[0] = before
        begun = (row > 0) | (depth > before)  # the prefix has no member before this block
        children = np.bincount(parent[begun & (parent >= 0)], minlength=len(row))
        leaf = np.append(told[1:], after) < size
        leaves = _sums(leaf)
        text = _sums(self.chars)
        reused = text[starts + np.maximum(told, 0)] - text[starts]
        above = text[starts[row] + np.maximum(depth - 1, 0)] - text[starts[row]]
        sums = _sums(reused)
        saved = sums[end] - sums[row + 1] - (end - row - 1) * above + np.where(begun, 0, reused[row] - above)

        copy = np.append(np.diff(size) == 0, False) & (np.append(shared[1:], -1) == size)
        stop = np.where(copy, n, np.arange(n) + 1)
        stop = np.minimum.accumulate(stop[::-1])[::-1]
        is_open = ~begun | ((end == n) & (depth <= after))
        keys: list[bytes | None] = [None] * len(row)
        first_keys, last_keys = _prefix_keys(self.paths[0], before), _prefix_keys(self.paths[-1], after)
        for i in np.flatnonzero(is_open).tolist():
            keys[i] = (last_keys if begun[i] else first_keys)[depth[i]]
        ends: list[np.ndarray | None] = [None] * len(row)
        digest: list[str | None] = [None if k else NO_ENDS for k in keys]
        for i in np.flatnonzero(depth == size[row]).tolist():
            here = self.ids[row[i] : stop[row[i]]]
            if is_open[i]:
                ends[i] = here
            else:
                digest[i] = hashlib.sha256(",".join(map(str, here.tolist())).encode()).hexdigest()
        inner = (parent >= 0) & ~is_open[parent]
        columns = [
            pa.array(keys, pa.binary()),
            pa.array(least),
            pa.array(depth),
            pa.array(least[parent], mask=~inner),
            pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
            *(pa.array(c.astype(np.int64)) for c in (end - row, children, leaves[end] - leaves[row], saved)),
            pa.array(digest, pa.string()),
            pa.array(ends, pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PIECES.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        turns = np.cumsum(batch.column("chars").value_lengths().to_numpy())
        start = 0
        while start < len(turns):
            room = BLOCK_TURNS + (turns[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(turns, room, "right")))
            part = batch.slice(start, end - start)
            yield Block(part.column("conv_id").to_numpy(), part.column("path").to_pylist(), part.column("chars").flatten().to_numpy())
            start = end


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ids joined by commas; rows come sorted, so a key is never held whole."""
    names, last, running = ["key", "ends_sha256"], None, None
    for batch in batches:
        keys, ids, out = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            part = ",".join(map(str, ids[a:b])).encode()
            if running is not None and keys[a] == last:
                running.update(b"," + part)
                continue
            if running is not None:
                out.append((last, running.hexdigest()))
            last, running = keys[a], hashlib.sha256(part)
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.binary()), pa.array([o[1] for o in out], pa.string())], names)
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([running.hexdigest()])], names)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the conversations, the empty one (depth 0) included.

    `conversations` has conv_id and `turns` as :func:`conversation_turns` gives them; it may hold
    conversations without turns. Rows that share a conv_id are members of their own. An empty table has
    no prefixes.

    Columns: conv_id, the smallest member; depth; parent_conv_id, the smallest member of the prefix
    without its last turn; n_convs, members; n_children, prefixes with one more turn; n_leaves,
    longest prefixes among those that begin with this one, itself included; saved_tokens, code points
    that need not be read again when the turns from this depth on are read once for all members;
    ends_sha256, of the comma-joined ascending conv_ids of the members that end here.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    digits = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    chars = F.transform("turns", lambda t: t["n_chars"].cast("long"))
    flat = conversations.select("conv_id", F.unhex(digits).alias("path"), chars.alias("chars"))
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every later step must see the same rows in the same tasks, so the sorted rows are stored once.
    spread = flat.repartitionByRange(n_parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ordered = spread.withColumn("part", F.spark_partition_id()).checkpoint()

    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([-1 if a is None else common_turns(a, b) for a, b in pairs], pa.int64())

    # One number for each task: the turns that its first row shares with the last one before it.
    tasks = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    tasks = tasks.withColumn("previous", F.lag("last").over(Window.orderBy("part")))
    edges = tasks.select("part", F.arrow_udf(shared, "long")("previous", "first").alias("shared")).orderBy("part").collect()
    before = {e.part: e.shared for e in edges}
    after = {e.part: later.shared for e, later in zip(edges, edges[1:])}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, ahead = None, None, -1

        def read() -> Iterator[pa.RecordBatch]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch.column("part")[0].as_py()
                    yield batch

        for block in _blocks(read()):
            if held is None:
                ahead = before[part]
            else:
                between = common_turns(held.paths[-1], block.paths[0])
                yield held.nodes(ahead, between)
                ahead = between
            held = block
        if held is not None:
            yield held.nodes(ahead, after.get(part, -1))

    found = ordered.mapInArrow(pieces, _PIECES).checkpoint()
    open_pieces = found.filter("key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = open_pieces.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *sums
    )
    ends = open_pieces.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
    merged = merged.join(ends.mapInArrow(_ends_digests, "key binary, ends_sha256 string"), "key", "left")
    merged = merged.fillna(NO_ENDS, ["ends_sha256"]).withColumn("parent_conv_id", F.lit(None).cast("long"))
    # One prefix may be the parent of very many: its children are spread over the salts.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"), salts)
    columns = [*_NODE, "parent_key"]
    nodes = found.filter("key is null").select(columns).union(merged.select(columns))
    nodes = nodes.withColumn("salt", F.pmod(F.hash("conv_id"), F.lit(SALTS))).join(parents, ["parent_key", "salt"], "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(_NODE)
