"""Exact Jaccard join of documents on word shingles, by parity sketches.

A sketch has a number of words that depends on the size band of the set. Each shingle flips the bits
of its hash in one of them (XOR), so equal parts of two sets leave equal words, and the number of
words that differ never exceeds the symmetric difference. Sets that are similar enough differ in at
most D shingles: by the pigeonhole principle, among any D + 1 words of one sketch, taken in a common
order, there is one that both have. The rarest words are taken, so passages that many documents
share bring nobody together.

The steps:

1. Documents with equal sets are one from here on.
2. Most documents have so many shingles of their own that they can't be similar to any other; they
   are sorted out by counting how many documents have each of their shingles.
3. The rest are joined on their rarest sketch words into families.
4. Within a family, documents are compared: first their sketches, then the sets. Large families are
   compared in pairs of blocks, so no task holds more than two blocks.

Only links that join two components are kept, so a family of copies gives a tree, not all its pairs.
Comparing grows with the square of the distinct versions within one family, and with nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.segments import mixed
from cardwatch.llm.shingles import shingle_hashes, utf8_parts
from cardwatch.operators.components import connected_components
from cardwatch.session import ensure_checkpoint_dir

#: Shingles of the corpus for each bucket that entries are dealt to; about a third of them become entries.
BUCKET_SHINGLES = 4_000_000
#: Texts are hashed in groups of about so many bytes.
BATCH_BYTES = 4_000_000
#: Families with more shingles than this are compared in blocks of about so many.
BLOCK_SHINGLES = 1_000_000
#: The order of a sketch is its band's upper size times four, so that few shingles share a word.
_LEAST_WORDS = 4096
_ENTRIES = "bucket int, hashes binary, docs binary, sizes binary"


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = utf8_parts(texts)
    cuts = np.searchsorted(offsets, np.arange(0, offsets[-1] + 1, BATCH_BYTES))
    for a, b in zip(np.unique(cuts), [*np.unique(cuts)[1:], len(texts)], strict=True):
        part = data[offsets[a] : offsets[b]]
        yield from enumerate(shingle_hashes(part, offsets[a : b + 1] - offsets[a], width), a)


def _table(columns: dict[str, list | np.ndarray], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.table([pa.array(columns[n], kinds[k]) for n, k in fields], [n for n, _ in fields])


def may_lack(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """At most so many of a set's elements are missing from a similar one."""
    return size * (100 - percent) // 100


def may_differ(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The largest symmetric difference between a set and a similar one, of any size."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


def set_table(texts: DataFrame, width: int) -> DataFrame:
    """doc_id, size and key of each shingle set; sets of no shingle have no key."""
    schema = "doc_id long, size long, key binary"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key = zip(*((len(x), _key(x)) for _, x in _sets(batch.column(1), width)), strict=True) if len(batch) else ((), ())
            yield from _table({"doc_id": batch.column(0), "size": size, "key": key}, schema).to_batches()

    return texts.mapInArrow(rows, schema)


def _key(x: np.ndarray) -> bytes | None:
    return blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None


def _deal(hashes: np.ndarray, docs: np.ndarray, sizes: np.ndarray, buckets: int, by: np.ndarray | None = None) -> pa.Table:
    """Rows that carry the entries (hash, document, size of its set) of one bucket each."""
    bucket = ((hashes if by is None else mixed(by.astype(np.uint64))) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = np.split(order, cuts) if len(order) else []
    columns = {"hashes": hashes.astype(np.uint64), "docs": docs.astype(np.int64), "sizes": sizes.astype(np.int32)}
    packed = {name: [values[p].tobytes() for p in parts] for name, values in columns.items()}
    return _table({"bucket": [int(bucket[p[0]]) for p in parts], **packed}, _ENTRIES)


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of all rows, sorted by hash and document."""
    kinds = {"hashes": np.uint64, "docs": np.int64, "sizes": np.int32}
    hashes, docs, sizes = (np.frombuffer(b"".join(rows.column(n).to_pylist()), k) for n, k in kinds.items())
    order = np.lexsort((docs, hashes))
    return hashes[order], docs[order], sizes[order]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _candidates(docs: DataFrame, sets: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """doc_id of the documents without too many shingles of their own.

    Each document sends its smallest hashes, more than a similar set may lack; if too many of them
    are its own, it can't be similar to any other.
    """

    def tried(size: int) -> int:
        return min(size, may_lack(size, percent) * 7 // 5 + 3)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Of equal sets in a batch, the first document speaks for all.
            first: dict[bytes, tuple[int, np.ndarray]] = {}
            names = batch.column(0).to_pylist()
            for i, x in _sets(batch.column(1), width):
                key = _key(x)
                if key and names[i] is not None and (key not in first or names[i] < first[key][0]):
                    first[key] = names[i], x[: tried(len(x))].copy()
            if not first:
                continue
            found = [x for _, x in first.values()]
            count = [len(x) for x in found]
            hashes, docs = np.concatenate(found), np.repeat([n for n, _ in first.values()], count)
            owner = np.repeat(np.frombuffer(b"".join(k[:4] for k in first), np.int32), count)
            # A shingle that several sets of the batch have is common: they know, and one row tells others.
            order = np.argsort(hashes, kind="stable")
            runs = _runs(hashes[order])
            length = np.diff(np.append(runs, len(order)))
            common = np.zeros(len(order), bool)
            common[order] = np.repeat(length > 1, length)
            told = order[runs[length > 1]]
            known, n = np.unique(docs[common], return_counts=True)
            alone = ~common
            yield from _deal(hashes[alone], docs[alone], owner[alone], buckets).to_batches()
            # Rows without documents tell of common shingles.
            common_rows = _deal(hashes[told], docs[told], owner[told], buckets)
            yield from common_rows.set_column(2, "docs", pa.nulls(len(common_rows), pa.binary())).to_batches()
            counts = {"hashes": [n.astype(np.uint64).tobytes()], "docs": [known.astype(np.int64).tobytes()]}
            yield from _table({"bucket": [-1 - int(known[0]) % buckets] if len(known) else [-1], "sizes": [b""], **counts}, _ENTRIES).to_batches()

    def shared(rows: pa.Table) -> pa.Table:
        """How many of each document's shingles others have, dealt by document."""
        if rows.column("bucket")[0].as_py() < 0:
            docs = np.frombuffer(b"".join(rows.column("docs").to_pylist()), np.int64)
            n = np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint64)
        else:
            telling = rows.column("docs").is_null()
            told = np.frombuffer(b"".join(rows.filter(telling).column("hashes").to_pylist()), np.uint64)
            hashes, docs, owner = _entries(rows.filter(pc.invert(telling)))
            runs = _runs(hashes)
            several = np.minimum.reduceat(owner, runs) != np.maximum.reduceat(owner, runs)
            several |= np.isin(hashes[runs], told)
            docs, n = np.unique(docs[np.repeat(several, np.diff(np.append(runs, len(hashes))))], return_counts=True)
        return _deal(n, docs, np.zeros(len(docs)), buckets, by=docs)

    def total(rows: pa.Table) -> pa.Table:
        n, docs, _ = _entries(rows)
        found, place = np.unique(docs, return_inverse=True)
        return _table({"doc_id": found, "shared": np.bincount(place, n).astype(np.int64)}, "doc_id long, shared long")

    counts = docs.mapInArrow(deal, _ENTRIES)
    counts = counts.groupBy("bucket").applyInArrow(shared, _ENTRIES)
    counts = counts.groupBy("bucket").applyInArrow(total, "doc_id long, shared long")
    lack = F.floor(F.col("size") * (100 - percent) / 100)
    own = F.least("size", F.floor(lack * 7 / 5) + 3) - F.col("shared")
    return sets.join(counts, "doc_id").filter(own <= lack).select("doc_id").distinct()


def sketch_words(x: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The nonempty words of a set's sketch as keys, and the band of each.

    Bands grow by a factor of four. Similar sets may lie in neighbouring bands: a set near the upper
    end of its band has a sketch in the next one, too.
    """
    band = max(3, -(-len(x).bit_length() // 2))
    keys, bands = [], []
    for b in (band, band + 1) if 100 * len(x) >= percent * 4**band else (band,):
        order = max(_LEAST_WORDS, 4 * 4**b)
        place = x >> np.uint64(64 - order.bit_length() + 1)
        runs = _runs(place)
        keys.append(mixed(np.bitwise_xor.reduceat(x, runs) + np.uint64(b)))
        bands.append(np.full(len(runs), b))
    return np.concatenate(keys), np.concatenate(bands)


def _families(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Edges (a, b) between documents that have one of their rarest sketch words in common."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            found = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            for a in range(0, len(found), 1000):
                words = [sketch_words(x, percent) for x in found[a : a + 1000]]
                n = [len(k) for k, _ in words]
                # A set's band tells its two sketches apart where they are put together again.
                sizes = np.repeat([len(x) for x in found[a : a + 1000]], n) * 32 + np.concatenate([b for _, b in words])
                yield from _deal(np.concatenate([k for k, _ in words]), np.repeat(docs[a : a + 1000], n), sizes, buckets).to_batches()

    def count(rows: pa.Table) -> pa.Table:
        """Puts the number of documents that have a word into its highest bits; deals by document."""
        hashes, docs, sizes = _entries(rows)
        runs = _runs(hashes)
        length = np.diff(np.append(runs, len(hashes)))
        rarity = np.repeat(np.minimum(length, 2**20 - 1), length).astype(np.uint64)
        return _deal(rarity << np.uint64(44) | hashes >> np.uint64(20), docs, sizes, buckets, by=docs)

    def rarest(rows: pa.Table) -> pa.Table:
        """Keeps as many of a sketch's rarest words as may differ, and one; those of one document are no use."""
        hashes, docs, sizes = _entries(rows)
        order = np.lexsort((hashes, sizes, docs))
        hashes, docs, sizes = hashes[order], docs[order], sizes[order]
        runs = _runs(docs, sizes)
        place = np.arange(len(docs)) - np.repeat(runs, np.diff(np.append(runs, len(docs))))
        kept = (place <= may_differ(sizes // 32, percent)) & (hashes >> np.uint64(44) > 1)
        return _deal(hashes[kept], docs[kept], sizes[kept], buckets)

    def stars(rows: pa.Table) -> pa.Table:
        hashes, docs, _ = _entries(rows)
        runs = _runs(hashes)
        lead = np.repeat(docs[runs], np.diff(np.append(runs, len(docs))))
        edges = np.unique(np.column_stack([lead, docs])[lead != docs], axis=0)
        return _deal(edges[:, 1], edges[:, 0], np.zeros(len(edges)), buckets, by=edges[:, 0])

    def edges(rows: pa.Table) -> pa.Table:
        """An edge that many words gave becomes one row."""
        b, a, _ = _entries(rows)
        runs = _runs(a, b)
        return _table({"a": a[runs], "b": b[runs].astype(np.int64)}, "a long, b long")

    dealt = sets.select("doc_id", "shingles").mapInArrow(deal, _ENTRIES)
    for step in (count, rarest, stars):
        dealt = dealt.groupBy("bucket").applyInArrow(step, _ENTRIES)
    return dealt.groupBy("bucket").applyInArrow(edges, "a long, b long")


def similar_pairs(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as many as join them into components and no more.

    Two sets are similar if 100 * intersection >= percent * union.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    names, sets = names[order], [sets[i] for i in order]
    sizes = np.array([len(x) for x in sets])
    bits = 64 << max(2, int(sizes.max()).bit_length() - 4)
    sketches = np.zeros((len(sets), bits // 8), np.uint8)
    for i, x in enumerate(sets):
        sketches[i] = np.packbits(np.bincount((x % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)
    sketches = sketches.view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        other = np.arange(i + 1, end)
        other = other[group[other] != group[i]]
        apart = np.bitwise_count(sketches[other] ^ sketches[i]).sum(1)
        most = (sizes[other] + sizes[i]) * (100 - percent) // (100 + percent)
        for j in other[apart <= most].tolist():
            if group[j] != group[i]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((int(names[i]), int(names[j])))
                    group[group == group[j]] = group[i]
    return links


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar documents of a family."""
    members = sets.join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    paired = placed.withColumn("other", F.explode(others)).select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles"
    )

    def compare(rows: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        links = np.array(similar_pairs(rows.column("doc_id").to_numpy(), found, percent), np.int64).reshape(-1, 2)
        return _table({"a": links[:, 0], "b": links[:, 1]}, "a long, b long")

    return paired.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For every row: doc_id, n_shingles, component_id.

    Documents are linked if 100 * intersection >= percent * union of their sets of `width`-word
    shingles, A-Z in lower case. The component is the smallest doc_id reachable by links. A text of
    fewer words is one shingle; a text without words, or null, is linked with nothing. Rows that
    share a doc_id are one document for the links; a row without doc_id has no component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = set_table(texts, width).checkpoint()
    # A bucket is held in one task, so their number grows with the shingles.
    entries = sets.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // BUCKET_SHINGLES)
    copies = sets.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    # Read back from storage, both sides of the join are shuffled for it, and Spark splits large groups.
    copies = copies.filter("n > 1").drop("n").checkpoint()
    sets = sets.join(copies, "key", "left").select("doc_id", "size", "key", F.coalesce("first", "doc_id").alias("first"))
    distinct_sets = sets.filter("size > 0 AND doc_id = first")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, x in _sets(batch.column(1), width)]
            columns = {"doc_id": batch.column(0), "size": [len(x) for x in found], "shingles": [x.tobytes() for x in found]}
            yield from _table(columns, "doc_id long, size long, shingles binary").to_batches()

    alike = texts.join(_candidates(texts, distinct_sets, width, percent, buckets), "doc_id")
    shingles = alike.mapInArrow(shingled, "doc_id long, size long, shingles binary").checkpoint()
    families = connected_components(_families(shingles, percent, buckets))
    components = connected_components(_links(shingles, families, percent))
    joined = sets.join(components.withColumnRenamed("node", "first"), "first", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
