"""Binary token files: one array of ids, with document borders and numbers in Elias-Fano form.

A file holds consecutive documents in ascending order of doc_id. Borders and doc_ids are ascending
sequences; Elias-Fano coding stores each in about two bits a document more than the logarithm of its
mean gap, and still reads any single entry without decoding the rest.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encode_rows
from cardwatch.session import ensure_checkpoint_dir

MAGIC = b"TOKENS01"
#: Partition, file within it, documents, those without doc_id, ids, bytes for each id, least doc_id.
HEADER = struct.Struct("<8sIIQQQQq")
_SEQUENCE = struct.Struct("<QQQ")
#: Ends every file; a reader sees at once whether one was cut short.
FOOTER = "SNEKOT10"
IDS_PER_FILE = 8_000_000
_SAMPLE = 256


class EliasFano:
    """A non-descending sequence of numbers from 0 on.

    Each number's low bits stand in a packed array. Its high part is written in unary: one bit set
    for each number, at position high + index. Select counts the bits of 64-bit words, from a
    directory entry for every 256th number on.
    """

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray) -> None:
        self.n, self.width, self.low, self.high = n, width, low, high
        counts = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        self._before = counts - np.bitwise_count(high)
        self._sample = np.searchsorted(counts, np.arange(0, n, _SAMPLE), "right")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encodes the numbers."""
        values = values.astype(np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8), bitorder="little")
        at = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        unary = np.zeros(-(-(int(at[-1]) + 1) // 64) * 64 if n else 0, np.uint8)
        unary[at] = 1
        return cls(n, width, low, np.packbits(unary, bitorder="little").view("<u8"))

    def to_bytes(self) -> bytes:
        """The sequence as stored in a file."""
        return _SEQUENCE.pack(self.n, self.width, len(self.high)) + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The sequence stored at a position, and where it ends."""
        n, width, words = _SEQUENCE.unpack_from(data, at)
        at += _SEQUENCE.size
        high = np.frombuffer(data, "<u8", words, at)
        low = np.frombuffer(data, np.uint8, -(-n * width // 8), at + 8 * words)
        return cls(n, width, low, high), at + 8 * words + len(low)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        word = int(self._sample[i // _SAMPLE])
        while word + 1 < len(self.high) and self._before[word + 1] <= i:
            word += 1
        rest = int(self.high[word])
        for _ in range(i - int(self._before[word])):
            rest &= rest - 1
        high = 64 * word + (rest & -rest).bit_length() - 1 - i
        first, last = i * self.width // 8, -(-(i + 1) * self.width // 8)
        low = int.from_bytes(self.low[first:last].tobytes(), "little") >> (i * self.width % 8)
        return high << self.width | low & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        """All numbers."""
        at = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little"))
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        low = bits.astype(np.int64) @ (np.int64(1) << np.arange(self.width, dtype=np.int64))
        return ((at - np.arange(self.n)) << self.width) + low


class TokenFile:
    """An opened token file: `ids`, and the borders and doc_ids of its documents."""

    def __init__(self, content: bytes) -> None:
        data = memoryview(content)
        magic, self.part, self.number, self.n, self.unnamed, n_ids, width, self._least = HEADER.unpack_from(data)
        if magic != MAGIC or bytes(data[-len(FOOTER) :]) != FOOTER.encode():
            raise ValueError("not a whole token file")
        self.ends, at = EliasFano.read(data, HEADER.size)
        self._names, at = EliasFano.read(data, at)
        if at + n_ids * width + len(FOOTER) != len(data):
            raise ValueError("the token file's length does not fit its header")
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, at)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        """The doc_id of every document; those without one come first."""
        return [None] * self.unnamed + (self._names.values() + self._least).tolist()


def to_file(part: int, number: int, doc_ids: list[int | None], ids: np.ndarray, ends: np.ndarray, width: int) -> bytes:
    """The content of a token file without its footer; doc_ids ascend, nulls first."""
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    head = HEADER.pack(MAGIC, part, number, len(doc_ids), len(doc_ids) - len(named), len(ids), width, least)
    return b"".join(
        [head, EliasFano.of(ends).to_bytes(), EliasFano.of(named - least).to_bytes(), ids.astype(f"<u{width}").tobytes()]
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    largest_id: int = 0xFFFF,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Writes the ids of every text (null: none), each closed by `end_id`, in ascending doc_id order.

    Ids up to 65535 take two bytes, larger ones four. Rows without a doc_id come first; repeated
    rows are all kept. Spark's text writer puts down the bytes, one file for each row of the plan,
    so files appear only when their task is committed.
    """
    width = 2 if max(largest_id, end_id) <= 0xFFFF else 4

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def content() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            return pa.RecordBatch.from_pydict({"content": [to_file(part, number, names, np.concatenate(ids), ends, width)]})

        for rows, found in encode_rows(batches, tokenizer_json, end_id, text):
            names += rows.column(doc_id).to_pylist()
            ids.append(found.ids)
            sizes.append(np.diff(found.offsets))
            if sum(map(len, ids)) >= IDS_PER_FILE:
                yield content()
                names, ids, sizes, number = [], [], [], number + 1
        if names:
            yield content()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(doc_id, text).repartitionByRange(n, doc_id).sortWithinPartitions(doc_id)
    data = ordered.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
    data.write.option("lineSep", FOOTER).option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; the checksum is over its ids as little-endian
    32-bit numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                ends = file.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                data = memoryview(file.ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [[file.part] * file.n, [file.number] * file.n, file.doc_ids(), starts, ends - starts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "file", "doc_id", "within", "n_tokens", "ids_crc32"]
    found = spark.read.format("binaryFile").load(path).select("content")
    ensure_checkpoint_dir(spark)
    rows = found.mapInArrow(documents, ", ".join(f"{n} long" for n in names)).checkpoint()
    totals = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    first = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    in_part = F.sum("n").over(Window.partitionBy("part").orderBy("file")) - F.col("n")
    bases = totals.withColumn("base", in_part).join(first, "part").select("part", "file", F.expr("first + base").alias("base"))
    joined = rows.join(bases, ["part", "file"])
    return joined.select("doc_id", F.expr("base + within").alias("start"), "n_tokens", "ids_crc32")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own, in the storage that all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid4().hex}"
