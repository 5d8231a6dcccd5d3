"""Finds the documents in flat token files that have no index.

Such a file is one array of ids; an end-of-document id closes each document. Files are read in blocks
of a fixed size, in any order and by any task. A block reports where it has end ids. A prefix scan over
the blocks of a file then tells each one how many documents and which end id came before it, which
joins the documents that cross a border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir

BLOCK_IDS = 4_000_000


def end_positions(ids: np.ndarray, end_id: int, first: int = 0) -> np.ndarray:
    """Where the end id stands, as positions in the file of a block that begins at `first`."""
    return np.flatnonzero(ids == end_id) + first


def _blocks(spark: SparkSession, path: str, end_id: int, id_bytes: int, block_ids: int) -> DataFrame:
    """file, block, size in ids, and the positions of its end ids."""
    schema = "file string, block long, size long, ends array<long>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            for file, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                with store.open_input_file(name) as source:
                    size = min(block_ids * id_bytes, source.size() - block * block_ids * id_bytes)
                    if size % id_bytes:
                        raise ValueError(f"{file} ends within an id")
                    ids = np.frombuffer(source.read_at(size, block * block_ids * id_bytes), f"<u{id_bytes}")
                row = [file], [block], [len(ids)], [end_positions(ids, end_id, block * block_ids)]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], ["file", "block", "size", "ends"])

    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").filter("length > 0")
    last = F.floor((F.col("length") - 1) / (block_ids * id_bytes))
    blocks = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(n, "file", "block").mapInArrow(scan, schema)


def token_counts(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """A row for each document: file, document (from 0, within the file), start, n_tokens, closed.

    `n_tokens` does not count the end id. Ids after a file's last end id are one more document, which
    is not closed. Empty files have no documents. The files' storage must be one that pyarrow opens.
    """
    ensure_checkpoint_dir(spark)
    blocks = _blocks(spark, path, end_id, id_bytes, block_ids).checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = found.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
    )
    documents = blocks.join(carried, ["file", "block"]).select("file", "earlier", "previous", "ends", F.posexplode("ends").alias("i", "end"))
    start = 1 + F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1))
    closed = documents.select("file", (F.col("earlier") + F.col("i")).alias("document"), start.alias("start"), "end", F.lit(True).alias("closed"))
    files = blocks.groupBy("file").agg(
        F.sum(F.size("ends")).alias("document"),
        (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"),
        F.sum("size").alias("end"),
        F.lit(False).alias("closed"),
    )
    every = closed.union(files.filter("start < end"))
    return every.select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "closed")
