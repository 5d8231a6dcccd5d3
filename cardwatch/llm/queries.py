"""Jobs over a folder of corpus tables; each takes (spark, tables_dir) and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    bpe,
    exact_dedup,
    line_rules,
    near_duplicates,
    packing,
    pivot_search,
    pseudonyms,
    quality,
    token_files,
    warc,
)
from cardwatch.llm.encoding import read_tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
#: For corpora whose pseudonyms need not stay secret; others pass a key of their own.
PUBLIC_KEY = b"pseudonyms of a published corpus"
#: A quarter of the documents, by the checksum of the doc_id, is never learned from.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), read_tokenizer(WORD_BPE), end_id=1)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as binary token files and lists the documents read back from them."""
    path = token_files.new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, read_tokenizer(BYTE_BPE), end_id=0)
    return token_files.read_token_files(spark, path)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = read_tokenizer(BYTE_BPE)
    encoded = table(spark, tables_dir, "documents").select("doc_id", bpe.encode_column("text", tokenizer).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of documents that are equal but for white space."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the web pages as compressed archives and lists the records read back from them."""
    path = token_files.new_folder(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = pivot_search.integer_vectors(table(spark, tables_dir, "embeddings"), scale=1024)
    return pivot_search.top_products(vectors, "vec_id % 100 = 0")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a classifier trained on the labels not held out."""
    docs = table(spark, tables_dir, "documents")
    model = quality.train(docs, table(spark, tables_dir, "labels"), ~F.expr(HELD_OUT))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with their personal data and secrets replaced by pseudonyms."""
    return pseudonyms.pseudonymize_documents(table(spark, tables_dir, "documents"), PUBLIC_KEY)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the word and line rules find in each document, and whether it stays."""
    return line_rules.line_rules(table(spark, tables_dir, "documents")).drop("cleaned_text")
