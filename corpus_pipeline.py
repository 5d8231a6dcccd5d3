"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns of
the documents table and, from the first stage on, a `row_id` of each row's own: a doc_id may be missing
or repeated. The last returns the packed pieces. `run` writes every stage's result as Parquet
and reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import exact_dedup, near_duplicates, packing, pseudonyms, quality
from cardwatch.llm.encoding import read_tokenizer
from cardwatch.llm.queries import HELD_OUT, PUBLIC_KEY, WORD_BPE, table
from cardwatch.llm.token_files import new_folder

ROW = "row_id"


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects, and numbers the rows."""
    model = quality.train(docs, table(spark, tables_dir, "labels"), ~F.expr(HELD_OUT))
    return docs.filter(quality.score("text", model) >= quality.CUT).withColumn(ROW, F.monotonically_increasing_id())


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group that is equal but for white space: the longest, then the smallest doc_id."""
    sized = docs.withColumn("shorter", -F.coalesce(F.length("text"), F.lit(0)))
    kept = exact_dedup.exact_copies(sized, also=("shorter", ROW)).filter("kept")
    # The digest's other form has a shuffle of its own, so that the join before it can split large groups.
    first = kept.groupBy(F.unhex("text_sha256")).agg(F.min(F.struct("shorter", ROW)).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row, the one with the smallest doc_id, of each group of near copies."""
    groups = near_duplicates.near_duplicates(docs, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the texts by pseudonyms."""
    replaced = pseudonyms.pseudonymize_documents(docs, PUBLIC_KEY).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack(docs, read_tokenizer(WORD_BPE), end_id=1)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("personal data", without_personal_data),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    folder, docs = new_folder(spark, "corpus"), table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
