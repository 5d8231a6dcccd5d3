"""Exact deduplication with DataFrame operations only, safe for texts with very many copies.

Copies are combined three times: within each task, then by (digest, salt), then over the salts. A
task passes on one row for each of its distinct texts, so a text that makes up a third of the corpus
reaches the shuffles as one row per task, spread over the salts. Every grouping has the whole
content among its keys: texts count as copies because they are equal, not because digests are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What doesn't count when texts are compared: the space and the controls from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SALTS = 16
#: Beyond the doc_ids, which count down from the first.
_STEP, _PLACES = Decimal(10**20), Decimal(2**63)


def _standing(doc_id: str, text: str) -> Column:
    """One number that is largest for the row that stays: more code points first, then smaller doc_id.

    Its last twenty digits hold the doc_id, or 0 for null. A number, unlike a struct, lets Spark
    combine rows in a hash table.
    """
    size = F.coalesce(F.length(text), F.lit(0)).cast("decimal(10,0)")
    place = F.coalesce(F.lit(_PLACES) - F.col(doc_id).cast("decimal(19,0)"), F.lit(Decimal(0)))
    return (size * F.lit(_STEP) + place).cast("decimal(38,0)")


def exact_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = SALTS, also: tuple[str, ...] = ()
) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256, and the columns `also` of `docs`.

    Texts are copies if they are equal without white space; null counts as empty. Of a group, the
    longest original stays, then the smallest doc_id. Rows that repeat the doc_id of the one that
    stays are all marked kept; a group of rows without doc_id has no keep_id, and all are kept.
    """
    content = F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    rows = docs.select(F.col(doc_id).alias("doc_id"), content.alias("content"), _standing(doc_id, text).alias("best"), *also)
    rows = rows.withColumn("digest", F.sha2("content", 256))
    local = rows.withColumn("salt", F.spark_partition_id() % salts)
    salted = local.groupBy("digest", "salt", "content").agg(F.max("best").alias("best"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    place = F.col("best") % F.lit(_STEP)
    keep = F.when(place > 0, (F.lit(_PLACES) - place).cast("long"))
    winners = groups.select("digest", keep.alias("keep_id"), F.col("n").alias("group_size"))
    return rows.select("doc_id", "digest", *also).join(winners, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        *also,
    )
