"""Joining on keys of which a few may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it has more than this part of all rows, and more than HOT_ROWS of them.
HOT_PART = 1000
HOT_ROWS = 1000
SALTS = 64


def hot_keys(counts: DataFrame, key: str, rows: str, total: int) -> DataFrame | None:
    """The hot keys of a table of ``total`` rows, from its number of ``rows`` per ``key``; None if there are none.

    They are gathered at once: there are fewer than :data:`HOT_PART`, whatever the size.
    """
    hot = counts.filter(F.col(rows) > max(total // HOT_PART, HOT_ROWS)).select(key)
    found = hot.collect()
    return counts.sparkSession.createDataFrame(found, hot.schema) if found else None


def spread_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """Inner join of ``left`` with ``right``, which has one row per ``key``.

    The rows of the ``hot`` keys (see :func:`hot_keys`) are dealt over :data:`SALTS` groups, and their row of
    ``right`` is copied into each.
    """
    if hot is None:
        return left.join(right, key)
    marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(SALTS))).otherwise(F.lit(0)).cast("int")
    copies = F.sequence(F.lit(0), F.when(F.col("_hot"), F.lit(SALTS - 1)).otherwise(F.lit(0)))
    dealt = left.join(marked, key, "left").withColumn("_salt", salt).drop("_hot")
    copied = right.join(marked, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return dealt.join(copied, [key, "_salt"]).drop("_salt")
