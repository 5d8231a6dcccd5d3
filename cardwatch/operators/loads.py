"""Load-level diagnostics on Bronze: repeated rows, redelivered rows, late rows and per-load summaries.

Loads are the distinct ``ingested_at`` values; there is one per daily run, so per-load tables are
small and are joined back by broadcast: a load's rows are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import count_where, nan_to_null
from cardwatch.schema import BRONZE_COLUMNS, REQUIRED_COLUMNS


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 32 columns (null = null, NaN = NaN) and their size."""
    return raw.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def redelivered_rows(raw: DataFrame) -> DataFrame:
    """Transactions (the 31 export columns) seen under two or more load times."""
    return (
        raw.groupBy(*REQUIRED_COLUMNS)
        .agg(
            F.count_distinct("ingested_at").alias("loads"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("loads") >= 2)
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows whose time is below the largest time of any strictly earlier load, with that
    ``watermark`` and ``lag_seconds``. Values are returned as loaded."""
    time = nan_to_null("Time")
    per_load = raw.groupBy("ingested_at").agg(F.max(time).alias("load_max"))
    earlier = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select(F.col("ingested_at").alias("_load"), F.max("load_max").over(earlier).alias("watermark"))
    joined = raw.join(F.broadcast(marks), raw["ingested_at"] == marks["_load"], "inner")
    late = joined.filter(time.isNotNull() & (time < F.col("watermark")))
    return late.select(*BRONZE_COLUMNS, "watermark", (F.col("watermark") - F.col("Time")).alias("lag_seconds"))


def load_batches_summary(raw: DataFrame) -> DataFrame:
    """Per load: rows, time range, frauds, missing amounts, bad labels and negative values."""
    time = nan_to_null("Time")
    amount = nan_to_null("Amount")
    return raw.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
        count_where(F.col("Class") == 1).alias("frauds"),
        count_where(amount.isNull()).alias("null_amounts"),
        count_where(~F.coalesce(F.col("Class").isin(0, 1), F.lit(False))).alias("bad_labels"),
        count_where((time < 0) | (amount < 0)).alias("negative_values"),
    )
