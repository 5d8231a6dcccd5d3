"""Ten-minute window counts of a Bronze stream, kept as streaming state.

The aggregation is a stateful streaming ``groupBy`` on the window start with no watermark: the
span of elapsed time is fixed, so the state holds one small row per window however many rows
arrive, and late rows still update their window. Each micro-batch writes the complete state to
the result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.columns import count_where, money
from cardwatch.sources.bronze import normalize_nan
from cardwatch.streaming.state import latest_version, write_version

WIDTH = 600


def window_counts(stream: DataFrame, width: int = WIDTH) -> DataFrame:
    rows = normalize_nan(stream).filter(F.col("Time").isNotNull())
    start = (F.floor(F.col("Time") / F.lit(width)) * F.lit(width)).cast("double")
    return rows.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        count_where(F.col("Class") == 1).alias("fraud_transactions"),
        F.sum(money("Amount")).alias("volume"),
    )


def start(stream: DataFrame, result_path: str, checkpoint: str, width: int = WIDTH, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "window_start",
            (F.col("window_start") + F.lit(float(width))).alias("window_end"),
            "transactions",
            "fraud_transactions",
            F.col("volume").cast("decimal(38,2)").alias("volume"),
        )
        write_version(out, result_path, batch_id)

    writer = (
        window_counts(stream, width)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def result(spark: SparkSession, result_path: str) -> DataFrame | None:
    """The window counts as of the last finished micro-batch."""
    return latest_version(spark, result_path)
