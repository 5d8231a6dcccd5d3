"""State tables of streaming jobs: each micro-batch writes a whole new version of its table.

Versions go round ``KEPT`` partitions, so the state does not grow with the number of batches. Writing
version n replaces version n - KEPT, never the one it is derived from, and a reader sees the previous
version until the new one is complete. A batch replayed after a restart writes the same version again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT = 3


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % KEPT)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version, or the newest of the batches ``before`` one; None if there is none yet."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None
    scope = versions if before is None else versions.filter(F.col("batch_id") < before)
    last = scope.agg(F.max("batch_id")).first()[0]
    return None if last is None else versions.filter(F.col("batch_id") == last).drop("batch_id", "slot")
