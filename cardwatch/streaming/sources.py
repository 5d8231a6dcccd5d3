"""Streaming sources: Bronze rows and landed deliveries arriving as files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schema import BRONZE_SCHEMA, KEYED_SCHEMA

# A delivery package: one row per line of one delivery, with the delivery's file metadata.
DELIVERY_LINE_SCHEMA = (
    "delivery_id bigint, file_name string, delivered_at timestamp_ntz, n_bytes bigint, sha256 string, "
    "line_no int, line string"
)


def bronze_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Bronze rows from Parquet files added to ``folder``, oldest file first."""
    return (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def keyed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Transactions with card and merchant ids from Parquet files added to ``folder``."""
    return spark.readStream.schema(KEYED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def delivery_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Delivery packages (lines with their file metadata) added to ``folder`` as Parquet files."""
    return (
        spark.readStream.schema(DELIVERY_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
