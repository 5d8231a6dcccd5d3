"""Continuous ingestion of landed CSV deliveries into Bronze, exactly once across restarts.

Deliveries arrive as packages (their lines with the file metadata; an empty delivery is one row
without a line). Each micro-batch is merged by file name with
:func:`cardwatch.plans.loading.merge_deliveries`, whose result depends only on which deliveries
have been seen, not on batching or order, so a batch replayed after a restart changes nothing.
Rejected deliveries are recorded per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.plans.loading import merge_deliveries
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources import landed

FILE_COLUMNS = ["delivery_id", "file_name", "delivered_at", "n_bytes", "sha256"]


def ingest_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    files = batch.select(*FILE_COLUMNS).dropDuplicates(["delivery_id"])
    lines = batch.filter(F.col("line_no").isNotNull()).select("delivery_id", "line_no", "line")
    audit = merge_deliveries(warehouse, files, lines)
    rejected = landed.file_status(audit).filter(F.col("status") == "rejected")
    (
        rejected.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(f"{warehouse.root}/raw/rejected_deliveries")
    )


def start(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def step(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(warehouse, batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
