"""HIGH-risk alerts from a stream of Bronze rows.

A row is HIGH when its velocity (position in its hour) exceeds 10 and its amount exceeds 500.
Rows only ever join an hour, so a row's velocity can only grow: once HIGH, always HIGH. Hence
the only state needed is each hour's *head*, its 10 lowest rows in velocity order (at most 10
rows per hour). Per micro-batch:

* candidates = the batch's rows plus the current heads;
* the new head of each hour = candidates at positions 1..10 (a per-task group limit, then a small
  shuffle);
* every candidate outside the new head with an amount above 500 is alerted now: new rows that
  land beyond position 10, and old head rows pushed out by earlier-timed late rows.

Alerts and heads are written per batch id with dynamic partition overwrite, and each batch reads
the heads of the latest earlier batch, so replaying a batch after a restart gives the same alerts
once. Over the whole stream the alerts are exactly the HIGH rows of the fraud mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.columns import HIGH_AMOUNT, HIGH_VELOCITY, hour_bucket
from cardwatch.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, VELOCITY_ORDER_BRONZE
from cardwatch.sources.bronze import normalize_nan
from cardwatch.streaming.state import latest_version, write_version

ALERT_SCHEMA = T.StructType(
    [T.StructField("transaction_hour", T.IntegerType()), *BRONZE_SCHEMA.fields, T.StructField("batch_id", T.LongType())]
)


class AlertTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.heads = f"{root.rstrip('/')}/risk_heads"
        self.alerts = f"{root.rstrip('/')}/risk_alerts"

    def heads_before(self, batch_id: int) -> DataFrame | None:
        heads = latest_version(self.spark, self.heads, batch_id)
        return None if heads is None else heads.select(*BRONZE_COLUMNS)

    def alert_rows(self) -> DataFrame:
        """Every alert so far; no rows if none was raised."""
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts)


def process_batch(tables: AlertTables, batch: DataFrame, batch_id: int, head_size: int = HIGH_VELOCITY) -> None:
    rows = normalize_nan(batch.select(*BRONZE_COLUMNS))
    previous = tables.heads_before(batch_id)
    candidates = rows if previous is None else rows.unionByName(previous)
    hour = hour_bucket("Time")
    order = [F.col(c).asc_nulls_last() for c in VELOCITY_ORDER_BRONZE]
    ranked = candidates.withColumn("transaction_hour", hour).withColumn(
        "position", F.row_number().over(Window.partitionBy("transaction_hour").orderBy(*order))
    )
    head = ranked.filter(F.col("position") <= head_size).select(*BRONZE_COLUMNS)
    alerts = ranked.filter((F.col("position") > head_size) & (F.col("Amount") > HIGH_AMOUNT)).select(
        "transaction_hour", *BRONZE_COLUMNS, F.lit(batch_id).alias("batch_id")
    )
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(tables.alerts)
    write_version(head, tables.heads, batch_id)


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    tables = AlertTables(stream.sparkSession, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        process_batch(tables, batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
