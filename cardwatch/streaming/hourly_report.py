"""The hourly fraud report maintained from a stream of Bronze rows, late rows included.

Velocity ranks every row of an hour, and a late row can move the others, but the risk rule only
asks whether velocity exceeds 5 or 10. Every row from position 11 on scores as if its velocity
were "above 10": HIGH when its amount exceeds 500, MEDIUM otherwise. So the state per hour is

* additive sums over all rows seen, with that default score (rows, labels, labelled rows, money,
  priced rows, fraud money, default HIGH and MEDIUM counts): a late row is simply added;
* the hour's *head*, its 10 lowest rows in velocity order over all rows seen so far.

Each micro-batch adds its own per-hour sums and recomputes each head from the old head and the
batch's rows (a per-task group limit, then a small shuffle). The report is the sums plus the
head's correction: the exact scores of positions 1..10 replace their default scores. The work
per batch grows with the batch, not with the table, so a hot hour is never re-sorted.

State is written per batch id with dynamic partition overwrite, and each batch reads the state of
the latest earlier batch, so a batch replayed after a restart gives the same state once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.columns import (
    HIGH_AMOUNT,
    HIGH_VELOCITY,
    exact_mean,
    hour_bucket,
    money,
    rate_pct,
    risk_score,
)
from cardwatch.schema import BRONZE_COLUMNS, VELOCITY_ORDER_BRONZE
from cardwatch.sources.bronze import normalize_nan
from cardwatch.streaming.state import latest_version, write_version

H = "transaction_hour"
SUMS = ["n", "label_sum", "labelled", "money", "priced", "fraud_money", "high_default", "medium_default"]


class ReportState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.sums = f"{root}/report_sums"
        self.heads = f"{root}/report_heads"
        self.reports = f"{root}/report"

    def sums_before(self, batch_id: int) -> DataFrame | None:
        return latest_version(self.spark, self.sums, batch_id)

    def heads_before(self, batch_id: int) -> DataFrame | None:
        return latest_version(self.spark, self.heads, batch_id)

    def report(self) -> DataFrame | None:
        return latest_version(self.spark, self.reports)


def batch_sums(rows: DataFrame) -> DataFrame:
    """Per-hour additive sums of Bronze rows (NaN already null) under the default score."""
    m = money("Amount")
    label = F.col("Class")
    big = F.coalesce(F.col("Amount") > HIGH_AMOUNT, F.lit(False))
    return rows.groupBy(hour_bucket("Time").alias(H)).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(label).alias("label_sum"),
        F.count(label).alias("labelled"),
        F.sum(m).cast("decimal(38,2)").alias("money"),
        F.count(m).alias("priced"),
        F.sum(F.when(label == 1, m).otherwise(0)).cast("decimal(38,2)").alias("fraud_money"),
        F.count_if(big).alias("high_default"),
        F.count_if(~big).alias("medium_default"),
    )


def merge_sums(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    if previous is None:
        return batch
    both = previous.select(H, *SUMS).unionByName(batch.select(H, *SUMS))
    return both.groupBy(H).agg(
        *[F.sum(c).cast("decimal(38,2)" if "money" in c else "long").alias(c) for c in SUMS]
    )


def new_heads(previous: DataFrame | None, rows: DataFrame, size: int = HIGH_VELOCITY) -> DataFrame:
    """The ``size`` lowest rows of each hour over the old heads and the new rows, with positions."""
    candidates = rows.select(*BRONZE_COLUMNS)
    if previous is not None:
        candidates = candidates.unionByName(previous.select(*BRONZE_COLUMNS))
    order = [F.col(c).asc_nulls_last() for c in VELOCITY_ORDER_BRONZE]
    w = Window.partitionBy(H).orderBy(*order)
    ranked = candidates.withColumn(H, hour_bucket("Time")).withColumn("position", F.row_number().over(w))
    return ranked.filter(F.col("position") <= size)


def report_from(sums: DataFrame, heads: DataFrame) -> DataFrame:
    """The hourly report from the sums and the heads' score corrections."""
    big = F.coalesce(F.col("Amount") > HIGH_AMOUNT, F.lit(False))
    default = F.when(big, "HIGH").otherwise("MEDIUM")
    actual = risk_score(F.col("position"), F.col("Amount"))

    def delta(score: str):
        return F.count_if(actual == score) - F.count_if(default == score)

    fixes = heads.groupBy(F.col(H).alias("_h")).agg(
        delta("HIGH").alias("d_high"), delta("MEDIUM").alias("d_medium"), delta("LOW").alias("d_low")
    )
    joined = sums.join(fixes, sums[H].eqNullSafe(fixes["_h"]), "left")

    def fix(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.select(
        F.col(H).cast("int").alias(H),
        F.col("n").cast("long").alias("total_transactions"),
        F.col("label_sum").cast("long").alias("total_fraud_transactions"),
        rate_pct(F.col("label_sum"), F.col("labelled")).alias("fraud_rate_pct"),
        exact_mean(F.col("money"), F.col("priced")).alias("avg_transaction_amount"),
        F.col("money").cast("decimal(38,2)").alias("total_transaction_volume"),
        F.coalesce(F.col("fraud_money"), F.lit(0)).cast("decimal(38,2)").alias("total_fraud_volume"),
        (F.col("high_default") + fix("d_high")).cast("long").alias("high_risk_count"),
        (F.col("medium_default") + fix("d_medium")).cast("long").alias("medium_risk_count"),
        fix("d_low").cast("long").alias("low_risk_count"),
    )


def process_batch(state: ReportState, batch: DataFrame, batch_id: int) -> None:
    rows = normalize_nan(batch.select(*BRONZE_COLUMNS))
    sums = merge_sums(state.sums_before(batch_id), batch_sums(rows))
    write_version(sums, state.sums, batch_id)
    heads = new_heads(state.heads_before(batch_id), rows)
    write_version(heads.drop("position", H), state.heads, batch_id)
    stored_sums = state.sums_before(batch_id + 1)
    stored_heads = state.heads_before(batch_id + 1)
    write_version(report_from(stored_sums, new_heads(None, stored_heads)), state.reports, batch_id)


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the report under ``root``; with ``available_now`` it stops when caught up."""
    state = ReportState(stream.sparkSession, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        process_batch(state, batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def report(spark: SparkSession, root: str) -> DataFrame | None:
    return ReportState(spark, root).report()
