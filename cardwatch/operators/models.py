"""The four transformation models: staging, fraud features, fraud mart and the hourly report.

Each model is a function from DataFrame to DataFrame; publishing them as tables or views is the
job of :mod:`cardwatch.plans.warehouse`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import (
    HIGH_VELOCITY,
    amount_bucket,
    exact_mean,
    hour_bucket,
    money,
    rate_pct,
    risk_score,
)
from cardwatch.operators.velocity import hourly_position, weighted_positions
from cardwatch.schema import (
    BRONZE_COLUMNS,
    FRAUD_MART_COLUMNS,
    STAGING_COLUMNS,
    STAGING_NAMES,
    VELOCITY_ORDER_STAGED,
)


def stage_transactions(bronze: DataFrame) -> DataFrame:
    """Silver staging: rename and reorder the Bronze columns. No cast, filter or dedup."""
    by_target = {v: k for k, v in STAGING_NAMES.items()}
    return bronze.select(*[F.col(by_target[c]).alias(c) for c in STAGING_COLUMNS])


def with_hour_and_tier(staged: DataFrame) -> DataFrame:
    """Staged rows plus the elapsed hour and the spend tier."""
    return staged.withColumns(
        {
            "transaction_hour": hour_bucket("transaction_time_seconds"),
            "amount_bucket": amount_bucket("transaction_amount"),
        }
    )


def fraud_features(staged: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Silver features: staged columns, elapsed hour, spend tier and within-hour velocity.

    Velocity is the row's 1-based position in its hour ordered by time, amount, label, the 28
    components and load time, ascending, nulls last. One row out per row in.
    """
    # The tier is added after the position so that both branches of the position plan read the
    # same columns and share one range shuffle.
    positioned = hourly_position(
        staged.withColumn("transaction_hour", hour_bucket("transaction_time_seconds")),
        "transaction_hour",
        VELOCITY_ORDER_STAGED,
        out="velocity_1h",
        num_partitions=num_partitions,
    )
    return positioned.select(
        *STAGING_COLUMNS,
        "transaction_hour",
        amount_bucket("transaction_amount").alias("amount_bucket"),
        "velocity_1h",
    )


def fraud_mart(features: DataFrame) -> DataFrame:
    """Gold investigation fact table: hour, tier, velocity, label, seven components, risk score."""
    scored = features.withColumn("risk_score", risk_score("velocity_1h", "transaction_amount"))
    return scored.select(*FRAUD_MART_COLUMNS)


def report_measures(weight: Column | None = None) -> list[Column]:
    """The nine hourly measures over rows carrying ``risk_score``, ``is_fraud`` and
    ``transaction_amount``. With ``weight``, each row counts ``weight`` times (see
    :func:`cardwatch.operators.velocity.weighted_positions`)."""
    w = weight if weight is not None else F.lit(1)
    m = money("transaction_amount")
    label = F.col("is_fraud")
    score = F.col("risk_score")
    frauds = F.sum(label * w)
    labelled = F.sum(F.when(label.isNotNull(), w))
    volume = F.sum(m * w)
    priced = F.sum(F.when(m.isNotNull(), w))
    return [
        F.sum(w).cast("long").alias("total_transactions"),
        frauds.cast("long").alias("total_fraud_transactions"),
        rate_pct(frauds, labelled).alias("fraud_rate_pct"),
        exact_mean(volume, priced).alias("avg_transaction_amount"),
        volume.cast("decimal(38,2)").alias("total_transaction_volume"),
        F.coalesce(F.sum(F.when(label == 1, m * w).otherwise(0)), F.lit(0))
        .cast("decimal(38,2)")
        .alias("total_fraud_volume"),
        F.sum(F.when(score == "HIGH", w).otherwise(0)).cast("long").alias("high_risk_count"),
        F.sum(F.when(score == "MEDIUM", w).otherwise(0)).cast("long").alias("medium_risk_count"),
        F.sum(F.when(score == "LOW", w).otherwise(0)).cast("long").alias("low_risk_count"),
    ]


def reporting_mart(mart: DataFrame) -> DataFrame:
    """Gold hourly report from the fraud mart: one row per non-empty hour (null hour included)."""
    return mart.groupBy("transaction_hour").agg(*report_measures())


def scored_rows(staged: DataFrame, k: int = HIGH_VELOCITY, order: list[str] = VELOCITY_ORDER_STAGED[:3]) -> DataFrame:
    """Staged rows with hour, tier, ``risk_score`` and ``weight``, for aggregates over the score.

    By default, rows are ranked by time, amount and label only. Rows equal in these may swap places, which
    no aggregate of these columns shows, and the scan needs no other column. Aggregates that tell rows
    apart by others need the whole ``order``.

    Velocity is exact for the first ``k`` rows of each hour and null (meaning "above k") for the
    rest; ``risk_score`` is exact for every row when k >= 10. Aggregate with ``weight``: see
    :func:`cardwatch.operators.velocity.weighted_positions`.
    """
    if k < HIGH_VELOCITY:
        raise ValueError("the risk rule needs exact velocities up to 10")
    rows = weighted_positions(with_hour_and_tier(staged), "transaction_hour", order, k)
    capped = F.coalesce(F.col("velocity_1h"), F.lit(k + 1))
    return rows.withColumn("risk_score", risk_score(capped, "transaction_amount"))


def hourly_report(staged: DataFrame) -> DataFrame:
    """The hourly report straight from staged rows, equal to ``reporting_mart`` of the fraud mart
    but without the full per-hour sort: one scan aggregates, one scan finds each hour's head."""
    return scored_rows(staged).groupBy("transaction_hour").agg(*report_measures(F.col("weight")))


def hourly_report_by_load(staged: DataFrame) -> DataFrame:
    """The hourly report split by load time. Velocity counts all loads, so the parts add up to the report."""
    rows = scored_rows(staged, order=VELOCITY_ORDER_STAGED)
    return rows.groupBy("transaction_hour", "ingested_at").agg(*report_measures(F.col("weight"))).filter("total_transactions > 0")
