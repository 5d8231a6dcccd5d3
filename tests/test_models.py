"""Staging, features, fraud mart and hourly report on boundary rows, nulls and random ties."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators import models
from cardwatch.operators.velocity import hourly_position
from tests.rows import bronze_rows

# Boundary rows: (Time, Amount, Class) -> hour, tier, velocity, score.
BOUNDARIES = [
    ((0.0, 0.00, 0), 0, "micro", 1, "LOW"),
    ((10.0, 9.99, 0), 0, "micro", 2, "LOW"),
    ((20.0, 200.00, 0), 0, "medium", 3, "LOW"),
    ((30.0, 200.01, 1), 0, "medium", 4, "MEDIUM"),
    ((40.0, 10.00, 0), 0, "small", 5, "LOW"),
    ((40.0, 99.99, 0), 0, "small", 6, "MEDIUM"),
    ((50.0, 100.00, 0), 0, "medium", 7, "MEDIUM"),
    ((60.0, 999.99, 0), 0, "medium", 8, "MEDIUM"),
    ((70.0, 1.00, 0), 0, "micro", 9, "MEDIUM"),
    ((80.0, 1000.00, 0), 0, "large", 10, "MEDIUM"),
    ((90.0, 500.01, 1), 0, "medium", 11, "HIGH"),
    ((3599.0, 500.00, 0), 0, "medium", 12, "MEDIUM"),
    ((3600.0, 0.01, 0), 1, "micro", 1, "LOW"),
    ((3601.0, 0.06, 0), 1, "micro", 2, "LOW"),
    ((90000.0, 5000.00, 1), 25, "large", 1, "MEDIUM"),
]


def _mart(spark, triples):
    staged = models.stage_transactions(bronze_rows(spark, triples))
    return models.fraud_mart(models.fraud_features(staged))


def test_boundaries_hour_tier_velocity_score(spark):
    mart = _mart(spark, [b[0] for b in BOUNDARIES])
    got = {
        (r["transaction_time_seconds"], r["transaction_amount"]): (
            r["transaction_hour"],
            r["amount_bucket"],
            r["velocity_1h"],
            r["risk_score"],
        )
        for r in mart.collect()
    }
    for (t, a, _), hour, tier, vel, score in BOUNDARIES:
        assert got[(t, a)] == (hour, tier, vel, score), (t, a)


def test_boundary_report(spark):
    mart = _mart(spark, [b[0] for b in BOUNDARIES])
    rows = {r["transaction_hour"]: r for r in models.reporting_mart(mart).collect()}
    h0, h1, h25 = rows[0], rows[1], rows[25]
    assert (h0["total_transactions"], h0["total_fraud_transactions"]) == (12, 2)
    assert h0["fraud_rate_pct"] == Decimal("16.6667")
    assert h0["avg_transaction_amount"] == Decimal("301.75")
    assert h0["total_transaction_volume"] == Decimal("3620.99")
    assert h0["total_fraud_volume"] == Decimal("700.02")
    assert (h0["high_risk_count"], h0["medium_risk_count"], h0["low_risk_count"]) == (1, 7, 4)
    # The mean of 0.01 and 0.06 is exactly 0.035 and rounds half up.
    assert h1["avg_transaction_amount"] == Decimal("0.04")
    assert h1["fraud_rate_pct"] == Decimal("0.0000") and h1["total_fraud_volume"] == Decimal("0.00")
    assert h25["fraud_rate_pct"] == Decimal("100.0000")


NULL_ROWS = [
    (7200.0, None, 0),
    (7201.0, 5.00, None),
    (7202.0, 300.00, 1),
    (10800.0, None, None),
    (None, 5.00, 0),
]


def test_nulls_fall_through(spark):
    mart = _mart(spark, NULL_ROWS)
    got = sorted(
        ((r["transaction_hour"], r["amount_bucket"], r["velocity_1h"], r["risk_score"]) for r in mart.collect()),
        key=str,
    )
    assert got == sorted(
        [(2, "large", 1, "LOW"), (2, "micro", 2, "LOW"), (2, "medium", 3, "MEDIUM"), (3, "large", 1, "LOW"), (None, "micro", 1, "LOW")],
        key=str,
    )
    report = {r["transaction_hour"]: r for r in models.reporting_mart(mart).collect()}
    assert report[2]["fraud_rate_pct"] == Decimal("50.0000") and report[2]["avg_transaction_amount"] == Decimal("152.50")
    assert report[3]["total_fraud_transactions"] is None and report[3]["fraud_rate_pct"] is None
    assert report[3]["avg_transaction_amount"] is None and report[3]["total_fraud_volume"] == Decimal("0.00")
    assert report[None]["total_transactions"] == 1


def _random_triples(n, seed):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        # Few distinct times so that ties are common; some rows repeat exactly.
        t = rnd.choice([None, -5.0, *[float(rnd.randrange(0, 4 * 3600, 30)) for _ in range(3)]])
        a = rnd.choice([None, 0.0, 9.99, 150.0, 250.0, 600.0, 1200.0])
        c = rnd.choice([0, 0, 0, 1, None, 2])
        out.append((t, a, c))
    return out + out[:7]


def test_position_is_exactly_one_to_n_and_matches_a_plain_window(spark):
    from pyspark.sql import Window

    df = models.stage_transactions(bronze_rows(spark, _random_triples(400, 7))).withColumn(
        "transaction_hour", F.floor(F.col("transaction_time_seconds") / 3600).cast("int")
    )
    order = ["transaction_time_seconds", "transaction_amount", "is_fraud"]
    for parts in (1, 3, 16):
        got = hourly_position(df, "transaction_hour", order, "v", num_partitions=parts)
        w = Window.partitionBy("transaction_hour").orderBy(*[F.col(c).asc_nulls_last() for c in order])
        want = df.withColumn("v", F.row_number().over(w).cast("long"))
        cols = ["transaction_hour", *order, "v"]
        assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)
        per_hour = got.groupBy("transaction_hour").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count_distinct("v").alias("d"))
        for r in per_hour.collect():
            assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])


def test_report_without_sort_equals_report_from_mart(spark):
    for seed in (1, 2, 3):
        staged = models.stage_transactions(bronze_rows(spark, _random_triples(300, seed)))
        full = models.reporting_mart(models.fraud_mart(models.fraud_features(staged)))
        fast = models.hourly_report(staged)
        assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


def test_models_keep_row_count_and_risk_counts_add_up(spark):
    staged = models.stage_transactions(bronze_rows(spark, _random_triples(200, 11)))
    feats = models.fraud_features(staged)
    mart = models.fraud_mart(feats)
    assert staged.count() == feats.count() == mart.count() == 207
    totals = models.reporting_mart(mart).agg(
        F.sum("total_transactions"), F.sum(F.col("high_risk_count") + F.col("medium_risk_count") + F.col("low_risk_count"))
    ).first()
    assert totals[0] == totals[1] == 207


def test_high_risk_queue_without_sort_equals_queue_from_features(spark, tables_root):
    from cardwatch.plans import marts

    for folder in ("sf0.01", "odd"):
        tables_dir = f"{tables_root}/{folder}"
        a = sorted(tuple(r) for r in marts.high_risk_queue(spark, tables_dir).collect())
        b = sorted(tuple(r) for r in marts.high_risk_queue_from_features(spark, tables_dir).collect())
        assert a == b and len(a) > 0
