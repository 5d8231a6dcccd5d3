"""Checks on rows built to fail them, and the fraud-rate guard at its rounding edge."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import quality, reports
from cardwatch.operators.models import stage_transactions
from tests.rows import bronze_rows

FAILING = [(0.0, 1.0, 0), (-1.0, 1.0, 0), (2.0, -0.01, 1), (3.0, None, 0), (4.0, 1.0, 2), (5.0, 1.0, None), (None, 0.0, 2)]


def test_raw_suite_counts_each_failure(spark):
    res = {(r["check_name"], r["column_name"]): r for r in quality.raw_suite(bronze_rows(spark, FAILING)).collect()}
    assert len(res) == 35
    assert res[("row_count_between", None)]["observed"] == 7 and not res[("row_count_between", None)]["success"]
    for c in ("Time", "Amount", "Class"):
        assert res[("not_null", c)]["observed"] == 1
    assert res[("accepted_values", "Class")]["observed"] == 2
    assert res[("values_between", "Amount")]["observed"] == 1
    assert res[("values_between", "Time")]["observed"] == 1
    assert sum(1 for r in res.values() if not r["success"]) == 7
    assert not quality.suite_passed(quality.raw_suite(bronze_rows(spark, FAILING)))


def test_raw_suite_passes_clean_rows_with_bounds_that_fit(spark):
    clean = bronze_rows(spark, [(0.0, 1.0, 0), (1.0, 2.0, 1)])
    assert quality.suite_passed(quality.raw_suite(clean, min_rows=1, max_rows=10))


def test_raw_suite_is_one_scan(spark):
    plan = quality.raw_suite(bronze_rows(spark, FAILING))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("Scan parquet") <= 1


def test_distinct_bad_values_and_unique(spark):
    df = bronze_rows(spark, FAILING)
    checks = [
        quality.Check("accepted_values", "Class", values=("0", "1"), distinct=True),
        quality.Check("unique", "Class"),
    ]
    rows = {r["check_name"]: r for r in quality.evaluate(df, checks, "t").collect()}
    assert rows["accepted_values"]["observed"] == 1
    assert rows["unique"]["observed"] == 2


def test_null_profile_reports_only_columns_with_nulls(spark):
    got = {r["column_name"]: r["null_count"] for r in quality.null_profile(bronze_rows(spark, FAILING)).collect()}
    assert got == {"Time": 1, "Amount": 1, "Class": 1}


def test_binary_label_counts_null_and_fractions(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.6,), (None,), (2.0,)], "Class double")
    assert df.agg(quality.bad_label_count(df)).first()[0] == 3


def test_missing_columns_are_named():
    with pytest.raises(ValueError, match="V28, Amount"):
        quality.require_columns(["Time", *[f"V{i}" for i in range(1, 28)], "amount", "Class"])


@pytest.mark.parametrize(
    "frauds,rows,rate,fails",
    [
        (492, 284807, "0.1727", False),
        (1, 21, "4.7619", False),
        (1, 20, "5.0000", True),
        (99998, 2000000, "4.9999", False),
        (99999, 2000000, "5.0000", True),
    ],
)
def test_fraud_rate_guard_rounds_before_comparing(spark, frauds, rows, rate, fails):
    agg = spark.createDataFrame([(frauds, rows)], "s long, n long")
    from cardwatch.functions.columns import rate_pct

    got = agg.select(rate_pct(F.col("s"), F.col("n")).alias("r")).first()["r"]
    assert got == Decimal(rate)
    assert (got >= 5) == fails


def test_fraud_rate_guard_on_rows_and_on_empty_input(spark):
    staged = stage_transactions(bronze_rows(spark, [(0.0, 1.0, 1)] + [(1.0, 1.0, 0)] * 19))
    row = reports.fraud_rate_guard(staged).first()
    assert row["fraud_rate_pct"] == Decimal("5.0000") and row["fails"]
    empty = stage_transactions(bronze_rows(spark, []))
    row = reports.fraud_rate_guard(empty).first()
    assert row["fraud_rate_pct"] is None and not row["fails"]


def test_quarantine_reasons_in_order(spark):
    df = bronze_rows(spark, [(None, -1.0, 2), (1.0, 1.0, 0)])
    from cardwatch.schema import COMPONENTS

    got = [r["reasons"] for r in df.select(quality.quarantine_reasons(COMPONENTS).alias("reasons")).collect()]
    assert got == [["null_time", "negative_amount", "bad_class"], []]
