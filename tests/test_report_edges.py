"""Reports on tables that lack rows, days or labels."""

import datetime as dt

import pytest

from cardwatch.operators import models, profiles, reports
from cardwatch.plans.loading import load_landed
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schema import REQUIRED_COLUMNS
from tests.rows import bronze_rows


def test_score_without_labels_has_no_fraud_count(spark):
    rows = [(float(t), 10.0, None if t < 5 else 1) for t in range(8)]
    staged = models.stage_transactions(bronze_rows(spark, rows))
    assert {r.risk_score: r.fraud_cases for r in reports.risk_breakdown(staged).collect()} == {"LOW": None, "MEDIUM": 3}


def test_profiles_have_a_row_for_every_column_of_an_empty_table(spark):
    empty = bronze_rows(spark, [(0.0, 1.0, 0)]).limit(0)
    profile = profiles.column_profile(empty).collect()
    assert [r.column_name for r in profile] == REQUIRED_COLUMNS and {r.nulls for r in profile} == {0}
    assert profiles.feature_drift_by_day(empty).count() == 29


@pytest.mark.parametrize("report", [models.hourly_report, reports.risk_counts])
def test_score_aggregates_read_three_columns(spark, tmp_path, report):
    bronze_rows(spark, [(0.0, 1.0, 0)]).write.parquet(str(tmp_path / "rows"))
    staged = models.stage_transactions(spark.read.parquet(str(tmp_path / "rows")))
    plan = report(staged)._jdf.queryExecution().executedPlan().toString()
    scans = [line.partition("ReadSchema: ")[2] for line in plan.splitlines() if "ReadSchema: " in line]
    assert scans and all("V1" not in s for s in scans)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_label_out_of_range_rejects_only_its_delivery(spark, tmp_path, threshold):
    """Deliveries made up for the test; one has the label 40000."""
    at = dt.datetime(2026, 5, 12)
    files = spark.createDataFrame([(i, f"txn_2026051{i}.csv", at) for i in (1, 2)], "delivery_id long, file_name string, delivered_at timestamp_ntz")
    line = ",".join(["1.0"] * 30)
    lines = [(i, n, text) for i, label in ((1, "0"), (2, "40000")) for n, text in ((1, ",".join(REQUIRED_COLUMNS)), (2, f"{line},{label}"))]
    lines = spark.createDataFrame(lines, "delivery_id long, line_no int, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        wh = Warehouse(spark, str(tmp_path / "wh"), prefix=f"reject{threshold.strip('-')}_")
        report = load_landed(files, lines, wh, "2026-05-12 02:00:00")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert report.rows_loaded == 1 and [r.delivery_id for r in report.rejected.collect()] == [2]
