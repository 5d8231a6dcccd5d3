"""Streaming report, windows and alerts on small made-up loads, with a late load and a restart."""

import datetime as dt

from cardwatch.operators import models, reports
from cardwatch.streaming import hourly_report, risk_alerts, sources, window_counts
from tests.rows import bronze_rows

FIRST = [(float(t), 600.0 + t, 0) for t in range(100, 1300, 100)]  # 12 rows in hour 0, all above 500
SECOND = [(float(t), 50.0, 1) for t in range(4000, 4300, 100)]  # hour 1
LATE = [(5.0, 700.0, 1), (6.0, 10.0, 0)]  # earlier times in hour 0: they re-rank it


def _loads(spark):
    return [
        bronze_rows(spark, FIRST, ingested_at=dt.datetime(2026, 5, 12, 2)),
        bronze_rows(spark, SECOND, ingested_at=dt.datetime(2026, 5, 13, 2)),
        bronze_rows(spark, LATE, ingested_at=dt.datetime(2026, 5, 14, 2)),
    ]


def _run_in_two_phases(spark, tmp_path, start):
    arrivals = str(tmp_path / "arrivals")
    loads = _loads(spark)
    for phase in (loads[:1], loads[1:]):
        for load in phase:
            load.coalesce(1).write.mode("append").parquet(arrivals)
        start(sources.bronze_stream(spark, arrivals)).awaitTermination()
    everything = loads[0].unionByName(loads[1]).unionByName(loads[2])
    return models.stage_transactions(everything)


def test_stream_report_equals_batch_report_after_late_rows_and_a_restart(spark, tmp_path):
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    staged = _run_in_two_phases(spark, tmp_path, lambda s: hourly_report.start(s, state, ckpt))
    got = hourly_report.report(spark, state)
    want = models.reporting_mart(models.fraud_mart(models.fraud_features(staged)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    hour0 = got.filter("transaction_hour = 0").first()
    # 14 rows: the two late rows take positions 1 and 2, pushing four rows above position 10.
    assert hour0["total_transactions"] == 14 and hour0["high_risk_count"] == 4


def test_stream_windows_equal_batch_windows(spark, tmp_path):
    out, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    staged = _run_in_two_phases(spark, tmp_path, lambda s: window_counts.start(s, out, ckpt))
    got = window_counts.result(spark, out)
    want = reports.ten_minute_windows(staged)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_are_emitted_once_when_rows_become_high(spark, tmp_path):
    root, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    staged = _run_in_two_phases(spark, tmp_path, lambda s: risk_alerts.start(s, root, ckpt))
    alerts = risk_alerts.AlertTables(spark, root).alert_rows()
    high = models.fraud_mart(models.fraud_features(staged)).filter("risk_score = 'HIGH'")
    assert alerts.count() == high.count() == 4
    a = sorted(r["Time"] for r in alerts.collect())
    h = sorted(r["transaction_time_seconds"] for r in high.collect())
    assert a == h
