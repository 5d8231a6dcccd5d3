"""CSV files through the daily run, relational copies, and loads folded into hourly tables.

All rows below are made up for the test.
"""

import datetime as dt

from cardwatch.operators import models, reports
from cardwatch.plans import incremental, loading
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schema import REQUIRED_COLUMNS
from cardwatch.sources.bronze import read_bronze
from tests.rows import bronze_rows

TS = "2026-05-12 02:15:00"


def _write_csv(path, columns, rows):
    values = [{**dict.fromkeys(REQUIRED_COLUMNS, "0.5"), "Time": t, "Amount": a, "Class": c} for t, a, c in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(columns), *[",".join(str(v[c]) for c in columns) for v in values]]) + "\n")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_relational_copies_hold_one_copy_of_their_own_input(spark, tables_root):
    small, other = f"{tables_root}/sf0.001", f"{tables_root}/odd"
    first = loading.jdbc_bronze_export(spark, small)
    loading.jdbc_bronze_export(spark, other)
    loading.jdbc_bronze_export(spark, small)
    assert _same(first, read_bronze(spark, small))


def test_query_over_jdbc_is_shared_evenly_among_connections(spark):
    times = [float(t) for t in range(100)] + [None, -5.5, 0.25, 1e300, -1e18, 7.0, 7.0]
    rows = bronze_rows(spark, [(t, 1.0, 0) for t in times])
    loading.export_to_jdbc(rows, "ranged_rows")
    for n in (1, 4):
        got = loading.read_jdbc_query(spark, "SELECT * FROM ranged_rows", split_by="Time", num_partitions=n)
        assert got.rdd.getNumPartitions() == n
        assert max(got.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) <= 2 * len(times) / n
        assert _same(loading.as_bronze(got), rows)
    nothing = loading.read_jdbc_query(spark, 'SELECT * FROM ranged_rows WHERE "Class" = 9', split_by="Time")
    assert nothing.isEmpty()


def test_load_reads_and_writes_only_the_hours_it_touches(spark, tmp_path):
    tables = incremental.HourlyTables(Warehouse(spark, str(tmp_path / "wh"), prefix="hours_"))
    first = bronze_rows(spark, [(float(t), 600.0, 0) for t in range(0, 7200, 300)] + [(None, 1.0, 0)])
    second = bronze_rows(spark, [(10.0, 700.0, 1)], ingested_at=dt.datetime(2026, 5, 13))
    incremental.apply_batch(tables, first, "first")
    untouched = sorted((tmp_path / "wh/gold/reporting_mart_by_hour/transaction_hour=1").iterdir())
    for _ in range(2):
        incremental.apply_batch(tables, second, "second")
    assert sorted((tmp_path / "wh/gold/reporting_mart_by_hour/transaction_hour=1").iterdir()) == untouched
    plan = tables.history_rows(incremental.touched_hours(second))._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "transaction_hour" in filters and "= 0" in filters
    want = models.reporting_mart(models.fraud_mart(models.fraud_features(models.stage_transactions(first.unionByName(second)))))
    assert _same(tables.report_rows(), want)


def test_deliveries_are_cut_into_batches_by_time(spark):
    times = [dt.datetime(2026, 5, 12, h) for h in range(10)] + [None]
    files = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "delivery_id long, delivered_at timestamp_ntz")
    got = {r["delivery_id"]: r["b"] for r in files.select("delivery_id", loading.delivery_batch(files, 2).alias("b")).collect()}
    assert [got[i] for i in range(10)] == [0] * 5 + [1] * 5 and got[10] == 0


def test_rollup_counts_each_level(spark):
    staged = models.stage_transactions(bronze_rows(spark, [(float(t), 600.0, t % 2) for t in range(12)] + [(4000.0, 5.0, None)]))
    got = {(r[0], r[1], r[3]): (r[4], r[5]) for r in reports.hour_tier_score_rollup(staged).collect()}
    assert got[(0, None, None)] == (13, 6) and got[(1, 0, None)] == (12, 6) and got[(3, 0, "HIGH")] == (2, 1)
