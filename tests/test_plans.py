"""Physical plans: pushdown and pruning reach the scan, no Python UDF, bounded shuffles."""

from cardwatch.operators import models, quality, reports
from cardwatch.plans import marts
from cardwatch.sources.bronze import read_bronze


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_the_models_and_reports(spark, tables_root):
    staged = marts.staged(spark, f"{tables_root}/sf0.01")
    for df in (
        models.fraud_mart(models.fraud_features(staged)),
        models.hourly_report(staged),
        reports.hour_tier_score_rollup(staged),
        reports.risk_threshold_grid(staged),
    ):
        text = plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_projection_reaches_the_scan(spark, tables_root):
    staged = marts.staged(spark, f"{tables_root}/sf0.01")
    text = plan(reports.daily_summary(staged))
    assert "ReadSchema: struct<Time:double,Amount:double,Class:smallint>" in text


def test_filter_reaches_the_scan(spark, tables_root):
    df = read_bronze(spark, f"{tables_root}/sf0.01").filter("Class = 1").select("Time")
    assert "PushedFilters: [IsNotNull(Class), EqualTo(Class,1)]" in plan(df)


def test_raw_suite_scans_once(spark, tables_root):
    text = plan(quality.raw_suite(read_bronze(spark, f"{tables_root}/sf0.01")))
    assert text.count("FileScan parquet") == 1


def test_velocity_reads_the_checkpointed_range_sort_and_broadcasts_offsets(spark, tables_root):
    staged = marts.staged(spark, f"{tables_root}/sf0.01")
    feats = models.fraud_features(staged)
    text = plan(feats)
    assert "ExistingRDD" in text
    assert "BroadcastExchange" in text and "SortMergeJoin" not in text
    # The checkpointed rows were range-partitioned on (hour, key) before being numbered.
    lineage = feats._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in lineage


def test_report_without_sort_limits_each_hour_before_the_shuffle(spark, tables_root):
    staged = marts.staged(spark, f"{tables_root}/sf0.01")
    text = plan(models.hourly_report(staged))
    assert "WindowGroupLimit" in text
    assert "rangepartitioning" not in text
