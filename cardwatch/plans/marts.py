"""Jobs over the loaded transactions of a data folder: model builds and analytical reports.

Every job takes ``(spark, tables_dir)``, reads ``card_txns`` from that folder as Bronze (every row,
repeats kept, NaN shown as null) and returns a DataFrame. Jobs that publish write into the job's
own warehouse (:func:`cardwatch.plans.warehouse.job_warehouse`) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import columns
from cardwatch.functions.columns import day_bucket, money, risk_score
from cardwatch.operators import classifier, loads, models, profiles, quality, reports, rolling
from cardwatch.plans.daily_run import latest_load_time
from cardwatch.plans.loading import ts_literal
from cardwatch.plans.warehouse import job_warehouse, select_sql
from cardwatch.schema import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    COMPONENTS,
    FRAUD_MART_COLUMNS,
    STAGING_COLUMNS,
    STAGING_NAMES,
)
from cardwatch.sources.bronze import read_bronze, read_table


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of the folder's Bronze table."""
    return models.stage_transactions(read_bronze(spark, tables_dir))


# ---- models -------------------------------------------------------------------------------------


def publish_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Bronze and the Silver staging view over it; return the rows the view shows."""
    wh = job_warehouse(spark, "publish_staging_view", tables_dir)
    wh.publish(read_bronze(spark, tables_dir), "raw", "transactions")
    by_target = {v: k for k, v in STAGING_NAMES.items()}
    sql = select_sql([(by_target[c], c) for c in STAGING_COLUMNS], wh.name("raw", "transactions"))
    return wh.publish_view("silver", "stg_transactions", sql)


def build_fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Silver feature table in full; return it read back."""
    wh = job_warehouse(spark, "build_fraud_features", tables_dir)
    return wh.publish(models.fraud_features(staged(spark, tables_dir)), "silver", "int_fraud_features")


def build_fraud_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Gold fraud mart in full; return it read back."""
    wh = job_warehouse(spark, "build_fraud_mart", tables_dir)
    mart = models.fraud_mart(models.fraud_features(staged(spark, tables_dir)))
    return wh.publish(mart, "gold", "fraud_mart")


def build_reporting_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Gold hourly report in full; return it read back."""
    wh = job_warehouse(spark, "build_reporting_mart", tables_dir)
    return wh.publish(models.hourly_report(staged(spark, tables_dir)), "gold", "reporting_mart")


def hourly_report_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report split by load time, to see which load moved each hour."""
    return models.hourly_report_by_load(staged(spark, tables_dir))


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging projection of Bronze, not published."""
    return staged(spark, tables_dir)


def fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fraud_features(staged(spark, tables_dir))


def fraud_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fraud_mart(models.fraud_features(staged(spark, tables_dir)))


def reporting_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report computed without publishing."""
    return models.hourly_report(staged(spark, tables_dir))


def hourly_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time, amount, label, hour and exact within-hour velocity of every row."""
    feats = models.fraud_features(staged(spark, tables_dir))
    return feats.select("transaction_time_seconds", "transaction_amount", "is_fraud", "transaction_hour", "velocity_1h")


def fraud_mart_day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fraud mart as one folder per elapsed day (a null day included); return every row
    read back from those folders. A rerun replaces the folders."""
    wh = job_warehouse(spark, "fraud_mart_day_export", tables_dir)
    feats = models.fraud_features(staged(spark, tables_dir))
    mart = models.fraud_mart(feats).withColumn("day", day_bucket("transaction_time_seconds"))
    path = f"{wh.root}/exports/fraud_mart_by_day"
    mart.write.mode("overwrite").partitionBy("day").parquet(path)
    back = spark.read.schema(mart.schema).parquet(path)
    return back.select(*FRAUD_MART_COLUMNS, F.col("day").cast("int"))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, amount totals and frauds of each layer after a build, and whether they match Bronze."""
    wh = job_warehouse(spark, "layer_reconciliation", tables_dir)
    bronze = wh.publish(read_bronze(spark, tables_dir), "raw", "transactions")
    stg = models.stage_transactions(bronze)
    feats = wh.publish(models.fraud_features(stg), "silver", "int_fraud_features")
    mart = wh.publish(models.fraud_mart(feats), "gold", "fraud_mart")
    report = wh.publish(models.reporting_mart(mart), "gold", "reporting_mart")

    def layer(name: str, df: DataFrame, amount: str, label: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("layer"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(money(amount)).cast("decimal(38,2)").alias("amount_total"),
            F.count_if(F.coalesce(F.col(label) == 1, F.lit(False))).alias("frauds"),
        )

    parts = [
        layer("bronze", bronze, "Amount", "Class"),
        layer("staging", stg, "transaction_amount", "is_fraud"),
        layer("features", feats, "transaction_amount", "is_fraud"),
        layer("fraud_mart", mart, "transaction_amount", "is_fraud"),
        report.agg(
            F.lit("reporting").alias("layer"),
            F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("rows"),
            F.sum("total_transaction_volume").cast("decimal(38,2)").alias("amount_total"),
            F.coalesce(F.sum("total_fraud_transactions"), F.lit(0)).cast("long").alias("frauds"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # The five layer rows are compared with the Bronze row through a window over those rows.
    everything = Window.partitionBy()
    b_rows = F.max(F.when(F.col("layer") == "bronze", F.col("rows"))).over(everything)
    b_amount = F.max(F.when(F.col("layer") == "bronze", F.col("amount_total"))).over(everything)
    return out.select(
        "layer",
        "rows",
        "amount_total",
        "frauds",
        ((F.col("rows") == b_rows) & F.col("amount_total").eqNullSafe(b_amount)).alias("matches"),
    )


# ---- hourly and risk reports --------------------------------------------------------------------


def hourly_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_fraud_rate(reports.hourly_label_rates(staged(spark, tables_dir)))


def first_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_hours(models.hourly_report(staged(spark, tables_dir)))


def hourly_fraud_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_fraud_guard(staged(spark, tables_dir))


def risk_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_breakdown(staged(spark, tables_dir))


def risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_counts(staged(spark, tables_dir))


def risk_score_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_score_confusion(staged(spark, tables_dir))


def risk_rule_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_rule_precision_recall(staged(spark, tables_dir))


def risk_threshold_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_threshold_grid(staged(spark, tables_dir))


def hour_tier_score_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_tier_score_rollup(staged(spark, tables_dir))


def high_risk_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the ten largest HIGH-risk transactions, without sorting the table."""
    return rolling.high_risk_queue_unsorted(staged(spark, tables_dir))


def high_risk_queue_from_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same queue ranked from the full feature table (every row's exact velocity)."""
    feats = models.fraud_features(staged(spark, tables_dir))
    scored = feats.withColumn("risk_score", risk_score("velocity_1h", "transaction_amount"))
    return rolling.high_risk_queue(scored)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary(staged(spark, tables_dir))


def hourly_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_running_totals(staged(spark, tables_dir))


def hour_over_hour_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_over_hour_change(staged(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(staged(spark, tables_dir))


def hour_time_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_time_ties(staged(spark, tables_dir))


def amount_percentiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_percentiles_by_hour(staged(spark, tables_dir))


def approx_distinct_times_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_times_by_hour(staged(spark, tables_dir))


def hourly_tier_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_tier_breakdown(staged(spark, tables_dir))


def tier_fraud_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_fraud_summary(staged(spark, tables_dir))


def ten_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ten_minute_windows(staged(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_histogram(staged(spark, tables_dir))


def overall_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overall_fraud_rate(staged(spark, tables_dir))


def fraud_rate_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_rate_guard(staged(spark, tables_dir))


def true_rolling_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.true_rolling_velocity(staged(spark, tables_dir))


def velocity_score_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.velocity_score_stability(staged(spark, tables_dir))


def top_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling.top_amounts(read_bronze(spark, tables_dir))


# ---- profiles and load diagnostics --------------------------------------------------------------


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.column_profile(read_bronze(spark, tables_dir, nan_as_null=False))


def component_profile_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.component_profile_by_label(read_bronze(spark, tables_dir))


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.feature_drift_by_day(read_bronze(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.duplicate_rows(read_bronze(spark, tables_dir, nan_as_null=False))


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.redelivered_rows(read_bronze(spark, tables_dir, nan_as_null=False))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.late_rows(read_bronze(spark, tables_dir, nan_as_null=False))


def load_batches_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.load_batches_summary(read_bronze(spark, tables_dir, nan_as_null=False))


# ---- checks -------------------------------------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(read_bronze(spark, tables_dir))


def row_count_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count_between(read_bronze(spark, tables_dir))


def raw_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_suite(read_bronze(spark, tables_dir))


def model_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 model checks over models built (and published) from the folder's Bronze rows."""
    wh = job_warehouse(spark, "model_suite", tables_dir)
    stg = staged(spark, tables_dir)
    feats = wh.publish(models.fraud_features(stg), "silver", "int_fraud_features")
    mart = wh.publish(models.fraud_mart(feats), "gold", "fraud_mart")
    report = wh.publish(models.reporting_mart(mart), "gold", "reporting_mart")
    return quality.model_suite(
        {"stg_transactions": stg, "int_fraud_features": feats, "fraud_mart": mart, "reporting_mart": report}
    )


def expectation_table_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expectation_table_suite(read_bronze(spark, tables_dir), read_table(spark, tables_dir, "expectations"))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean rows and quarantined rows (with every reason) to their tables; return all rows
    with their reasons."""
    wh = job_warehouse(spark, "quarantine_bad_rows", tables_dir)
    tagged = read_bronze(spark, tables_dir).withColumn("reasons", quality.quarantine_reasons(COMPONENTS))
    path = wh.write_candidate(tagged, "raw", "transactions_tagged")
    written = spark.read.parquet(path)
    clean = wh.publish(written.filter(F.size("reasons") == 0).drop("reasons"), "raw", "transactions_clean")
    quarantined = wh.publish(written.filter(F.size("reasons") > 0), "raw", "transactions_quarantine")
    return clean.withColumn("reasons", F.array().cast("array<string>")).unionByName(quarantined)


# ---- learned score ------------------------------------------------------------------------------


def fraud_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier on day-0 labelled rows, save it, record the held-out ROC AUC, and
    return every row with its fraud probability."""
    wh = job_warehouse(spark, "fraud_probability_model", tables_dir)
    scored, auc = classifier.train_and_score(read_bronze(spark, tables_dir), f"{wh.root}/models/fraud_probability")
    metrics = spark.createDataFrame([("held_out_roc_auc", auc)], "metric string, value double")
    wh.publish(metrics, "gold", "fraud_model_metrics")
    return scored


# ---- single operators over the folder's rows ----------------------------------------------------


def ingest_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export columns of every row stamped with one load time for the whole batch (the
    latest load time of the input, fixed once per run)."""
    raw = read_bronze(spark, tables_dir)
    ts = latest_load_time(raw)
    return raw.drop("ingested_at").withColumn("ingested_at", ts_literal(ts)).select(*BRONZE_COLUMNS)


def bronze_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows cast into the fixed Bronze schema and written to the raw layer's table, created if
    absent; returns the table."""
    wh = job_warehouse(spark, "bronze_conform", tables_dir)
    raw = read_table(spark, tables_dir, "card_txns")
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields])
    return wh.publish(typed, "raw", "transactions")


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Bronze and the staging view, then read the upstream model by its layer name."""
    publish_staging_view(spark, tables_dir)
    wh = job_warehouse(spark, "publish_staging_view", tables_dir)
    return spark.table(wh.name("silver", "stg_transactions"))


def hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir).select("transaction_time_seconds", columns.hour_bucket("transaction_time_seconds").alias("transaction_hour"))


def amount_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir).select("transaction_amount", columns.amount_bucket("transaction_amount").alias("amount_bucket"))


def risk_score_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Velocity, amount and the rule's score of every row."""
    feats = models.fraud_features(staged(spark, tables_dir))
    return feats.select("velocity_1h", "transaction_amount", risk_score("velocity_1h", "transaction_amount").alias("risk_score"))


def _raw_checks_named(spark: SparkSession, tables_dir: str, check: str) -> DataFrame:
    return quality.raw_suite(read_bronze(spark, tables_dir)).filter(F.col("check_name") == check)


def not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_checks_named(spark, tables_dir, "not_null")


def accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_checks_named(spark, tables_dir, "accepted_values")


def values_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_checks_named(spark, tables_dir, "values_between")


def unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uniqueness check on the hourly report's hour."""
    report = models.hourly_report(staged(spark, tables_dir))
    return quality.evaluate(report, [quality.Check("unique", "transaction_hour")], "reporting_mart").select(
        *quality.CHECK_RESULT_COLUMNS
    )
