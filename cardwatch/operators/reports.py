"""Analytical reports over staged transactions: hourly, daily, tier and risk views.

Every function takes staged rows (see :func:`cardwatch.operators.models.stage_transactions`),
reads every row (repeats kept, no quality gate) and returns an aggregate. Groupings are on small
keys (hour, day, tier, score), so each plan is a partial aggregate before one small shuffle.
Queries over the risk score use :func:`cardwatch.operators.models.scored_rows`, which gets exact
scores without sorting the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import (
    amount_bucket,
    count_where,
    day_bucket,
    exact_mean,
    hour_bucket,
    hour_of_day,
    money,
    rate_pct,
)
from cardwatch.operators.models import scored_rows

T = "transaction_time_seconds"
A = "transaction_amount"
L = "is_fraud"


def _frauds() -> Column:
    return count_where(F.col(L) == 1)


def _binary_labelled() -> Column:
    return count_where(F.col(L).isin(0, 1))


def _with_hour(staged: DataFrame) -> DataFrame:
    return staged.withColumn("transaction_hour", hour_bucket(T))


def hourly_fraud_rate(report: DataFrame) -> DataFrame:
    """Hour, rows, fraud count and rate from an hourly report, by hour with the null hour last."""
    return report.select(
        "transaction_hour", "total_transactions", "total_fraud_transactions", "fraud_rate_pct"
    ).orderBy(F.col("transaction_hour").asc_nulls_last())


def hourly_label_rates(staged: DataFrame) -> DataFrame:
    """Per hour: rows, sum of labels as given and its rate over labelled rows (no score needed)."""
    label = F.col(L)
    frauds = F.sum(label)
    return (
        _with_hour(staged)
        .groupBy("transaction_hour")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            frauds.cast("long").alias("total_fraud_transactions"),
            rate_pct(frauds, F.count(label)).alias("fraud_rate_pct"),
        )
    )


def first_hours(report: DataFrame, n: int = 10) -> DataFrame:
    """The report rows of the ``n`` earliest hours; the null hour only fills a free place."""
    return report.orderBy(F.col("transaction_hour").asc_nulls_last()).limit(n)


def hourly_fraud_guard(staged: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Hours whose own rounded fraud rate reaches ``threshold`` percent."""
    rates = hourly_label_rates(staged)
    return rates.filter(F.col("fraud_rate_pct") >= F.lit(threshold))


def risk_breakdown(staged: DataFrame) -> DataFrame:
    """Rows and summed labels per risk score, ordered by score name."""
    rows = scored_rows(staged)
    w = F.col("weight")
    # Rows that were moved to another score have cancelled out; without other labels there is no sum.
    labelled = F.sum(F.when(F.col(L).isNotNull(), w)) > 0
    cases = F.when(labelled, F.sum(F.col(L) * w).cast("long"))
    return (
        rows.groupBy("risk_score")
        .agg(F.sum(w).cast("long").alias("transactions"), cases.alias("fraud_cases"))
        .filter(F.col("transactions") > 0)
        .orderBy("risk_score")
    )


def risk_counts(staged: DataFrame) -> DataFrame:
    """Rows per risk score, in no particular order."""
    rows = scored_rows(staged)
    return (
        rows.groupBy("risk_score")
        .agg(F.sum("weight").cast("long").alias("count"))
        .filter(F.col("count") > 0)
    )


def risk_score_confusion(staged: DataFrame) -> DataFrame:
    """Rows per (risk score, label as given)."""
    rows = scored_rows(staged)
    return (
        rows.groupBy("risk_score", F.col(L).alias("label"))
        .agg(F.sum("weight").cast("long").alias("transactions"))
        .filter(F.col("transactions") > 0)
    )


def _ratio(n: Column, d: Column) -> Column:
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def risk_rule_precision_recall(staged: DataFrame) -> DataFrame:
    """Precision and recall of flagging HIGH, and of flagging HIGH or MEDIUM, over labelled rows."""
    rows = scored_rows(staged).filter(F.col(L).isin(0, 1))
    w, score, fraud = F.col("weight"), F.col("risk_score"), F.col(L) == 1
    high = score == "HIGH"
    high_med = score.isin("HIGH", "MEDIUM")
    totals = rows.agg(
        F.coalesce(F.sum(F.when(high, w)), F.lit(0)).alias("f1"),
        F.coalesce(F.sum(F.when(high & fraud, w)), F.lit(0)).alias("t1"),
        F.coalesce(F.sum(F.when(high_med, w)), F.lit(0)).alias("f2"),
        F.coalesce(F.sum(F.when(high_med & fraud, w)), F.lit(0)).alias("t2"),
        F.coalesce(F.sum(F.when(fraud, w)), F.lit(0)).alias("frauds"),
    )
    pairs = F.inline(
        F.array(
            F.struct(F.lit("HIGH").alias("flagged_scores"), F.col("f1").alias("flagged"), F.col("t1").alias("tp")),
            F.struct(F.lit("HIGH,MEDIUM").alias("flagged_scores"), F.col("f2").alias("flagged"), F.col("t2").alias("tp")),
        )
    )
    out = totals.select(pairs, "frauds")
    return out.select(
        "flagged_scores",
        F.col("flagged").cast("long").alias("flagged"),
        F.col("tp").cast("long").alias("true_positives"),
        F.col("frauds").cast("long").alias("frauds"),
        _ratio(F.col("tp"), F.col("flagged")).alias("precision"),
        _ratio(F.col("tp"), F.col("frauds")).alias("recall"),
    )


# Cut-offs evaluated by the threshold grid: velocity 0..20 and these amounts.
GRID_VELOCITY_CUTS = list(range(0, 21))
GRID_AMOUNT_CUTS = [0.0, 50.0, 100.0, 200.0, 500.0, 1000.0]


def risk_threshold_grid(
    staged: DataFrame,
    velocity_cuts: list[int] | None = None,
    amount_cuts: list[float] | None = None,
) -> DataFrame:
    """Precision, recall and F1 of the rule "velocity > v and amount > a" over a grid of cuts.

    Rows are first reduced to counts per (capped velocity, amount band, label); only that small
    table is expanded to the grid cells each band contributes to, then summed per cell.
    """
    vcuts = sorted(velocity_cuts if velocity_cuts is not None else GRID_VELOCITY_CUTS)
    acuts = sorted(amount_cuts if amount_cuts is not None else GRID_AMOUNT_CUTS)
    top = max(vcuts) + 1
    rows = scored_rows(staged, k=max(top, 10)).filter(F.col(L).isin(0, 1))
    vel = F.coalesce(F.col("velocity_1h"), F.lit(top + 1))
    amount = F.col(A)
    # Amount band = number of cuts strictly below the amount; null amounts pass no cut.
    band = sum((F.when(amount > F.lit(a), 1).otherwise(0) for a in acuts), F.lit(0))
    cells = rows.groupBy(
        F.least(vel, F.lit(top + 1)).alias("vel"), band.alias("band"), (F.col(L) == 1).alias("fraud")
    ).agg(F.sum("weight").alias("n"))
    vgrid = F.array(*[F.lit(v) for v in vcuts])
    agrid = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(a)).alias("a")) for i, a in enumerate(acuts)])
    spread = cells.select(
        "n", "fraud", "band", F.explode(F.filter(vgrid, lambda v: v < F.col("vel"))).alias("velocity_cut")
    )
    spread = spread.select(
        "n", "fraud", "velocity_cut", F.explode(F.filter(agrid, lambda s: s["i"] < F.col("band"))).alias("cut")
    )
    hits = spread.groupBy("velocity_cut", F.col("cut.a").alias("amount_cut")).agg(
        F.sum("n").alias("flagged"), F.sum(F.when(F.col("fraud"), F.col("n")).otherwise(0)).alias("tp")
    )
    frauds = cells.agg(F.coalesce(F.sum(F.when(F.col("fraud"), F.col("n"))), F.lit(0)).alias("frauds"))
    grid = frauds.select(
        "frauds",
        F.explode(vgrid).alias("velocity_cut"),
    ).select("frauds", "velocity_cut", F.explode(F.array(*[F.lit(float(a)) for a in acuts])).alias("amount_cut"))
    joined = grid.join(hits, ["velocity_cut", "amount_cut"], "left")
    flagged = F.coalesce(F.col("flagged"), F.lit(0)).cast("long")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("long")
    p = _ratio(tp, flagged)
    r = _ratio(tp, F.col("frauds"))
    return joined.select(
        F.col("velocity_cut").cast("int").alias("velocity_cut"),
        F.col("amount_cut").cast("double").alias("amount_cut"),
        flagged.alias("flagged"),
        tp.alias("true_positives"),
        p.alias("precision"),
        r.alias("recall"),
        F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).alias("f1"),
    )


def hour_tier_score_rollup(staged: DataFrame) -> DataFrame:
    """Rows and frauds over (hour, tier, score) with subtotals per (hour, tier), per hour and in
    total; ``level`` is 3, 2, 1 or 0 for those groupings."""
    rows = scored_rows(staged)
    w = F.col("weight")
    cells = rows.groupBy("transaction_hour", "amount_bucket", "risk_score").agg(
        F.sum(w).alias("n"), F.sum(F.when(F.col(L) == 1, w)).alias("n_fraud")
    )
    g = cells.rollup("transaction_hour", "amount_bucket", "risk_score").agg(
        F.sum("n").cast("long").alias("transactions"),
        F.coalesce(F.sum("n_fraud"), F.lit(0)).cast("long").alias("frauds"),
        (
            F.lit(3)
            - F.grouping("transaction_hour")
            - F.grouping("amount_bucket")
            - F.grouping("risk_score")
        )
        .cast("int")
        .alias("level"),
    )
    return g.filter(F.col("transactions") > 0).select(
        "level", "transaction_hour", "amount_bucket", "risk_score", "transactions", "frauds"
    )


def daily_summary(staged: DataFrame) -> DataFrame:
    """Per elapsed day: rows, frauds, rate over rows labelled 0 or 1, volume and fraud volume."""
    m = money(A)
    return (
        staged.groupBy(day_bucket(T).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _frauds().alias("fraud_transactions"),
            rate_pct(_frauds(), _binary_labelled()).alias("fraud_rate_pct"),
            F.sum(m).cast("decimal(38,2)").alias("volume"),
            F.coalesce(F.sum(F.when(F.col(L) == 1, m)), F.lit(0)).cast("decimal(38,2)").alias("fraud_volume"),
        )
    )


def _hour_totals(staged: DataFrame) -> DataFrame:
    m = money(A)
    return (
        _with_hour(staged)
        .filter(F.col("transaction_hour").isNotNull())
        .groupBy("transaction_hour")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _frauds().alias("fraud_transactions"),
            F.sum(m).alias("volume"),
        )
    )


def hourly_running_totals(staged: DataFrame) -> DataFrame:
    """Per non-null hour: its rows, frauds and volume, and the totals up to and including it.

    The running sums run over the per-hour aggregate (one row per hour), not over transactions.
    """
    totals = _hour_totals(staged)
    upto = Window.orderBy("transaction_hour").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "transaction_hour",
        "transactions",
        "fraud_transactions",
        F.col("volume").cast("decimal(38,2)").alias("volume"),
        F.sum("transactions").over(upto).cast("long").alias("cum_transactions"),
        F.sum("fraud_transactions").over(upto).cast("long").alias("cum_frauds"),
        F.sum("volume").over(upto).cast("decimal(38,2)").alias("cum_volume"),
    ).orderBy("transaction_hour")


def hour_over_hour_change(staged: DataFrame) -> DataFrame:
    """Each non-null hour against the previous hour that has rows."""
    totals = _hour_totals(staged)
    prev = Window.orderBy("transaction_hour")
    return totals.select(
        "transaction_hour",
        "transactions",
        "fraud_transactions",
        F.lag("transaction_hour").over(prev).alias("prev_hour"),
        F.lag("transactions").over(prev).alias("prev_transactions"),
        F.lag("fraud_transactions").over(prev).alias("prev_frauds"),
    ).withColumn("transaction_change", (F.col("transactions") - F.col("prev_transactions")).cast("long"))


def hour_of_day_profile(staged: DataFrame) -> DataFrame:
    """Fraud profile per hour of the 24-hour clock; rows without a time are left out."""
    m = money(A)
    return (
        staged.filter(F.col(T).isNotNull())
        .groupBy(hour_of_day(T).alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _frauds().alias("fraud_transactions"),
            rate_pct(_frauds(), _binary_labelled()).alias("fraud_rate_pct"),
            exact_mean(F.sum(m), F.count(m)).alias("avg_amount"),
        )
    )


def hour_time_ties(staged: DataFrame) -> DataFrame:
    """Per hour: rows, distinct times, rows sharing their time with another row, largest tie."""
    per_time = _with_hour(staged).groupBy("transaction_hour", T).agg(F.count(F.lit(1)).alias("n"))
    timed = F.col(T).isNotNull()
    return per_time.groupBy("transaction_hour").agg(
        F.sum("n").cast("long").alias("transactions"),
        count_where(timed).alias("distinct_times"),
        F.coalesce(F.sum(F.when(timed & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("long").alias("tied_rows"),
        F.coalesce(F.max(F.when(timed, F.col("n"))), F.lit(0)).cast("long").alias("max_tie"),
    )


def amount_percentiles_by_hour(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per hour, and the exact amount count.

    ``percentile_approx`` returns amounts that occur in the hour, with rank error at most
    n / ``accuracy``; it merges per-task sketches, so a hot hour is not collected in one place.
    """
    q = F.percentile_approx(A, [0.5, 0.9, 0.99], accuracy)
    return (
        _with_hour(staged)
        .filter(F.col(A).isNotNull())
        .groupBy("transaction_hour")
        .agg(F.count(A).alias("n"), q.alias("q"))
        .select(
            "transaction_hour",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_times_by_hour(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per hour and a HyperLogLog estimate of its distinct times."""
    return (
        _with_hour(staged)
        .groupBy("transaction_hour")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.approx_count_distinct(T, rsd).cast("long").alias("distinct_times_approx"),
        )
    )


def hourly_tier_breakdown(staged: DataFrame) -> DataFrame:
    """Per (hour, tier): rows, frauds, rate over rows labelled 0 or 1, volume and fraud volume."""
    m = money(A)
    return (
        _with_hour(staged)
        .groupBy("transaction_hour", amount_bucket(A).alias("amount_bucket"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _frauds().alias("fraud_transactions"),
            rate_pct(_frauds(), _binary_labelled()).alias("fraud_rate_pct"),
            F.sum(m).cast("decimal(38,2)").alias("volume"),
            F.coalesce(F.sum(F.when(F.col(L) == 1, m)), F.lit(0)).cast("decimal(38,2)").alias("fraud_volume"),
        )
    )


def tier_fraud_summary(staged: DataFrame) -> DataFrame:
    """Per spend tier over the whole table: rows, frauds, rate, mean, smallest and largest amount."""
    m = money(A)
    return staged.groupBy(amount_bucket(A).alias("amount_bucket")).agg(
        F.count(F.lit(1)).alias("transactions"),
        _frauds().alias("fraud_transactions"),
        rate_pct(_frauds(), _binary_labelled()).alias("fraud_rate_pct"),
        exact_mean(F.sum(m), F.count(m)).alias("avg_amount"),
        F.min(A).alias("min_amount"),
        F.max(A).alias("max_amount"),
    )


def ten_minute_windows(staged: DataFrame, width: int = 600) -> DataFrame:
    """Tumbling windows of elapsed time: rows, frauds and volume per window with rows."""
    start = (F.floor(F.col(T) / F.lit(width)) * F.lit(width)).cast("double")
    m = money(A)
    return (
        staged.filter(F.col(T).isNotNull())
        .groupBy(start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            _frauds().alias("fraud_transactions"),
            F.sum(m).cast("decimal(38,2)").alias("volume"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.lit(float(width))).alias("window_end"),
            "transactions",
            "fraud_transactions",
            "volume",
        )
    )


# Logarithmic amount bins: negative, zero, then (0,1), [1,10), [10,100), [100,1000),
# [1000,10000) and >=10000; a missing amount is its own bin.
def amount_bin(amount: Column) -> Column:
    return (
        F.when(amount.isNull(), "null")
        .when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .when(amount < 1, "(0,1)")
        .when(amount < 10, "[1,10)")
        .when(amount < 100, "[10,100)")
        .when(amount < 1000, "[100,1000)")
        .when(amount < 10000, "[1000,10000)")
        .otherwise(">=10000")
    )


def amount_histogram(staged: DataFrame) -> DataFrame:
    """Rows per (amount bin, label as given)."""
    return staged.groupBy(amount_bin(F.col(A)).alias("bin"), F.col(L).alias("label")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def overall_fraud_rate(staged: DataFrame) -> DataFrame:
    """One row: all rows, labelled rows and 100 * sum of labels / labelled, half up to 4 places."""
    label = F.col(L)
    return staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(label).alias("labelled"),
        rate_pct(F.sum(label), F.count(label)).alias("fraud_rate_pct"),
    )


def fraud_rate_guard(staged: DataFrame, threshold: float = 5.0) -> DataFrame:
    """One row: the rounded overall rate and whether it reaches ``threshold`` (null rate passes)."""
    rate = overall_fraud_rate(staged)
    return rate.select(
        "fraud_rate_pct",
        F.coalesce(F.col("fraud_rate_pct") >= F.lit(threshold), F.lit(False)).alias("fails"),
    )

