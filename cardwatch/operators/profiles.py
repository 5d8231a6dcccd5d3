"""Column profiles and distribution comparisons, each one wide aggregate reshaped into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import count_where, day_bucket
from cardwatch.schema import COMPONENTS, REQUIRED_COLUMNS


def column_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column (table order): nulls, NaN, negatives, zeros, and min, max, mean and
    sample standard deviation over values that are neither null nor NaN. ``raw`` keeps NaN.

    Rows are unpivoted to (column, value) and aggregated per column. The partial aggregate runs
    in the same task right after the unpivot, so the shuffle carries one row per column and task;
    eight aggregates over one value column also compile far smaller than eight per column.
    """
    cols = columns or REQUIRED_COLUMNS
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for i, c in enumerate(cols)
    ]
    x = F.col("x")
    valid = F.when(~F.isnan(x), x)
    per_column = (
        raw.select(F.inline(F.array(*entries)))
        .groupBy("pos", "column_name")
        .agg(
            count_where(x.isNull()).alias("nulls"),
            count_where(F.isnan(x)).alias("nans"),
            count_where(x < 0).alias("negatives"),
            count_where(x == 0).alias("zeros"),
            F.min(valid).alias("min"),
            F.max(valid).alias("max"),
            F.avg(valid).alias("mean"),
            F.stddev_samp(valid).alias("stddev"),
        )
    )
    names = raw.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, column_name string")
    whole = names.join(per_column.drop("pos"), "column_name", "left").na.fill(0, ["nulls", "nans", "negatives", "zeros"])
    return whole.orderBy("pos").select(*per_column.drop("pos").columns)


def _long(df: DataFrame, features: list[str], *keep: str) -> DataFrame:
    """Rows unpivoted to (``feature``, ``x``), carrying the ``keep`` columns."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features]
    return df.select(*keep, F.inline(F.array(*entries)))


def component_profile_by_label(bronze: DataFrame) -> DataFrame:
    """Per (label 0 or 1, feature V1..V28 or Amount): count, mean, sample stddev, min and max."""
    feats = [*COMPONENTS, "Amount"]
    labelled = bronze.filter(F.col("Class").isin(0, 1)).withColumn("label", F.col("Class"))
    x = F.col("x")
    return (
        _long(labelled, feats, "label")
        .groupBy("label", "feature")
        .agg(
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
    )


def feature_drift_by_day(bronze: DataFrame, first_day: int = 0, second_day: int = 1) -> DataFrame:
    """Per feature: mean and sample stddev on two elapsed days and the standardized mean shift."""
    feats = [*COMPONENTS, "Amount"]
    days = bronze.withColumn("day", day_bucket("Time")).filter(F.col("day").isin(first_day, second_day))
    x0 = F.when(F.col("day") == first_day, F.col("x"))
    x1 = F.when(F.col("day") == second_day, F.col("x"))
    out = (
        _long(days, feats, "day")
        .groupBy("feature")
        .agg(
            F.avg(x0).alias("mean_0"),
            F.avg(x1).alias("mean_1"),
            F.stddev_samp(x0).alias("sd_0"),
            F.stddev_samp(x1).alias("sd_1"),
        )
    )
    shift = F.when(F.col("sd_0").isNotNull() & (F.col("sd_0") != 0), (F.col("mean_1") - F.col("mean_0")) / F.col("sd_0"))
    names = bronze.sparkSession.createDataFrame([(f,) for f in feats], "feature string")
    return names.join(out, "feature", "left").withColumn("shift", shift)
