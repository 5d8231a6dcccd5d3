"""Per-row time-based measures: rolling one-hour counts, velocity ranges, ranked queues.

The rolling count and the velocity range are computed on per-time aggregates (one row per
distinct time), so a hot time is one row with a count, never a group collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import HIGH_AMOUNT, HIGH_VELOCITY, hour_bucket, key_struct, risk_score
from cardwatch.schema import BRONZE_COLUMNS, COMPONENTS, VELOCITY_ORDER_STAGED

T = "transaction_time_seconds"
A = "transaction_amount"


def rolling_counts(times: DataFrame, time_col: str, window: float = 3600.0, keys: list[str] | None = None) -> DataFrame:
    """Per distinct time t (input: ``time_col`` and its row count ``n``): rows with time in
    (t - window, t], as ``rolling_count``. With ``keys``, times are counted apart for each key.

    rolling(t) = C(t) - C(t - window), where C(x) counts rows with time <= x. C is looked up by
    sorting data points and query points together inside buckets of ``window`` seconds, then
    adding the rows of all earlier buckets from a per-bucket table. No task holds more than one bucket's
    times, or one number per bucket, of a key.
    """
    keys = keys or []

    def bucket(c):
        return F.floor(c / F.lit(window))

    data = times.select(
        *keys,
        bucket(F.col(time_col)).alias("b"),
        F.col(time_col).alias("x"),
        F.lit(0).alias("kind"),
        F.col(time_col).alias("t"),
        F.col("n"),
    )
    shifted = F.col(time_col) - F.lit(window)
    queries = times.select(
        *keys, bucket(shifted).alias("b"), shifted.alias("x"), F.lit(1).alias("kind"), F.col(time_col).alias("t"), F.lit(0).cast("long").alias("n")
    )
    points = data.unionByName(queries)
    upto = Window.partitionBy(*keys, "b").orderBy("x", "kind").rowsBetween(Window.unboundedPreceding, 0)
    within = points.withColumn("within", F.sum("n").over(upto))
    # Rows in all earlier buckets, per bucket that holds data or query points. One row per key and
    # bucket (about one per hour of the span), so the running sum here is tiny.
    totals = points.groupBy(*keys, "b").agg(F.sum("n").alias("bt"))
    before = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, "b", F.coalesce(F.sum("bt").over(before), F.lit(0)).alias("prefix"))
    located = within.join(prefix, [*keys, "b"], "inner")
    c = F.col("prefix") + F.col("within")
    upper = located.filter(F.col("kind") == 0).select(*keys, "t", c.alias("c_hi"))
    lower = located.filter(F.col("kind") == 1).select(*keys, "t", c.alias("c_lo"))
    return upper.join(lower, [*keys, "t"]).select(
        *keys, F.col("t").alias(time_col), (F.col("c_hi") - F.col("c_lo")).cast("long").alias("rolling_count")
    )


def true_rolling_velocity(staged: DataFrame, window: float = 3600.0) -> DataFrame:
    """Per row with a time: rows (itself and repeats included) in the preceding ``window`` seconds."""
    timed = staged.filter(F.col(T).isNotNull())
    per_time = timed.groupBy(T).agg(F.count(F.lit(1)).alias("n"))
    counts = rolling_counts(per_time, T, window)
    return timed.join(counts, T, "inner").select(
        F.col(T).alias("Time"), F.col(A).alias("Amount"), F.col("is_fraud").alias("Class"), "rolling_count"
    )


def velocity_score_stability(staged: DataFrame) -> DataFrame:
    """Per row: the range lo..hi its velocity can take over orders of equal times, and whether
    the risk score differs across that range."""
    hourly = staged.withColumn("transaction_hour", hour_bucket(T))
    per_time = hourly.groupBy("transaction_hour", T).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("transaction_hour").orderBy(F.col(T).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranges = per_time.select(
        F.col("transaction_hour").alias("_h"),
        F.col(T).alias("_t"),
        (F.lit(1) + F.coalesce(F.sum("n").over(before), F.lit(0))).cast("long").alias("lo"),
        "n",
    ).withColumn("hi", (F.col("lo") - 1 + F.col("n")).cast("long"))
    ranges = ranges.drop("n")
    joined = hourly.join(
        ranges,
        hourly["transaction_hour"].eqNullSafe(ranges["_h"]) & hourly[T].eqNullSafe(ranges["_t"]),
        "inner",
    )
    # The score never decreases with velocity, so it is stable iff both ends agree.
    unstable = risk_score(F.col("lo"), F.col(A)) != risk_score(F.col("hi"), F.col(A))
    return joined.select(
        "transaction_hour",
        F.col(T).alias("Time"),
        F.col(A).alias("Amount"),
        F.col("is_fraud").alias("Class"),
        "lo",
        "hi",
        unstable.alias("unstable"),
    )


def high_risk_queue(mart_with_components: DataFrame, per_hour: int = 10) -> DataFrame:
    """Per hour, the ``per_hour`` largest HIGH-risk rows with a known amount.

    Input: fraud-mart rows that also carry all 28 components (the tie order ranks on them). The
    ``row_number() <= n`` filter runs as a per-task group limit before the shuffle.
    """
    comps = [f"pca_feature_{i:02d}" for i in range(1, 29)]
    high = mart_with_components.filter((F.col("risk_score") == "HIGH") & F.col(A).isNotNull())
    order = [F.col(A).desc(), F.col(T).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in comps]]
    w = Window.partitionBy("transaction_hour").orderBy(*order)
    ranked = high.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_hour)
    return ranked.select(
        "transaction_hour",
        F.col("rank").cast("int"),
        T,
        A,
        "is_fraud",
        "velocity_1h",
        "pca_feature_14",
        "pca_feature_17",
    )


def positions_of(rows: DataFrame, candidates: DataFrame, group: str, order_cols: list[str]) -> DataFrame:
    """Exact positions (1-based, in ``order_cols`` ascending, nulls last) of a few ``candidates``
    within their group of ``rows``, without sorting ``rows``.

    ``candidates`` carries ``_cand``, a unique id. Rows are first counted per group and value of the
    first order column; running totals of those counts place each candidate up to its own value. Only
    rows that share that value are compared with it on the other columns, and the matches are counted
    in a partial aggregate. Candidates with identical keys take consecutive positions.
    """
    lead, key = order_cols[0], key_struct(order_cols)
    up_to_here = Window.partitionBy("_g").orderBy(F.col("_v").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(F.col(group).alias("_g"), F.col(lead).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_g", "_v", F.coalesce(F.sum("_n").over(up_to_here), F.lit(0)).alias("_before"))
    )
    keys = candidates.select("_cand", F.col(group).alias("_cg"), F.col(lead).alias("_cv"), key.alias("_ck"))
    keyed = rows.select(F.col(group).alias("_rg"), F.col(lead).alias("_rv"), key.alias("_rk"))
    same_value = F.col("_rg").eqNullSafe(F.col("_cg")) & F.col("_rv").eqNullSafe(F.col("_cv"))
    smaller = (
        keyed.join(keys, same_value & (F.col("_rk") < F.col("_ck")), "inner")
        .groupBy("_cand")
        .agg(F.count(F.lit(1)).alias("_smaller"))
    )
    same_key = Window.partitionBy("_cg", "_ck").orderBy("_cand")
    placed = (
        keys.join(before, F.col("_g").eqNullSafe(F.col("_cg")) & F.col("_v").eqNullSafe(F.col("_cv")), "inner")
        .join(smaller, "_cand", "left")
        .select(
            "_cand",
            (F.col("_before") + F.coalesce(F.col("_smaller"), F.lit(0)) + F.row_number().over(same_key))
            .cast("long")
            .alias("position"),
        )
    )
    return candidates.join(placed, "_cand", "inner")


def high_risk_queue_unsorted(staged: DataFrame, per_hour: int = 10) -> DataFrame:
    """Per hour, the ``per_hour`` largest HIGH-risk rows, without sorting the table.

    HIGH needs velocity above 10 and an amount above 500. At most 10 rows of an hour have velocity
    10 or less, so the answer lies among the hour's ``per_hour + 10`` largest rows with an amount
    above 500. Those candidates are found with a per-task group limit, and only their velocities
    are computed (:func:`positions_of`).
    """
    comps = [f"pca_feature_{i:02d}" for i in range(1, 29)]
    hourly = staged.withColumn("transaction_hour", hour_bucket(T))
    by_amount = [F.col(A).desc(), F.col(T).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in comps]]
    w = Window.partitionBy("transaction_hour").orderBy(*by_amount)
    # The candidate id is (hour, rank) under an order over every column, so only exact copies
    # tie, and copies are interchangeable: the id is the same whichever evaluation computes it.
    every_column = Window.partitionBy("transaction_hour").orderBy(
        *by_amount, F.col("is_fraud").asc_nulls_last(), F.col("ingested_at").asc_nulls_last()
    )
    candidates = (
        hourly.filter(F.col(A) > HIGH_AMOUNT)
        .withColumn("_arank", F.row_number().over(every_column))
        .filter(F.col("_arank") <= per_hour + HIGH_VELOCITY)
        .withColumn(
            "_cand",
            F.concat_ws("|", F.coalesce(F.col("transaction_hour").cast("string"), F.lit("null")), F.col("_arank").cast("string")),
        )
    )
    placed = positions_of(hourly, candidates, "transaction_hour", VELOCITY_ORDER_STAGED)
    high = placed.filter(F.col("position") > HIGH_VELOCITY)
    ranked = high.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_hour)
    return ranked.select(
        "transaction_hour",
        F.col("rank").cast("int"),
        T,
        A,
        "is_fraud",
        F.col("position").alias("velocity_1h"),
        "pca_feature_14",
        "pca_feature_17",
    )


def top_amounts(bronze: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest transactions by amount, ranked; a global top-k (per-task top-k, then one
    small merge)."""
    order = [
        F.col("Amount").desc(),
        F.col("Time").asc_nulls_last(),
        F.col("Class").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in COMPONENTS],
        F.col("ingested_at").asc_nulls_last(),
    ]
    top = bronze.filter(F.col("Amount").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *BRONZE_COLUMNS)
