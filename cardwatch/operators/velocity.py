"""Within-hour velocity: the 1-based position of a row in its elapsed hour.

The rule is ``COUNT(*) OVER (PARTITION BY hour ORDER BY key ROWS UNBOUNDED PRECEDING)``. Written
as a window partitioned by hour, it runs one task per hour, and the busiest hour of the export
holds about a tenth of all rows, so at scale one task would sort a tenth of the table.

Two distributed forms are provided instead:

* :func:`hourly_position` gives every row its exact position. Rows are range-partitioned and
  sorted on (hour, key), so a hot hour, or a hot time inside it, is cut across many tasks. Each
  task numbers its rows, and the numbered rows are checkpointed once. A small table of
  (task, hour) row counts, read from the checkpoint, turns those numbers into positions within
  the hour. That table has at most one row per task plus one per hour.
* :func:`head_positions` keeps only rows at positions 1..k. The risk rule only looks at whether
  velocity exceeds 5 or 10, so aggregates need exact positions for the first few rows of each
  hour alone. A ``row_number() <= k`` filter is planned as a partial per-task group limit before
  the shuffle, which then carries at most k rows per hour and task.
  :func:`weighted_positions` combines those head rows with the full table so that additive
  aggregates over the score come out exact without sorting the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir


def _ordering(group: str, order_cols: list[str], extra: list[Column] | None = None) -> list[Column]:
    return [F.col(group).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order_cols], *(extra or [])]


def hourly_position(
    df: DataFrame,
    group: str,
    order_cols: list[str],
    out: str = "velocity_1h",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the exact 1-based position of each row within ``group`` under ``order_cols``
    ascending with nulls last. Rows equal in every ordering column take consecutive positions.

    The result is a bigint, exactly 1..n in every group, and null groups form one group.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A scan-order number breaks ties between identical rows, so even a group of exact copies
    # can be split between tasks. It is fixed by the input files, hence the same on recompute.
    seq = "_cw_seq"
    order = _ordering(group, order_cols, [F.col(seq).asc()])
    tagged = (
        df.withColumn(seq, F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_cw_part", F.spark_partition_id())
        .withColumn("_cw_pos", F.monotonically_increasing_id())
    )
    # The rows and their (task, hour) counts must come from one and the same partitioning. The
    # range bounds are drawn by sampling, and two evaluations of the plan may sample differently,
    # so the sorted, numbered rows are checkpointed once and both branches read them.
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_cw_part", group).agg(
        F.min("_cw_pos").alias("_cw_first"), F.count(F.lit(1)).alias("_cw_n")
    )
    before = Window.partitionBy(group).orderBy("_cw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_cw_part").alias("_cw_opart"),
        F.col(group).alias("_cw_ogroup"),
        "_cw_first",
        F.coalesce(F.sum("_cw_n").over(before), F.lit(0)).alias("_cw_offset"),
    )
    joined = tagged.join(
        offsets,
        (tagged["_cw_part"] == offsets["_cw_opart"]) & tagged[group].eqNullSafe(offsets["_cw_ogroup"]),
        "inner",
    )
    position = (F.col("_cw_pos") - F.col("_cw_first") + F.lit(1) + F.col("_cw_offset")).cast("long")
    return joined.select(*[F.col(c) for c in df.columns], position.alias(out))


def head_positions(df: DataFrame, group: str, order_cols: list[str], k: int, out: str = "velocity_1h") -> DataFrame:
    """Rows at positions 1..k of their group, with their exact position in ``out``."""
    w = Window.partitionBy(group).orderBy(*_ordering(group, order_cols)[1:])
    return df.withColumn(out, F.row_number().over(w).cast("long")).filter(F.col(out) <= F.lit(k))


def weighted_positions(
    df: DataFrame,
    group: str,
    order_cols: list[str],
    k: int,
    out: str = "velocity_1h",
    weight: str = "weight",
) -> DataFrame:
    """Rows whose weighted sums equal sums over every row with its exact position capped at k + 1.

    Every input row appears once with weight 1 and ``out`` = null, meaning "position above k".
    Each head row (position <= k) appears twice more: once with weight -1 and ``out`` = null, which
    cancels its first appearance, and once with weight 1 and its exact position. For any
    additive aggregate, ``sum(weight * x)`` over the result equals ``sum(x)`` over the rows with
    their true positions, as long as ``x`` only asks whether the position exceeds some cut < k + 1.
    """
    body = df.select(*df.columns, F.lit(None).cast("long").alias(out), F.lit(1).alias(weight))
    head = head_positions(df, group, order_cols, k, "_cw_head")
    fix = F.explode(
        F.array(
            F.struct(F.lit(-1).alias("w"), F.lit(None).cast("long").alias("v")),
            F.struct(F.lit(1).alias("w"), F.col("_cw_head").alias("v")),
        )
    ).alias("_cw_fix")
    corrections = head.select(*df.columns, fix).select(
        *df.columns, F.col("_cw_fix.v").alias(out), F.col("_cw_fix.w").alias(weight)
    )
    return body.unionByName(corrections)
