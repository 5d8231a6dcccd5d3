"""Every card's current fraud features, kept up to date from a stream of its transactions.

Each micro-batch writes only what its own rows add, as *pieces* that can be merged in any order:

* ``total``: a card's rows, latest time, money and priced rows;
* ``merchant``: a merchant that the card used;
* ``recent``: the card's rows at one time, for times within an hour of the latest.

Reading merges the pieces, so late rows count like all others, and neither the order of arrival nor the
size of batches shows in the result. A filter on ``card_id`` reaches the scan: looking up the cards of a
few payments doesn't merge the others.

Every :data:`MERGE_EVERY` batches, one batch writes the merged pieces of all before it as well, and readers
start there. Batches take turns in a fixed number of partitions, so storage doesn't grow with their number.
A batch replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.columns import SECONDS_PER_HOUR, exact_mean, money
from cardwatch.sources.bronze import normalize_nan
from cardwatch.streaming.state import KEPT

MERGE_EVERY = 16
PIECES = "card_id bigint, kind string, merchant_id bigint, Time double, n bigint, volume decimal(38,2), priced bigint"


def batch_pieces(txns: DataFrame) -> DataFrame:
    """The pieces of some transactions. Rows without card or time are left out."""
    rows = normalize_nan(txns, ["Time", "Amount"]).filter("card_id is not null and Time is not null")
    amount = money("Amount")
    # One row per card, merchant and time: all pieces come from this one grouping.
    use = rows.groupBy("card_id", "merchant_id", "Time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(38,2)").alias("volume"), F.count(amount).alias("priced")
    )
    total = F.struct(F.lit("total").alias("kind"), F.lit(None).cast("long").alias("merchant_id"), "Time", "n", "volume", "priced")
    nothing = [F.lit(None).cast("decimal(38,2)").alias("volume"), F.lit(0).cast("long").alias("priced")]
    merchant = F.struct(F.lit("merchant").alias("kind"), "merchant_id", F.lit(None).cast("double").alias("Time"), F.lit(0).cast("long").alias("n"), *nothing)
    recent = F.struct(F.lit("recent").alias("kind"), F.lit(None).cast("long").alias("merchant_id"), "Time", "n", *nothing)
    return merge(use.select("card_id", F.inline(F.array(total, merchant, recent))).filter("kind != 'merchant' or merchant_id is not null"))


def merge(pieces: DataFrame) -> DataFrame:
    """The same pieces with one total per card, each merchant once, and no times that are no longer recent."""
    time = F.when(F.col("kind") == "recent", F.col("Time"))
    merged = pieces.groupBy("card_id", "kind", "merchant_id", time.alias("at")).agg(
        F.max("Time").alias("Time"), F.sum("n").alias("n"), F.sum("volume").cast("decimal(38,2)").alias("volume"), F.sum("priced").alias("priced")
    )
    last = pieces.filter("kind = 'total'").groupBy("card_id").agg(F.max("Time").alias("last_time"))
    current = merged.join(last, "card_id").filter((F.col("kind") != "recent") | (F.col("Time") > F.col("last_time") - SECONDS_PER_HOUR))
    return current.select("card_id", "kind", "merchant_id", "Time", "n", "volume", "priced")


def features_from(pieces: DataFrame) -> DataFrame:
    """One row per card: its rows, latest time, rows in the hour up to it, mean amount and number of merchants."""

    def of(kind: str, value: str):
        return F.when(F.col("kind") == kind, F.col(value))

    sums = merge(pieces).groupBy("card_id").agg(
        F.sum(of("total", "n")).alias("txns"),
        F.max(of("total", "Time")).alias("last_time"),
        F.sum(of("recent", "n")).alias("txns_last_hour"),
        F.sum(of("total", "volume")).cast("decimal(38,2)").alias("volume"),
        F.sum(of("total", "priced")).alias("priced"),
        F.count(of("merchant", "merchant_id")).alias("merchants"),
    )
    return sums.select("card_id", "txns", "last_time", "txns_last_hour", exact_mean("volume", "priced").alias("avg_amount"), "merchants")


def stored_pieces(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The pieces of all batches so far, or of those ``before`` one; None if there are none yet."""
    try:
        stored = spark.read.schema(f"{PIECES}, batch_id bigint, slot int").parquet(path)
    except AnalysisException:
        return None
    scope = stored if before is None else stored.filter(F.col("batch_id") < before)
    last = scope.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    first = last - last % MERGE_EVERY
    slots = [b % (KEPT * MERGE_EVERY) for b in range(first, last + 1)]
    return scope.filter(F.col("slot").isin(slots) & F.col("batch_id").between(first, last)).drop("batch_id", "slot")


def process_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    pieces = batch_pieces(batch)
    if batch_id % MERGE_EVERY == 0:
        earlier = stored_pieces(batch.sparkSession, path, batch_id)
        pieces = pieces if earlier is None else merge(earlier.unionByName(pieces))
    slot = F.lit(batch_id % (KEPT * MERGE_EVERY))
    (
        pieces.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": slot})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(path)
    )


def start(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the features under ``path``; with ``available_now`` it stops when caught up."""

    def step(batch: DataFrame, batch_id: int) -> None:
        process_batch(path, batch, batch_id)

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def features(spark: SparkSession, path: str) -> DataFrame:
    """Every card's features as of the last finished micro-batch; no rows before the first."""
    pieces = stored_pieces(spark, path)
    return features_from(spark.createDataFrame([], PIECES) if pieces is None else pieces)
