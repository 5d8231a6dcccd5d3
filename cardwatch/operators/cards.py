"""Measures over transactions that carry card and merchant ids.

Input rows have ``txn_id``, ``card_id``, ``merchant_id``, ``Time``, ``Amount`` (no NaN) and ``Class``.

One card or merchant may have a large share of all rows, so no step sorts or collects all rows of one.
Rows are first counted per key and time; running totals are taken within hours, and over the hours' own
totals; and rows meet the result on key and time together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import SECONDS_PER_HOUR, exact_mean, money, rate_pct
from cardwatch.operators.components import connected_components
from cardwatch.operators.rolling import rolling_counts
from cardwatch.operators.skew import hot_keys, spread_join

HISTORY_COLUMNS = ["prior_txns", "seconds_since_prior", "prior_avg_amount", "prior_merchants", "is_new_merchant"]


def card_history(txns: DataFrame) -> DataFrame:
    """Per transaction, what its card's transactions at strictly earlier times show.

    Adding later rows never changes a row. Without card or time, all five measures are null and the row is in
    nobody's history.

    A merchant counts for a card from its first use on. That moment is found in a grouping, so the running
    number of merchants is a running sum, and a row's merchant is new exactly if it is among those first
    used at the row's own time.
    """
    timed = txns.filter(F.col("card_id").isNotNull() & F.col("Time").isNotNull())
    amount = money("Amount")
    per_time = timed.groupBy("card_id", "Time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).cast("decimal(38,2)").alias("volume"), F.count(amount).alias("priced")
    )
    first_use = timed.filter("merchant_id is not null").groupBy("card_id", "merchant_id").agg(F.min("Time").alias("Time"))
    news = first_use.groupBy("card_id", "Time").agg(F.collect_list("merchant_id").alias("new_merchants"))
    moments = per_time.join(news, ["card_id", "Time"], "left").withColumns(
        {"merchants": F.greatest(F.size("new_merchants"), F.lit(0)), "hour": F.floor(F.col("Time") / SECONDS_PER_HOUR)}
    )

    sums = ["n", "volume", "priced", "merchants"]
    hours = moments.groupBy("card_id", "hour").agg(*[F.sum(c).alias(c) for c in sums], F.max("Time").alias("last"))
    earlier_hours = Window.partitionBy("card_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("card_id", "hour", *[F.sum(c).over(earlier_hours).alias(f"h_{c}") for c in sums], F.max("last").over(earlier_hours).alias("h_last"))
    earlier = Window.partitionBy("card_id", "hour").orderBy("Time").rowsBetween(Window.unboundedPreceding, -1)
    within = moments.select(
        "card_id", "Time", "hour", "new_merchants", *[F.sum(c).over(earlier).alias(f"w_{c}") for c in sums], F.max("Time").over(earlier).alias("w_last")
    )

    def total(c: str) -> Column:
        return F.coalesce(f"h_{c}", F.lit(0)) + F.coalesce(f"w_{c}", F.lit(0))

    known = within.join(before, ["card_id", "hour"]).select(
        "card_id",
        "Time",
        F.coalesce("new_merchants", F.array().cast("array<bigint>")).alias("new_merchants"),
        total("n").cast("long").alias("prior_txns"),
        (F.col("Time") - F.coalesce("w_last", "h_last")).alias("seconds_since_prior"),
        exact_mean(total("volume").cast("decimal(38,2)"), total("priced")).alias("prior_avg_amount"),
        total("merchants").cast("long").alias("prior_merchants"),
    )
    is_new = F.array_contains("new_merchants", F.col("merchant_id")).alias("is_new_merchant")
    return txns.join(known, ["card_id", "Time"], "left").select("txn_id", "card_id", "Class", *HISTORY_COLUMNS[:-1], is_new)


def velocity(txns: DataFrame, window: float = SECONDS_PER_HOUR) -> DataFrame:
    """Per transaction, the rows of its card and of its merchant in the ``window`` seconds that end with it."""
    timed = txns.filter("Time is not null")
    out = txns.select("txn_id", "card_id", "merchant_id", "Time")
    for key, name in (("card_id", "card_velocity_1h"), ("merchant_id", "merchant_velocity_1h")):
        per_time = timed.filter(F.col(key).isNotNull()).groupBy(key, "Time").agg(F.count(F.lit(1)).alias("n"))
        counts = rolling_counts(per_time, "Time", window, [key]).withColumnRenamed("rolling_count", name)
        out = out.join(counts, [key, "Time"], "left")
    return out.select("txn_id", "card_id", "merchant_id", "card_velocity_1h", "merchant_velocity_1h")


def first_frauds(txns: DataFrame) -> DataFrame:
    """Per card with a fraud: the time of its first one, null if none has a time."""
    frauds = txns.filter((F.col("Class") == 1) & F.col("card_id").isNotNull())
    return frauds.groupBy("card_id").agg(F.min("Time").alias("first_fraud"))


def first_purchases(txns: DataFrame) -> DataFrame:
    """Per card and merchant with a purchase (label 0) at a known time: the time of the first one."""
    bought = txns.filter((F.col("Class") == 0) & F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull() & F.col("Time").isNotNull())
    return bought.groupBy("card_id", "merchant_id").agg(F.min("Time").alias("first_purchase"))


def compromised_merchants(txns: DataFrame) -> DataFrame:
    """Per merchant with a purchase: its cards, and those whose first fraud came after their first purchase there."""
    hit = F.count_if(F.coalesce(F.col("first_fraud") > F.col("first_purchase"), F.lit(False)))
    counts = first_purchases(txns).join(first_frauds(txns), "card_id", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), hit.alias("later_fraud_cards")
    )
    return counts.withColumn("later_fraud_pct", rate_pct("later_fraud_cards", "cards"))


def cards_to_replace(txns: DataFrame) -> DataFrame:
    """Cards without any fraud that were used where other cards were hit later, with their worst merchant.

    The worst merchant has the highest share of hit cards, then more of them, then the smaller id.
    """
    used = first_purchases(txns).select("card_id", "merchant_id")
    merchants = compromised_merchants(txns)
    total = merchants.agg(F.sum("cards")).first()[0] or 0
    safe = used.join(first_frauds(txns), "card_id", "left_anti")
    suspects = merchants.filter("later_fraud_cards > 0")
    worst = F.max(F.struct("later_fraud_pct", "later_fraud_cards", (-F.col("merchant_id")).alias("m"))).alias("w")
    hot = hot_keys(suspects, "merchant_id", "cards", total)
    return spread_join(safe, suspects, "merchant_id", hot).groupBy("card_id").agg(worst).select(
        "card_id", (-F.col("w.m")).alias("suspect_merchant_id"), F.col("w.later_fraud_cards").alias("hit_cards"), F.col("w.later_fraud_pct").alias("hit_pct")
    )


def fraud_rings(txns: DataFrame) -> DataFrame:
    """Cards with fraud, grouped by fraud at the same merchants, directly or through other cards."""
    frauds = txns.filter((F.col("Class") == 1) & F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull())

    def node(kind: int, c: str) -> Column:
        # Cards come before merchants, so a ring's smallest node is its smallest card.
        return F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id"))

    found = connected_components(frauds.select(node(0, "card_id").alias("a"), node(1, "merchant_id").alias("b")))
    found = found.select("node.kind", "node.id", F.col("component.id").alias("ring_id"))
    cards = found.filter("kind = 0").select(F.col("id").alias("card_id"), "ring_id")
    per_card = frauds.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
    parts = cards.join(per_card, "card_id").select("ring_id", F.lit(0).alias("kind"), "n")
    parts = parts.union(found.filter("kind = 1").select("ring_id", "kind", F.lit(0)))
    rings = parts.groupBy("ring_id").agg(
        F.count_if(F.col("kind") == 0).alias("ring_cards"), F.count_if(F.col("kind") == 1).alias("ring_merchants"), F.sum("n").alias("ring_frauds")
    )
    joined = spread_join(cards, rings, "ring_id", hot_keys(rings, "ring_id", "ring_cards", cards.count()))
    return joined.select("card_id", "ring_id", "ring_cards", "ring_merchants", "ring_frauds")


def block_savings(txns: DataFrame, delays: tuple[int, ...] = (0, 900, 3600, 21600, 86400)) -> DataFrame:
    """Per delay in seconds: frauds prevented and left, and purchases refused, with their amounts, if every card
    were blocked that long after its first fraud. All delays are summed in one pass."""
    amount = F.coalesce(money("Amount"), F.lit(0))
    rows = txns.select("card_id", "Time", "Class", amount.alias("amount")).filter("Class in (0, 1)")
    rows = rows.groupBy("card_id", "Time", "Class").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    joined = rows.join(first_frauds(txns), "card_id", "left")

    def sums(delay: int) -> Column:
        blocked = F.coalesce(F.col("Time") > F.col("first_fraud") + F.lit(float(delay)), F.lit(False))
        fields = [F.lit(delay).cast("long").alias("delay_seconds")]
        for rows_of, amount_of, chosen in (
            ("frauds_prevented", "prevented_amount", blocked & (F.col("Class") == 1)),
            ("frauds_left", "left_amount", ~blocked & (F.col("Class") == 1)),
            ("purchases_refused", "refused_amount", blocked & (F.col("Class") == 0)),
        ):
            fields.append(F.coalesce(F.sum(F.when(chosen, F.col("n"))), F.lit(0)).cast("long").alias(rows_of))
            fields.append(F.coalesce(F.sum(F.when(chosen, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(amount_of))
        return F.struct(*fields)

    return joined.agg(F.array(*[sums(d) for d in delays]).alias("s")).select(F.inline("s"))
