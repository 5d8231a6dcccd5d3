"""A fraud model for transactions that carry card and merchant ids.

Stolen cards are used in bursts, often at few merchants and for amounts unlike the card's others. Three
measures describe that without labels, so a transaction can be scored before anyone has judged it. None of
them grows with the length of the history, so a model keeps its meaning on later nights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import SECONDS_PER_HOUR
from cardwatch.operators.classifier import balanced_weights
from cardwatch.operators.rolling import rolling_counts
from cardwatch.operators.skew import hot_keys, spread_join

MEASURES = ["card_burst", "pair_burst", "amount_to_usual"]


def _burst(times: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key and time, the log of the rows less than an hour away, from the number ``n`` of rows at each time."""
    before = rolling_counts(times, "Time", SECONDS_PER_HOUR, keys).withColumnRenamed("rolling_count", "before")
    after = rolling_counts(times.withColumn("Time", -F.col("Time")), "Time", SECONDS_PER_HOUR, keys)
    both = before.join(after.withColumn("Time", -F.col("Time")), [*keys, "Time"]).join(times, [*keys, "Time"])
    return both.select(*keys, "Time", F.log(F.col("before") + F.col("rolling_count") - F.col("n")).alias(name))


def usage(txns: DataFrame, known: DataFrame) -> DataFrame:
    """``txns`` with :data:`MEASURES`, taken over all ``known`` transactions, which include them:

    * ``card_burst``, ``pair_burst``: how much the card was used within an hour, in all and at this merchant;
    * ``amount_to_usual``: how far the amount's size is from the mean of the card's.

    A measure of missing values is 0, as for a card used once. Only the cards of ``txns`` are measured. Rows
    meet their counts by card and time together, and those of cards with many rows meet the means in many tasks.
    """
    cards = txns.filter("card_id is not null").select("card_id").distinct()
    theirs = known.join(cards, "card_id", "left_semi")
    size = F.log1p(F.abs("Amount"))
    per_card = theirs.groupBy("card_id").agg(F.count(F.lit(1)).alias("card_txns"), F.avg(size).alias("usual"))
    pair_times = theirs.filter("Time is not null").groupBy("card_id", "merchant_id", "Time").agg(F.count(F.lit(1)).alias("n"))
    card_times = pair_times.groupBy("card_id", "Time").agg(F.sum("n").alias("n"))

    hot = hot_keys(per_card, "card_id", "card_txns", known.count())
    rows = spread_join(txns.filter("card_id is not null"), per_card, "card_id", hot)
    rows = rows.unionByName(txns.filter("card_id is null"), allowMissingColumns=True)
    rows = rows.join(_burst(card_times, ["card_id"], "card_burst"), ["card_id", "Time"], "left")
    pairs = _burst(pair_times.filter("merchant_id is not null"), ["card_id", "merchant_id"], "pair_burst")
    rows = rows.join(pairs, ["card_id", "merchant_id", "Time"], "left").withColumn("amount_to_usual", F.abs(size - F.col("usual")))
    return rows.select(*txns.columns, *[F.coalesce(m, F.lit(0.0)).alias(m) for m in MEASURES])


def fit(measured: DataFrame, reg: float = 0.01) -> PipelineModel | None:
    """Train on the rows labelled 0 or 1; None if they don't hold both labels."""
    labelled = measured.filter("Class in (0, 1)").withColumn("label", F.col("Class").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return None
    regression = LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", regParam=reg)
    return Pipeline(stages=[VectorAssembler(inputCols=MEASURES, outputCol="features"), regression]).fit(balanced_weights(labelled))


def score(model: PipelineModel | None, measured: DataFrame) -> DataFrame:
    """``measured`` with ``fraud_probability``, which is null without a model."""
    if model is None:
        return measured.withColumn("fraud_probability", F.lit(None).cast("double"))
    return model.transform(measured).withColumn("fraud_probability", vector_to_array("probability")[1])


def area_under_curve(scored: DataFrame) -> float | None:
    """Area under the ROC curve over the rows labelled 0 or 1; None if they don't hold both labels or no score."""
    judged = scored.filter("Class in (0, 1) and fraud_probability is not null").withColumn("label", F.col("Class").cast("double"))
    if judged.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label").evaluate(judged)
