"""Jobs over the transactions of a data folder that carry card and merchant ids (``keyed_txns``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import card_model, cards
from cardwatch.plans.warehouse import Warehouse, job_warehouse
from cardwatch.sources.bronze import normalize_nan, read_table


def read_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's keyed transactions, NaN shown as null."""
    return normalize_nan(read_table(spark, tables_dir, "keyed_txns"), ["Time", "Amount"])


def card_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the Silver table of what each card's earlier transactions show; return it read back."""
    wh = job_warehouse(spark, "card_history_features", tables_dir)
    return wh.publish(cards.card_history(read_keyed(spark, tables_dir)), "silver", "card_history_features")


def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling one-hour counts of every transaction's card and merchant."""
    return cards.velocity(read_keyed(spark, tables_dir))


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each merchant's cards that turned fraudulent after use there."""
    return cards.compromised_merchants(read_keyed(spark, tables_dir))


def cards_to_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards not yet hit by fraud that were used at merchants whose other cards were."""
    return cards.cards_to_replace(read_keyed(spark, tables_dir))


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards hit by fraud, grouped into cases by shared merchants."""
    return cards.fraud_rings(read_keyed(spark, tables_dir))


def card_block_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What blocking cards some time after their first fraud would have saved and refused."""
    return cards.block_savings(read_keyed(spark, tables_dir))


SCORE_COLUMNS = "txn_id bigint, card_id bigint, Class smallint, ingested_at timestamp_ntz, trained_until timestamp_ntz, fraud_probability double"
MODEL_COLUMNS = "scored_load timestamp_ntz, trained_on array<timestamp_ntz>, model_path string, area_under_curve double"


def score_night(txns: DataFrame, load: dt.datetime, earlier: list[dt.datetime], warehouse: Warehouse) -> dict:
    """Score one load with a model of the ``earlier`` ones (ascending), whose nights have been run before.

    Measures of a load are taken on its own night, from what was loaded by then, and stored. The model thus
    trains on just what it will see when it scores. Returns the night's row of ``gold.card_models``.
    """
    spark = warehouse.spark

    def path(layer: str, table: str, of: dt.datetime) -> str:
        return f"{warehouse.root}/{layer}/{table}/load={of:%Y%m%dT%H%M%S%f}"

    loaded = F.col("ingested_at")
    measured = card_model.usage(txns.filter(loaded == F.lit(load)), txns.filter(loaded <= F.lit(load)))
    measured.write.mode("overwrite").parquet(path("silver", "card_usage", load))
    night = {"scored_load": load, "trained_on": earlier, "model_path": None, "area_under_curve": None, "scores": path("gold", "card_scores", load)}
    if not earlier:
        return night
    model = card_model.fit(spark.read.parquet(*[path("silver", "card_usage", e) for e in earlier]))
    if model:
        night["model_path"] = path("gold", "card_model_files", load)
        model.write().overwrite().save(night["model_path"])
        # A model fresh from training holds on to its session, which can't always be sent to tasks.
        model = card_model.PipelineModel.load(night["model_path"])
    scored = card_model.score(model, spark.read.parquet(path("silver", "card_usage", load)))
    scored = scored.withColumn("trained_until", F.lit(earlier[-1]).cast("timestamp_ntz"))
    scored.select("txn_id", "card_id", "Class", "ingested_at", "trained_until", "fraud_probability").write.mode("overwrite").parquet(night["scores"])
    night["area_under_curve"] = card_model.area_under_curve(spark.read.parquet(night["scores"]))
    return night


def score_all_nights(txns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Every load but the first, scored with a model of the loads before it.

    ``gold.card_models`` tells for each model where it is saved, the loads that it was trained on, and its area
    under the ROC curve on the load that it scored.
    """
    spark = warehouse.spark
    loads = [r[0] for r in txns.select("ingested_at").distinct().orderBy("ingested_at").collect()]  # one per night
    nights = [score_night(txns, load, loads[:i], warehouse) for i, load in enumerate(loads)][1:]
    names = ["scored_load", "trained_on", "model_path", "area_under_curve"]
    warehouse.publish(spark.createDataFrame([tuple(n[c] for c in names) for n in nights], MODEL_COLUMNS), "gold", "card_models")
    return spark.read.schema(SCORE_COLUMNS).parquet(*[n["scores"] for n in nights]) if nights else spark.createDataFrame([], SCORE_COLUMNS)


def nightly_fraud_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the nights of the folder's card transactions: retrain after every load, score the next one."""
    return score_all_nights(read_keyed(spark, tables_dir), job_warehouse(spark, "nightly_fraud_scoring", tables_dir))
