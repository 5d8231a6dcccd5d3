"""A learned fraud score: logistic regression on the 28 components and the amount.

Training and scoring are Spark ML stages (distributed imputation, scaling and L-BFGS fitting), so
the model trains on the whole training day however large it is. The label is rare, so rows are
weighted to balance the two classes. Missing values are imputed with training medians; amounts,
which span many orders of magnitude, enter as a signed log.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import SECONDS_PER_DAY
from cardwatch.schema import COMPONENTS

log = logging.getLogger(__name__)

FEATURES = [*COMPONENTS, "log_amount"]


def with_model_inputs(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus the model's inputs (the components as they are, and the signed log of the
    amount) and ``label`` as double."""
    amount = F.col("Amount")
    log_amount = F.signum(amount) * F.log1p(F.abs(amount))
    return bronze.withColumn("log_amount", log_amount).withColumn("label", F.col("Class").cast("double"))


def training_rows(bronze: DataFrame, start: float = 0.0, end: float = SECONDS_PER_DAY) -> DataFrame:
    """Labelled rows of the training span [start, end)."""
    t = F.col("Time")
    return bronze.filter((t >= start) & (t < end) & F.col("Class").isin(0, 1))


def balanced_weights(train: DataFrame) -> DataFrame:
    """Each class carries half of the total weight."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    weights = counts.select("label", (total / (F.lit(2.0) * F.col("n"))).alias("weight"))
    return train.join(F.broadcast(weights), "label")


def fit(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit imputation, scaling and logistic regression on labelled ``train`` rows."""
    imputed = [f"{c}_filled" for c in FEATURES]
    stages = [
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=200),
    ]
    return Pipeline(stages=stages).fit(balanced_weights(with_model_inputs(train)))


def score(model: PipelineModel, bronze: DataFrame) -> DataFrame:
    """Every input row with ``fraud_probability`` in [0, 1]."""
    scored = model.transform(with_model_inputs(bronze))
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame, start: float = SECONDS_PER_DAY) -> float | None:
    """ROC AUC of the probability against the label over labelled rows from ``start`` on."""
    test = scored.filter((F.col("Time") >= start) & F.col("Class").isin(0, 1))
    classes = test.agg(F.count_distinct("label").alias("k")).first()["k"]
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(test))


def train_and_score(bronze: DataFrame, model_path: str) -> tuple[DataFrame, float | None]:
    """Train on day 0, save the model, score every row; also return the held-out AUC."""
    model = fit(training_rows(bronze))
    model.write().overwrite().save(model_path)
    scored = score(PipelineModel.load(model_path), bronze)
    auc = held_out_auc(scored)
    log.info("held-out ROC AUC: %s", auc)
    return scored.select("Time", "Amount", "Class", "fraud_probability"), auc
