"""Training the quality classifier on tables of made-up texts."""

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import quality


def test_every_usable_labelled_text_is_learned_from(spark):
    good = F.col("doc_id") % 3 == 0
    text = F.when(good, F.concat(F.lit("The bridge of "), "doc_id", F.lit(" stones."))).otherwise(F.concat(F.lit("$$$ | "), F.col("doc_id") * 7))
    docs = spark.range(40_000).toDF("doc_id").withColumn("text", text)
    labels = docs.filter("doc_id % 10 <> 1").select("doc_id", good.cast("int").alias("quality"))
    model = quality.train(docs, labels, F.col("doc_id") % 4 != 2)
    used = [r.text for r in docs.filter("doc_id % 10 <> 1 AND doc_id % 4 <> 2").collect()]
    assert len(used) > 20_000
    features = quality.text_features(used)
    np.testing.assert_allclose(model.mean, features.mean(0), rtol=1e-9)
    assert ((model.scores(features) >= quality.CUT) == [t.startswith("The") for t in used]).all()
