"""The nightly card-fraud model on made-up transactions with ties, nulls and bursts of fraud."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardwatch.operators import card_model
from cardwatch.plans.cards import score_all_nights
from cardwatch.plans.warehouse import Warehouse
from cardwatch.schema import KEYED_SCHEMA

NIGHTS = [dt.datetime(2026, 5, d, 2, 15) for d in (12, 13, 14)]


def transactions(seed=5):
    rng = random.Random(seed)
    rows = []

    def add(night, card, merchant, time, amount, label):
        rows.append((len(rows), card, merchant, time, amount, label, NIGHTS[night]))

    for night in range(3):
        begin = 86400.0 * night
        for _ in range(150):
            label = rng.choice([0] * 9 + [2, None])
            add(night, rng.choice([1, 1, *range(2, 30), None]), rng.choice([*range(9), None]), begin + rng.randrange(86400), rng.choice([20.0, 25.0, None]), label)
        for card in (3, 4):  # a stolen card
            for i in range(8):
                add(night, card, 50, begin + 4000 * card + 100 * (i // 2), 900.0, 1)
        add(night, 5, 1, None, 20.0, 0)
    return rows


@pytest.fixture(scope="module")
def rows():
    return transactions()


def frame(spark, rows):
    return spark.createDataFrame(rows, KEYED_SCHEMA)


def probabilities(df):
    return {r.txn_id: r.fraud_probability for r in df.collect()}


def test_measures_equal_brute_force(spark, rows):
    def near(row, keys):
        if row[3] is None or any(row[k] is None for k in keys):
            return 0.0
        return math.log(sum(r[3] is not None and abs(r[3] - row[3]) < 3600 and all(r[k] == row[k] for k in keys) for r in rows))

    def unusual(row):
        own = [math.log1p(r[4]) for r in rows if r[1] == row[1] and r[4] is not None]
        return 0.0 if row[1] is None or row[4] is None else abs(math.log1p(row[4]) - sum(own) / len(own))

    everything = frame(spark, rows)
    found = {r.txn_id: (r.card_burst, r.pair_burst, r.amount_to_usual) for r in card_model.usage(everything, everything).collect()}
    assert len(found) == len(rows)
    for r in rows:
        assert found[r[0]] == pytest.approx((near(r, [1]), near(r, [1, 2]), unusual(r)), abs=1e-9)


def test_nights_learn_from_earlier_loads_only(spark, rows, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "a"), prefix="nights_a_")
    scored = score_all_nights(frame(spark, rows), wh)
    found = probabilities(scored)
    assert found.keys() == {r[0] for r in rows if r[6] != NIGHTS[0]} and all(0 <= p <= 1 for p in found.values())
    assert {(r[0], r[1]) for r in scored.select("ingested_at", "trained_until").distinct().collect()} == {(NIGHTS[1], NIGHTS[0]), (NIGHTS[2], NIGHTS[1])}
    models = {r.scored_load: r for r in wh.table("gold", "card_models").collect()}
    assert models[NIGHTS[2]].trained_on == NIGHTS[:2] and models[NIGHTS[2]].area_under_curve > 0.95
    assert card_model.PipelineModel.load(models[NIGHTS[1]].model_path)

    # Neither the labels of the scored load nor a later load shows in the second night's scores.
    changed = [(*r[:5], 0 if r[5] == 1 else 1, r[6]) if r[6] == NIGHTS[1] else r for r in rows if r[6] != NIGHTS[2]]
    again = probabilities(score_all_nights(frame(spark, changed), Warehouse(spark, str(tmp_path / "b"), prefix="nights_b_")))
    assert again == pytest.approx({r[0]: found[r[0]] for r in rows if r[6] == NIGHTS[1]}, abs=1e-9)


def test_without_both_labels_there_is_no_score(spark, rows, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="nights_c_")
    harmless = [(*r[:5], 0, r[6]) for r in rows if r[6] != NIGHTS[2]]
    assert set(probabilities(score_all_nights(frame(spark, harmless), wh)).values()) == {None}
    assert wh.table("gold", "card_models").first().model_path is None
    assert score_all_nights(frame(spark, []), wh).isEmpty()


def test_nights_are_scored_in_a_session_that_has_observed_a_write(spark, rows, tmp_path):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(str(tmp_path / "observed"))
    assert seen.get == {"n": 3}
    two = [r for r in rows if r[6] != NIGHTS[2]]
    scored = score_all_nights(frame(spark, two), Warehouse(spark, str(tmp_path / "wh"), prefix="nights_d_"))
    assert scored.filter("fraud_probability is not null").count() == sum(r[6] == NIGHTS[1] for r in rows)
